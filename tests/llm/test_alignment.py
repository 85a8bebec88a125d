import os
from collections import Counter
from itertools import accumulate

import pytest
from corpus import ODD_TEXTS, documents, sentences
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm import alignment
from isobar.llm.bpe import byte_symbols, read_definition

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(PIECES, "rb") as file:
        return file.read()


def expected(texts: list) -> list[dict]:
    """Every pair of tokens compared, byte range by byte range."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    values = {symbol: value for value, symbol in enumerate(byte_symbols())}
    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(values[symbol] for symbol in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append({"a": [], "b": [], "groups": "", "links": []})
            continue
        a_ends, b_ends = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
        links = [
            (i, j) for i, end, data in zip(a.ids, a_ends, a_bytes) for j, other, piece in zip(b, b_ends, b_bytes)
            if end - len(data) < other and other - len(piece) < end
        ]
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a.ids, a_ends), (b, b_ends))))
            start = end
        rows.append({"a": a.ids, "b": b, "groups": ";".join(groups), "links": links})
    return rows


@pytest.mark.parametrize("pairs_at_once, characters", [(4_000_000, 1 << 18), (50, 100)])
def test_links_and_groups_are_those_of_comparing_all_tokens(spark, model, monkeypatch, pairs_at_once, characters):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", characters)
    odd = [text[:300] if text else text for text in ODD_TEXTS]
    texts = [*odd, *sentences(5, 20), *sentences(5, 3), "two  blanks, <|endoftext|> <s> and ▁", "Größe naïve\n\n\tMenschenrechtsverletzungen \U0001f600!", "antidisestablishmentarianism"]
    rows = expected(texts)
    counts = Counter(link for row in rows for link in row["links"])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    aligned = alignment.align_documents(documents(spark, texts, links=texts, row=texts), read_definition(BYTE_LEVEL), model)
    found = {row.doc_id: row for row in alignment.scored(aligned).collect()}
    for i, row in enumerate(rows):
        assert found[i].asDict() == {
            "doc_id": i, "n_a": len(row["a"]), "n_b": len(row["b"]), "n_groups": row["groups"].count(";") + bool(row["groups"]), "groups": row["groups"],
            "n_links": len(row["links"]), "n_best": sum(counts[link] == best[link[1]] for link in row["links"]), "count_sum": sum(counts[link] for link in row["links"]),
        }


def test_repeated_rows_missing_ids_very_long_and_no_texts(spark, model):
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one"), (2, "x" * 50_000), (3, "go on and on " * 30_000)], "doc_id long, text string")
    found = alignment.scored(alignment.align_documents(docs, read_definition(BYTE_LEVEL), model))
    assert sorted((row.doc_id or 0, row.n_links, row.count_sum) for row in found.collect())[:3] == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert found.filter("doc_id > 1 and n_links >= n_a").count() == 2
    assert alignment.scored(alignment.align_documents(docs.limit(0), read_definition(BYTE_LEVEL), model)).count() == 0
