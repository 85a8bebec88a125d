import os
from collections import Counter

from tokenizers import Tokenizer

from isobar import workspace
from isobar.llm import bpe, queries, token_totals

COUNTS = "source string, language string, tokenizer string, tokens long"


def test_totals_follow_signed_batches_once_each(spark, out_dir):
    table = lambda *rows: spark.createDataFrame(rows, COUNTS)
    assert token_totals.totals(spark, out_dir).count() == 0
    assert token_totals.commit(spark, out_dir, "1", inserted=table(("web", "en", "v1", 10), ("web", "en", "v1", 5), (None, None, "v1", None), ("news", "de", "v1", 7)))
    second = {"deleted": table(("news", "de", "v1", 7)), "revised": (table(("web", "en", "v1", 10)), table(("web", "en", "v2", 12)))}
    assert token_totals.commit(spark, out_dir, "2", **second)
    assert not token_totals.commit(spark, out_dir, "2", **second)
    expected = {("web", "en", "v1", 1, 5), ("web", "en", "v2", 1, 12), (None, None, "v1", 1, 0)}
    assert set(map(tuple, token_totals.totals(spark, out_dir).collect())) == expected


def test_a_batch_without_rows_counts_as_committed(spark):
    store = workspace.new_output_dir(spark, "empty-totals")
    assert token_totals.commit(spark, store, "none", inserted=spark.createDataFrame([], COUNTS))
    assert not token_totals.commit(spark, store, "none", inserted=spark.createDataFrame([("a", "b", "c", 1)], COUNTS))
    assert token_totals.totals(spark, store).count() == 0


def test_every_row_counts_once_whatever_its_id(spark, out_dir):
    rows = [(None, "web", "en", "one"), (None, "web", "en", "one two"), (3, "web", "en", "three"), (3, "web", "en", "four five"), (4, "news", "de", "three")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(f"{out_dir}/documents.parquet")
    tokens = sum(map(len, bpe.WordBPE(queries.vocabulary()).encode([text for *_, text in rows[:4]])))
    found = queries.corpus_token_totals(spark, out_dir).collect()
    assert [tuple(row) for row in found] == [("web", "en", queries.VOCABULARY, 4, tokens)]


def test_totals_of_a_corpus_are_those_of_counting_what_is_left(spark, data_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    first = {}
    for row in sorted(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()):
        first.setdefault(row.text, row)
    documents, tokens = Counter(), Counter()
    for text, row in first.items():
        cleaned = "\n".join(dict.fromkeys((text or "").split("\n")))
        documents[row.source, row.lang] += 1
        tokens[row.source, row.lang] += len(tokenizer.encode(cleaned, add_special_tokens=False).ids)
    found = queries.corpus_token_totals(spark, f"{data_dir}/sf0.001").collect()
    assert {(row.source, row.language): (row.documents, row.tokens) for row in found} == {key: (documents[key], tokens[key]) for key in documents}


def test_of_two_attempts_at_once_one_counts(spark, out_dir, monkeypatch):
    counts = spark.createDataFrame([("web", "en", "v1", 10)], COUNTS)
    assert token_totals.commit(spark, out_dir, "1", inserted=counts)
    exists, seen = workspace.exists, []
    monkeypatch.setattr(workspace, "exists", lambda spark, path: bool(seen) and exists(spark, path) or seen.append(path) or False)
    assert not token_totals.commit(spark, out_dir, "1", inserted=counts)
    assert [tuple(row) for row in token_totals.totals(spark, out_dir).collect()] == [("web", "en", "v1", 1, 10)]
