import random

import pytest
from corpus import ODD_TEXTS, documents, sentences

from isobar.llm import line_dedup


def alike(one: list[bytes], other: list[bytes], min_words: int) -> bool:
    """Whether the lines are equal or, if both are long, changing, adding or dropping one word makes them so."""
    if min(len(one), len(other)) < min_words:
        return one == other
    if len(one) < len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) <= 1
    return len(one) == len(other) + 1 and any(one[:i] + one[i + 1 :] == other for i in range(len(one)))


def expected(rows: list[tuple[int, str | None]], min_words: int) -> dict[int, str | None]:
    """Every pair of lines compared, in order of id and line."""
    seen, kept = [], {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        left, gone = [], 0
        for line in (text or "").split("\n"):
            words = line.encode().split()
            if words and any(alike(words, earlier, min_words) for earlier in seen):
                gone += 1
            else:
                left.append(line)
            if words:
                seen.append(words)
        if not gone or "\n".join(left).encode().split():
            kept[doc_id] = "\n".join(left) if gone else text
    return kept


def edited(line: str, draw: random.Random) -> str:
    words = line.split()
    for _ in range(draw.choice([0, 1, 1, 1, 2])):
        at = draw.randrange(len(words))
        words[at : at + draw.choice([0, 1, 1])] = draw.choice([[], ["new"], [words[at]], ["other"]])
    return " ".join(words)


@pytest.mark.parametrize("seed, min_words", [(1, 5), (2, 5), (3, 3)])
def test_same_lines_as_comparing_every_pair(spark, seed, min_words):
    draw = random.Random(seed)
    lines = [line for words in (2, 3, 4, 5, 6, 9) for line in sentences(seed, 12, words)]
    texts = ["\n".join(edited(draw.choice(lines), draw) for _ in range(draw.randrange(1, 6))) for _ in range(60)]
    rows = list(enumerate(texts + [None, "", texts[0], "same word same word same word\nsame same word same word same word"]))
    found = line_dedup.without_repeated_lines(documents(spark, [text for _, text in rows]), min_words=min_words)
    assert {row.doc_id: row.text for row in found.collect()} == expected(rows, min_words)


def test_short_lines_go_if_repeated_exactly(spark):
    texts = ["All rights reserved.\n\n你好世界", "All rights\nAll  rights reserved.\n\nNo rights reserved.", "你好世界\nAll rights reserved."]
    found = line_dedup.without_repeated_lines(documents(spark, texts))
    assert {row.doc_id: row.text for row in found.collect()} == {0: texts[0], 1: "All rights\n\nNo rights reserved."}


def test_odd_texts_and_clashing_columns(spark):
    docs = documents(spark, ODD_TEXTS, id=["a"] * len(ODD_TEXTS), line=[None] * len(ODD_TEXTS), whole=["b"] * len(ODD_TEXTS), lines=["c"] * len(ODD_TEXTS))
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(found.collect()) == sorted(docs.collect())


def test_documents_without_an_id_stay_and_repeated_ids_are_treated_alike(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text), (2, "short")], "doc_id long, text string")
    assert {row.doc_id for row in line_dedup.without_repeated_lines(docs).collect()} >= {None, 1}


def test_a_changed_word_is_found_in_texts_that_share_an_id(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([(1, "no such line in here at all"), (1, line), (2, f"{line} seven"), (3, "new")], "doc_id long, text string")
    assert sorted(row.doc_id for row in line_dedup.without_repeated_lines(docs).collect()) == [1, 1, 3]


def test_no_documents(spark):
    assert line_dedup.without_repeated_lines(documents(spark, [])).count() == 0
