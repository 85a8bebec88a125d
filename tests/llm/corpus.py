"""Tables of documents made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

#: Texts that are easily forgotten: none, no words, one word, one very long word, a very long text, marks only.
ODD_TEXTS = [None, "", " \t\n ", "word", "x" * 50_000, "long texts go on and on " * 20_000, "?! ... --", "a\r\nb\x0bc\x1cd", "ÀÉ ß İ 東京 \U0001f600"]


def documents(spark: SparkSession, texts: list, first_id: int = 0, **columns: list) -> DataFrame:
    """One document for each text, with ids from ``first_id`` on and further columns."""
    names = ", ".join(f"`{name}` string" for name in columns)
    rows = [(first_id + i, text, *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + (f", {names}" if names else ""))


def sentences(seed: int, count: int, words: int = 12, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words)) for _ in range(count)]
