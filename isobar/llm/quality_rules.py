"""Quality rules for documents: fixed limits, then boosted trees over the same statistics.

A document fails outright if it is very short or repeats itself a lot.  All
others are judged by gradient-boosted trees, learnt from labelled documents.
More symbols, capitals, repeats or copied lines never make the trees think
better of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm import boosting
from isobar.llm.samples import share_of
from isobar.llm.tables import saved, utf8

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\v\f"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_exclamations"]
#: What the trees see, and how their score may move as it grows.
FEATURES = {
    "words": 0, "chars_per_word": 0, "symbols_per_word": -1, "copied_line_share": -1, "repeat_share": -1,
    "distinct_share": 0, "capital_share": -1, "exclamations_per_word": -1,
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of ``REPEAT_WINDOW`` words that the text has twice or more."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(REPEAT_WINDOW):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(count, np.int64)
    twice[order[1:][same]] = twice[order[:-1][same]] = 1
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:count] += twice
    steps[REPEAT_WINDOW:] -= twice
    return int((steps.cumsum() > 0).sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text; words are separated by ASCII white space."""
    words = text.split()
    solid = text.translate(None, WHITE_SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(solid.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!"),
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``COUNTS`` of every document; NULL counts as the empty text."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(name, T.LongType()) for name in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(text.as_py()) for text in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=schema.names)

    return docs.select(F.col(id_col), utf8(text_col)).mapInArrow(run, schema)


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of ``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, copied, repeats, lines, distinct, capitals, exclamations = counts.T.astype(np.float64)
    n, c, k = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([words, chars / n, symbols / n, copied / k, repeats / n, distinct / n, capitals / c, exclamations / n], axis=1)


def fit(counts: DataFrame, labels: DataFrame, training_rows: int = 20_000, id_col: str = "doc_id", label_col: str = "quality") -> boosting.BoostedTrees:
    """Learn from about ``training_rows`` labelled documents, drawn by their ids.

    Labels other than 0 and 1 are ignored.  Without labels all documents score alike.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    share = training_rows / max(training_rows, known.count())
    sample = counts.join(known.filter(share_of(id_col) < share), id_col).select("label", *COUNTS)
    rows = np.array([tuple(row) for row in sample.toLocalIterator()], np.int64).reshape(-1, 1 + len(COUNTS))
    return boosting.fit(features(rows[:, 1:]), rows[:, 0], list(FEATURES.values()))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``COUNTS``, ``base_failed``, ``score`` from 0 to 1, and ``kept``.

    ``kept`` is false where the fixed limits fail, else whether the score is at
    least ``KEEP_FROM``.  NULL and empty texts have no words and so fail.
    """
    counts = saved(document_statistics(docs, id_col, text_col), "document-statistics")
    model = docs.sparkSession.sparkContext.broadcast(fit(counts, labels, id_col=id_col))  # a few hundred nodes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.value.score(features(rows)))], names=schema.names)

    schema = T.StructType([*counts.schema, T.StructField("score", T.DoubleType())])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counts.mapInArrow(run, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_FROM))
    )
