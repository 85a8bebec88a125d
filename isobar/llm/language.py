"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
hashed byte trigrams tells the languages that have it set from the others, by
the trigrams' log-odds.  A text gets the language whose codeword costs the
least: the logistic loss of every bit's verdict, weighted by how well that bit
separates its two sides.  One wrong bit is outvoted by the others; a text whose
nearest two codewords cost about the same is flagged as ambiguous.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.samples import share_of

UNKNOWN = "und"
BUCKETS = 1 << 13
#: Trigrams' worth of evidence that a text's mean log-odds count for.
EVIDENCE = 20
#: Below this probability of the nearest codeword a text is ambiguous.
CLEAR = 0.6


def _letters_of_bytes() -> np.ndarray:
    """Each byte of a lower-cased text as itself if it can belong to a letter, else as 0."""
    kept = [chr(value).isalpha() if value < 128 else True for value in range(256)]
    return np.where(kept, np.arange(256), 0).astype(np.uint32)


_LETTERS = _letters_of_bytes()


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of byte trigrams occurs, without those that hold no letter."""
    letters = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return np.bincount((grams[grams > 0] * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language.

    The columns are all ways to split few languages in two; for many, as many
    random ways as give each pair about half of fifteen or more differing bits.
    """
    most = 15 if languages <= 5 else 15 * languages.bit_length()
    every = (1 << (languages - 1)) - 1
    draw = random.Random(seed)
    splits = set(range(1, every + 1)) if every <= most else set()
    while len(splits) < min(every, most):
        splits.add(draw.randint(1, every))
    columns = [[1 if split >> language & 1 else -1 for language in range(languages)] for split in sorted(splits)]
    return np.array(columns or [[1] * languages], dtype=np.float64).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # (languages, bits)
    log_odds: np.ndarray  # (buckets, bits)
    bit_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, ambiguous); a text without a letter is of unknown language, with probability 0."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = gram_counts(text)
        margins = counts @ self.log_odds / max(1, counts.sum()) * EVIDENCE
        cost = np.logaddexp(0, -self.codes * margins) @ self.bit_weights
        likely = np.exp(cost.min() - cost)
        nearest = int(likely.argmax())
        score = float(likely[nearest] / likely.sum())
        return self.languages[nearest], score, score < CLEAR


def fit(docs: DataFrame, per_language: int = 3000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the documents whose language is given, about ``per_language`` of each, drawn by their ids.

    Texts are counted where they lie; what reaches the driver is one number for
    each language and bucket.  Without any labelled text every text's language
    is unknown.
    """
    known = docs.select(id_col, text_col, F.col(lang_col).alias("language")).filter(f"language is not null and `{text_col}` is not null")
    totals = {row[0]: row[1] for row in known.groupBy("language").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.ones(1))
    shares = F.create_map(*(F.lit(x) for name, total in totals.items() for x in (name, per_language / total)))
    sample = known.filter(share_of(id_col) < shares[F.col("language")]).select("language", text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(*(column.to_pylist() for column in batch.columns)):
                seen[language] = seen.get(language, 0) + gram_counts(text)
        for language, counts in seen.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), pa.array(found), pa.array(counts[found])], names=["language", "bucket", "n"])

    grams = sample.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    counts = np.full((len(languages), BUCKETS), 0.5)
    for language, bucket, n in grams.collect():  # at most BUCKETS rows for each language
        counts[languages.index(language), bucket] += n
    shares_of_grams = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.stack([shares_of_grams[bits == sign].mean(axis=0) if (bits == sign).any() else np.full(BUCKETS, 1 / BUCKETS) for bits in codes.T], axis=1)
    log_odds = np.log(side(1)) - np.log(side(-1))
    apart = ((side(1) - side(-1)) * log_odds).sum(axis=0)
    return LanguageModel(languages, codes, log_odds, apart / apart.mean())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) of every document, from its whole text alone.

    NULL, empty and letterless texts are ``und`` with score 0.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ambiguous", T.BooleanType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each bit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents, all columns as they were, whose language is neither unknown nor ambiguous."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (shared.value.predict(text.as_py()) for text in batch.column(place))
            yield batch.filter(pa.array([name != UNKNOWN and not ambiguous for name, _, ambiguous in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
