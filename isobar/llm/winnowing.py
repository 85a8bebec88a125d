"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from each window of ``WINDOW``
neighbouring hashes the least one is chosen, the rightmost of equal ones.  The
chosen hashes with their positions are the fingerprint.  Two texts that share a
passage of at least ``GRAM + WINDOW - 1`` characters share a chosen hash, and
the positions say where the passage stands in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xxhash import xxh3_128_hexdigest

GRAM = 8
WINDOW = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Fingerprint(NamedTuple):
    hashes: np.ndarray  # uint32, in text order
    positions: np.ndarray  # int64, of each gram's first character


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(points: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` code points; a shorter text is one run, an empty one none.

    Runs are put together from runs of half the length, so the work per
    character grows with the logarithm of ``gram``.
    """
    gram = min(gram, len(points))
    if not gram:
        return np.zeros(0, np.uint32)
    whole, length = None, 0
    part, size, power = points.astype(np.uint64) + np.uint64(1), 1, _BASE
    with np.errstate(over="ignore"):
        while True:
            if gram & size:
                if whole is None:
                    whole = part
                else:
                    count = len(points) - length - size + 1
                    whole = whole[:count] * power + part[length : length + count]
                length += size
            if length == gram:
                break
            part = part[:-size] * power + part[size:]
            size, power = 2 * size, power * power
        mixed = (whole ^ (whole >> np.uint64(32))) * _MIX
    return (mixed >> np.uint64(32)).astype(np.uint32)


def winnow(hashes: np.ndarray, window: int = WINDOW) -> Fingerprint:
    """The least hash of every window of ``window`` hashes, rightmost ties, each position once."""
    window = min(window, len(hashes))
    if not window:
        return Fingerprint(hashes, np.zeros(0, np.int64))
    chosen, size = np.arange(len(hashes)), 1
    while size < window:  # windows twice as wide, or overlapping for the last step
        step = min(size, window - size)
        left, right = chosen[:-step], chosen[step:]
        chosen = np.where(hashes[right] <= hashes[left], right, left)
        size += step
    positions = chosen[np.r_[True, chosen[1:] != chosen[:-1]]]
    return Fingerprint(hashes[positions], positions)


def likeness(one: Fingerprint, other: Fingerprint) -> float:
    """Shared part of two fingerprints' distinct hashes (Jaccard); 1 for two empty ones."""
    a, b = np.unique(one.hashes), np.unique(other.hashes)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - shared
    return shared / either if either else 1.0


def text_fingerprint(text: str | None) -> Fingerprint:
    return winnow(gram_hashes(code_points(text or "")))


def digest(fingerprint: Fingerprint) -> str:
    """One short name for hashes and positions together; equal texts have equal ones."""
    return xxh3_128_hexdigest(fingerprint.hashes.tobytes() + fingerprint.positions.tobytes())


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, hashes, positions) of every document, both arrays in text order.

    NULL counts as the empty text, whose arrays are empty.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("hashes", T.ArrayType(T.LongType())),
        T.StructField("positions", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text.as_py()) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([f.hashes.astype(np.int64) for f in found], pa.list_(pa.int64())),
                pa.array([f.positions for f in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def compare_versions(
    docs: DataFrame, versions: list[str], carry: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint each text and other versions of it in the same row, and say how alike they are.

    Gives the id, the columns named in ``carry``, ``fingerprint`` (its digest),
    and for each column in ``versions`` its ``<name>_fingerprint`` and
    ``<name>_likeness``, from 0 to 1.  NULL counts as the empty text.
    """
    kept = [id_col, *carry]
    schema = T.StructType([docs.schema[name] for name in kept] + [T.StructField("fingerprint", T.StringType())])
    for name in versions:
        schema.add(f"{name}_fingerprint", T.StringType()).add(f"{name}_likeness", T.DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in zip(*batch.columns[len(kept) :]):
                own, *others = (text_fingerprint(text.as_py()) for text in texts)
                rows.append([digest(own), *(x for other in others for x in (digest(other), likeness(own, other)))])
            found = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *found], names=schema.names)

    types = [pa.string(), *[pa.string(), pa.float64()] * len(versions)]
    return docs.select(*kept, text_col, *versions).mapInArrow(run, schema)
