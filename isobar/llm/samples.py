"""Samples of rows that depend on their ids alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_of(*keys: str | Column, seed: int = 0) -> Column:
    """A number from 0 up to 1, evenly spread over rows and the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") / F.lit(float(1 << 53))


def remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``divisor``: deals documents into fixed folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor
