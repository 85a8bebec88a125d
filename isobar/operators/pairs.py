"""Operators on tab-separated integer pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.pairs import int32_field, tab_field


def parse_int_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``first, second`` (the first two tab-separated fields) and ``ok``.

    Further fields are ignored.  A field that is missing or not a 32-bit
    decimal integer is NULL, and ``ok`` is false unless both are integers.
    """
    v = F.col(value)
    parsed = lines.withColumns({"first": int32_field(tab_field(v, 1)), "second": int32_field(tab_field(v, 2))})
    return parsed.withColumn("ok", F.col("first").isNotNull() & F.col("second").isNotNull())


def max_second_per_first(pairs: DataFrame) -> DataFrame:
    """``first, second``: the largest second of each first, over parsed pairs."""
    return pairs.where("ok").groupBy("first").agg(F.max("second").alias("second"))
