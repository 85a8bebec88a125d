"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar import workspace


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Used where a result is read more than once: the lineage ends at files every
    executor can reach, so a lost executor costs a re-read, not a recomputation.
    """
    path = workspace.new_output_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
