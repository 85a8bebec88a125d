"""Jobs over tab-separated integer pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar import workspace
from isobar.operators import ordering
from isobar.operators import pairs as ops
from isobar.functions.pairs import decimal_digit_table
from isobar.sinks.text import write_delimited
from isobar.sources import tables
from isobar.sources.text import read_delimited
from pyspark.sql.types import IntegerType, StructField, StructType

PAIR_SCHEMA = StructType([StructField("first", IntegerType()), StructField("second", IntegerType())])


def parse_int_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ops.parse_int_pairs(tables.pair_lines(spark, tables_dir))
    return parsed.select("source_file", "line_offset", "first", "second", "ok")


def max_second_per_first_job(lines: DataFrame, output: str, rejects: str) -> None:
    """Write 'first TAB second' for each first's largest second; quarantine bad lines.

    Rejected lines keep their file and offset.
    """
    parsed = ops.parse_int_pairs(lines)
    parsed.where("not ok").select("source_file", "line_offset", "value").write.parquet(rejects)
    write_delimited(ops.max_second_per_first(parsed), output, ["first", "second"])


def max_second_per_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = workspace.new_output_dir(spark, "max-second-per-first")
    max_second_per_first_job(tables.pair_lines(spark, tables_dir), f"{out}/result", f"{out}/rejected")
    return read_delimited(spark, f"{out}/result", PAIR_SCHEMA)


def secondary_sort_pairs(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Pairs placed by first, each partition ordered by first asc, second desc."""
    parsed = ops.parse_int_pairs(tables.pair_lines(spark, tables_dir)).where("ok").select("first", "second")
    placed = ordering.with_partition_position(ordering.secondary_sort(parsed, partitions))
    return placed.select("partition", "position", "first", "second")


def _int32_sql(field: str) -> str:
    """DuckDB expression: the field as a 32-bit integer, or NULL."""
    source, target = decimal_digit_table()
    digits = f"translate({field}, '{source}', '{target}')"
    wide = f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]+') THEN TRY_CAST({digits} AS HUGEINT) END"
    return f"CASE WHEN {wide} BETWEEN -2147483648 AND 2147483647 THEN CAST({wide} AS INTEGER) END"


# Reference SQL (DuckDB over the input tables) for the jobs above.
PARSE_INT_PAIRS_SQL = f"""
WITH fields AS (
    SELECT source_file, line_offset,
           {_int32_sql("split_part(value, chr(9), 1)")} AS first,
           {_int32_sql("split_part(value, chr(9), 2)")} AS second
    FROM pair_lines
)
SELECT source_file, line_offset, first, second, (first IS NOT NULL AND second IS NOT NULL) AS ok FROM fields"""

MAX_SECOND_PER_FIRST_SQL = f"""
SELECT first, max(second) AS second FROM ({PARSE_INT_PAIRS_SQL}) WHERE ok GROUP BY first"""
