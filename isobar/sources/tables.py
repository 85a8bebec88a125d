"""Declared schemas of the raw input tables, and a reader that applies them.

Inputs are read with an explicit schema, never inferred, so a job fails fast
on a layout change and the Parquet scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OBSERVATION_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_offset", LongType()),
        StructField("value", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

STATION_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_offset", LongType()),
        StructField("value", StringType()),
    ]
)

PAIR_LINES = STATION_LINES
RESENT_LINES = OBSERVATION_LINES

SMALL_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("content", BinaryType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)

JOB_COUNTERS = StructType(
    [
        StructField("job_id", StringType()),
        StructField("attempt", IntegerType()),
        StructField("counter_group", StringType()),
        StructField("counter_name", StringType()),
        StructField("value", LongType()),
        StructField("finished_at", TimestampNTZType()),
    ]
)

TEMPERATURE_PROBES = StructType(
    [
        StructField("probe_id", LongType()),
        StructField("temperature", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "observation_lines": OBSERVATION_LINES,
    "resent_lines": RESENT_LINES,
    "station_lines": STATION_LINES,
    "pair_lines": PAIR_LINES,
    "small_files": SMALL_FILES,
    "job_counters": JOB_COUNTERS,
    "temperature_probes": TEMPERATURE_PROBES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` datasets."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observation_lines")


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "resent_lines")


def station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_lines")


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_lines")


def small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "small_files")


def job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_counters")


def temperature_probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "temperature_probes")
