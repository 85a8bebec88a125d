"""The yearly maximum temperature and its variants.

The plan is: scan the ``value`` column, parse and filter in one fused stage,
partial ``max`` per year inside each task, shuffle one row per year and task,
final ``max``, write.  The result has one row per year, so it is tiny
whatever the input size.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from isobar import workspace
from isobar.functions import observations as obs
from isobar.plans import sql_fragments as sql
from isobar.operators import metrics, ordering, records
from isobar.sinks.folders import replace_output
from isobar.sinks.text import write_delimited
from isobar.sources import tables
from isobar.sources.text import read_delimited

log = logging.getLogger("isobar")

YEARLY_MAX_SCHEMA = StructType([StructField("year", IntegerType()), StructField("max_temperature", IntegerType())])


def yearly_max(lines: DataFrame) -> DataFrame:
    """``year, max_temperature`` over the valid readings of raw lines."""
    return metrics.max_temperature_by_year(records.filter_valid(records.parse_observations(lines)))


def write_yearly_max(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """'year TAB max_temperature' lines, gzip-compressed, one file."""
    write_delimited(result, path, ["year", "max_temperature"], compression="gzip", num_files=1, mode=mode)


def read_yearly_max(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, YEARLY_MAX_SCHEMA)


def max_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maximum of all observation lines, written as gzipped text and read back."""
    out = workspace.new_output_dir(spark, "max-temperature-by-year")
    write_yearly_max(yearly_max(tables.observation_lines(spark, tables_dir)), out)
    return read_yearly_max(spark, out)


def max_temperature_with_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maximum plus record counters from a single scan of the lines.

    One aggregation per (year, quality) yields a small summary; the yearly
    maximum is written from it and the counters (input lines, malformed and
    missing readings, lines per quality code) are derived from it, so the
    observation lines are read once.
    """
    parsed = records.parse_observations(tables.observation_lines(spark, tables_dir))
    summary = metrics.yearly_quality_summary(parsed).checkpoint(eager=True)
    write_yearly_max(metrics.yearly_max_from_summary(summary), workspace.new_output_dir(spark, "max-temperature-with-counters"))
    return metrics.counters_from_summary(summary)


def append_job_counters(spark: SparkSession, tables_dir: str, job_id: str = "job_1800000000000_0001") -> DataFrame:
    """Run the yearly-maximum job and add its counters to the job history, as the job's next attempt.

    The counters are added only once the maximum is written, so a failed run leaves none.
    """
    counters = max_temperature_with_counters(spark, tables_dir)
    history = tables.job_counters(spark, tables_dir)
    attempts = history.where(F.col("job_id") == job_id).agg(F.max("attempt")).first()[0] or 0
    added = counters.select(
        F.lit(job_id).alias("job_id"),
        F.lit(attempts + 1).alias("attempt"),
        "counter_group",
        "counter_name",
        "value",
        F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("finished_at"),
    )
    out = workspace.new_output_dir(spark, "job-history")
    history.unionByName(added).write.parquet(out)
    return spark.read.schema(tables.JOB_COUNTERS).parquet(out)


def max_temperature_by_year_with_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The early job: lenient sign parsing, an ``OVER_20`` counter of suspect readings.

    Each valid reading is counted once.  The yearly maximum is written as
    gzipped 'year TAB max' text; the per-year suspect counts come from the
    same aggregation, and their total is the ``OVER_20`` counter.
    """
    lines = tables.observation_lines(spark, tables_dir).where(obs.is_valid_line_lenient("value"))
    per_year = metrics.max_and_suspects_by_year(records.parse_lenient(lines)).checkpoint(eager=True)
    write_yearly_max(per_year, workspace.new_output_dir(spark, "max-temperature-early"))
    log.info("Temperature OVER_20=%s", per_year.agg(F.sum("suspect_count")).first()[0] or 0)
    return per_year.select("year", "max_temperature", "suspect_count")


def hottest_reading_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maximum found by ordering each year's readings, hottest first.

    Equal to :func:`max_temperature_by_year`.  The ranking window keeps one
    row per year and task before the shuffle.  Written as 'year TAB
    temperature' text.
    """
    valid = records.filter_valid(records.parse_observations(tables.observation_lines(spark, tables_dir)))
    hottest = ordering.first_per_group(valid.select("year", "temperature"), "year", [F.col("temperature").desc()])
    out = workspace.new_output_dir(spark, "hottest-reading-per-year")
    write_delimited(hottest, out, ["year", "temperature"], num_files=1)
    schema = StructType([StructField("year", IntegerType()), StructField("temperature", IntegerType())])
    return read_delimited(spark, out, schema)


def refresh_yearly_max_output(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Replace the output at ``path`` with a fresh yearly maximum of ``lines``.

    The new result is written to a staging folder and swapped in only once it
    is complete, so a failed run leaves the previous output in place and a
    rerun gives the same output.
    """
    result = yearly_max(lines)
    replace_output(spark, path, lambda staging: write_yearly_max(result, staging))


def refresh_yearly_max(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Refresh the yearly-maximum output folder and read it back."""
    out = output or workspace.new_output_dir(spark, "yearly-max-refresh")
    refresh_yearly_max_output(spark, tables.observation_lines(spark, tables_dir), out)
    return read_yearly_max(spark, out)


def merge_increment(spark: SparkSession, table_path: str, increment: DataFrame) -> DataFrame:
    """The stored yearly-maximum table with new lines folded in.

    A year takes the new maximum only when it is new or higher, so folding
    the same increment in again changes nothing.
    """
    stored = spark.read.parquet(table_path)
    fresh = yearly_max(increment).withColumnRenamed("max_temperature", "new_max")
    changed = (
        fresh.join(stored, "year", "left")
        .where(F.col("max_temperature").isNull() | (F.col("new_max") > F.col("max_temperature")))
        .select("year", F.col("new_max").alias("max_temperature"))
    )
    merged = stored.join(changed.select("year"), "year", "left_anti").unionByName(changed)
    return merged


def upsert_increment(spark: SparkSession, table_path: str, increment: DataFrame) -> None:
    """Update the stored table at ``table_path`` in place with new lines.

    The merged table is written beside it and swapped in when complete, so
    readers see the old or the new table, never a partial one.
    """
    merged = merge_increment(spark, table_path, increment)
    replace_output(spark, table_path, lambda staging: merged.write.parquet(staging))


def merge_yearly_max_increment(spark: SparkSession, tables_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Build the table from lines received before ``cutoff``, then upsert the rest."""
    lines = tables.observation_lines(spark, tables_dir)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    table = workspace.new_output_dir(spark, "yearly-max-table")
    yearly_max(lines.where(before)).write.parquet(table)
    upsert_increment(spark, table, lines.where(~before))
    return spark.read.parquet(table)


# Reference SQL (DuckDB over the input tables) for the jobs above.
MAX_TEMPERATURE_BY_YEAR_SQL = "WITH" + sql.OBSERVATIONS_CTE + sql.YEARLY_MAX_SELECT

MAX_TEMPERATURE_WITH_COUNTERS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT 'TaskCounter' AS counter_group, 'MAP_INPUT_RECORDS' AS counter_name, count(*) AS value FROM obs
UNION ALL SELECT 'Temperature', 'MALFORMED', count(*) FILTER (WHERE temperature IS NULL) FROM obs
UNION ALL SELECT 'Temperature', 'MISSING', count(*) FILTER (WHERE temperature = 9999) FROM obs
UNION ALL SELECT 'TemperatureQuality', quality, count(*) FROM obs GROUP BY quality"""

MAX_TEMPERATURE_BY_YEAR_WITH_SUSPECTS_SQL = """
WITH lenient AS (
    SELECT CASE WHEN regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
                THEN CAST(substring(value, 16, 4) AS INTEGER) END AS year,
           CASE WHEN length(value) < 93 THEN NULL
                WHEN substring(value, 88, 1) = '+' AND regexp_full_match(substring(value, 89, 4), '[+-]?[0-9]+')
                THEN CAST(substring(value, 89, 4) AS INTEGER)
                WHEN substring(value, 88, 1) <> '+' AND regexp_full_match(substring(value, 88, 5), '[+-]?[0-9]+')
                THEN CAST(substring(value, 88, 5) AS INTEGER) END AS temperature,
           substring(value, 93, 1) AS quality
    FROM observation_lines
)
SELECT year, max(temperature) AS max_temperature, count(*) FILTER (WHERE temperature > 200) AS suspect_count
FROM lenient
WHERE year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')
GROUP BY year"""

HOTTEST_READING_PER_YEAR_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT year, max(temperature) AS temperature FROM obs WHERE valid GROUP BY year"""

REFRESH_YEARLY_MAX_SQL = MAX_TEMPERATURE_BY_YEAR_SQL
MERGE_YEARLY_MAX_INCREMENT_SQL = MAX_TEMPERATURE_BY_YEAR_SQL
