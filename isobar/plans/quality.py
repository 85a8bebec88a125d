"""Data-quality and summary reports over observation lines and job counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions import observations as obs
from isobar.operators import metrics, records
from isobar.plans import sql_fragments as sql
from isobar.sources import tables


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_observations(tables.observation_lines(spark, tables_dir))


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_valid(_parsed(spark, tables_dir))


def record_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.record_counters(_parsed(spark, tables_dir))


def quality_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.quality_histogram(_parsed(spark, tables_dir))


def missing_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.missing_percentage(_parsed(spark, tables_dir))


def missing_percentage_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    with_station = _parsed(spark, tables_dir).where(obs.has_station("value"))
    return metrics.missing_percentage_by_station(with_station)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.status_counts(records.classify_observations(_parsed(spark, tables_dir)))


def status_counts_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.status_counts_by_station_year(records.classify_observations(_parsed(spark, tables_dir)))


def lines_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.lines_per_source_file(records.classify_observations(_parsed(spark, tables_dir)))


def suspect_readings_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.suspect_readings_by_station(_valid(spark, tables_dir))


def max_temperature_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.max_temperature_by_station_year(_valid(spark, tables_dir))


def latest_observation_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the valid reading with the latest observation time.

    When several readings share that time, the highest one is reported.
    """
    timed = records.with_observation_time(_valid(spark, tables_dir)).where(F.col("observed_at").isNotNull())
    latest = timed.groupBy("station_id", "observed_at").agg(F.max("temperature").alias("temperature"))
    return latest.groupBy("station_id").agg(
        F.max("observed_at").alias("observed_at"), F.max_by("temperature", "observed_at").alias("temperature")
    )


def duplicate_observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation lines loaded more than once, resent files folded into their originals."""
    return metrics.duplicate_lines(tables.observation_lines(spark, tables_dir))


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the span of years with valid readings and the gaps inside it."""
    return metrics.station_year_coverage(_valid(spark, tables_dir))


def missing_percentage_for_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.missing_percentage_for_jobs(tables.job_counters(spark, tables_dir))


# Reference SQL (DuckDB over the input tables) for the reports above.
RECORD_COUNTERS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT count(*) AS input_records,
       count(*) FILTER (WHERE temperature = 9999) AS missing,
       count(*) FILTER (WHERE temperature IS NULL) AS malformed
FROM obs"""

QUALITY_HISTOGRAM_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT quality, count(*) AS line_count FROM obs GROUP BY quality"""

MISSING_PERCENTAGE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT count(*) AS input_records,
       count(*) FILTER (WHERE temperature = 9999) AS missing,
       CASE WHEN count(*) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE temperature = 9999) / count(*) END::DOUBLE AS missing_percentage
FROM obs"""

MISSING_PERCENTAGE_BY_STATION_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, count(*) AS input_records,
       count(*) FILTER (WHERE temperature = 9999) AS missing,
       (100.0::DOUBLE * count(*) FILTER (WHERE temperature = 9999) / count(*))::DOUBLE AS missing_percentage
FROM obs WHERE length(value) >= 15 GROUP BY station_id"""

STATUS_COUNTS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT status, count(*) AS line_count FROM obs GROUP BY status"""

STATUS_COUNTS_BY_STATION_YEAR_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year, count(*) AS total,
       count(*) FILTER (WHERE status = 'VALID') AS valid,
       count(*) FILTER (WHERE status = 'MISSING') AS missing,
       count(*) FILTER (WHERE status = 'MALFORMED') AS malformed,
       count(*) FILTER (WHERE status = 'BAD_QUALITY') AS bad_quality,
       (100.0::DOUBLE * count(*) FILTER (WHERE status = 'MISSING') / count(*))::DOUBLE AS missing_percentage
FROM obs WHERE year IS NOT NULL GROUP BY station_id, year"""

LINES_PER_SOURCE_FILE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT source_file, count(*) AS line_count,
       count(*) FILTER (WHERE status = 'VALID') AS valid,
       count(*) FILTER (WHERE status = 'MISSING') AS missing,
       count(*) FILTER (WHERE status = 'MALFORMED') AS malformed,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM obs GROUP BY source_file"""

SUSPECT_READINGS_BY_STATION_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, count(*) AS valid_count, count(*) FILTER (WHERE temperature > 200) AS suspect_count
FROM obs WHERE valid GROUP BY station_id"""

MAX_TEMPERATURE_BY_STATION_YEAR_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year, max(temperature) AS max_temperature, count(*) AS valid_count
FROM obs WHERE valid GROUP BY station_id, year"""

LATEST_OBSERVATION_PER_STATION_SQL = "WITH" + sql.OBSERVATIONS_CTE + """,
timed AS (
    SELECT station_id, temperature,
           CASE WHEN regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
                THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS observed_at
    FROM obs WHERE valid
)
SELECT station_id, observed_at, max(temperature) AS temperature
FROM (SELECT *, max(observed_at) OVER (PARTITION BY station_id) AS latest FROM timed WHERE observed_at IS NOT NULL)
WHERE observed_at = latest
GROUP BY station_id, observed_at"""

MISSING_PERCENTAGE_FOR_JOBS_SQL = """
WITH counters AS (SELECT DISTINCT job_id, attempt, counter_group, counter_name, value FROM job_counters),
latest AS (SELECT job_id, max(attempt) AS attempt FROM counters GROUP BY job_id),
picked AS (
    SELECT l.job_id, l.attempt,
           max(c.value) FILTER (WHERE c.counter_group = 'TaskCounter' AND c.counter_name = 'MAP_INPUT_RECORDS') AS input_records,
           max(c.value) FILTER (WHERE c.counter_group = 'Temperature' AND c.counter_name = 'MISSING') AS missing
    FROM latest l JOIN counters c ON c.job_id = l.job_id AND c.attempt = l.attempt
    GROUP BY l.job_id, l.attempt
)
SELECT job_id, attempt, input_records, missing,
       CASE WHEN input_records <> 0 THEN 100.0::DOUBLE * missing / input_records END::DOUBLE AS missing_percentage
FROM picked"""

DUPLICATE_OBSERVATION_LINES_SQL = """
SELECT CASE WHEN suffix(source_file, '.resent') THEN substring(source_file, 1, length(source_file) - 7)
            ELSE source_file END AS source_file,
       line_offset, value, count(*) AS copies, bool_or(suffix(source_file, '.resent')) AS resent
FROM observation_lines
GROUP BY 1, line_offset, value
HAVING count(*) >= 2"""

STATION_YEAR_COVERAGE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS years_with_readings,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS missing_years
FROM obs WHERE valid GROUP BY station_id"""
