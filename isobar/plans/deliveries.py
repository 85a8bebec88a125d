"""Jobs that bring stored results up to date after files were delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar import workspace
from isobar.functions import stations as st
from isobar.operators import deliveries, joins, records
from isobar.plans import sql_fragments as sql
from isobar.plans.stations import station_table
from isobar.plans.yearly_max import yearly_max
from isobar.sinks.folders import replace_output
from isobar.sources import tables


def all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.observation_lines(spark, tables_dir).unionByName(tables.resent_lines(spark, tables_dir))


def resent_file_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file delivered again, the lines that differ from the file it replaces."""
    return deliveries.differences(all_lines(spark, tables_dir))


def apply_deliveries(spark: SparkSession, stored: DataFrame, delivered: DataFrame, output: str) -> DataFrame:
    """Put the stored lines with the deliveries applied in place at ``output``; applying them again changes nothing."""
    updated = deliveries.current_lines(stored.unionByName(delivered))
    replace_output(spark, output, lambda staging: updated.write.parquet(staging))
    return spark.read.schema(stored.schema).parquet(output)


def apply_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with files that were delivered again in place of their earlier versions."""
    out = workspace.new_output_dir(spark, "observation-table")
    return apply_deliveries(spark, tables.observation_lines(spark, tables_dir), tables.resent_lines(spark, tables_dir), out)


def restate(spark: SparkSession, table_path: str, lines: DataFrame) -> None:
    """Correct the stored yearly maxima from all ``lines`` ever received, keeping the stored ones beside them."""
    stored = spark.read.parquet(table_path).selectExpr("year", "max_temperature as previous_max_temperature")
    restated = yearly_max(deliveries.current_lines(lines)).join(stored, "year", "left")
    replace_output(spark, table_path, lambda staging: restated.write.parquet(staging))


def restate_yearly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the yearly maxima of the observation table, then correct them for the files delivered again."""
    table = workspace.new_output_dir(spark, "yearly-max-table")
    yearly_max(tables.observation_lines(spark, tables_dir)).write.parquet(table)
    restate(spark, table, all_lines(spark, tables_dir))
    return spark.read.parquet(table)


def build_observation_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All delivered lines as the table analysts query: current versions only, each line once, parsed and with station names.

    The table has a folder for each year.  Malformed lines go to a quarantine
    table beside it, with the file and offset they came from.
    """
    out = output or workspace.new_output_dir(spark, "observations")
    parsed = records.parse_observations(deliveries.current_lines(all_lines(spark, tables_dir)))
    clean, malformed = records.split_malformed(parsed)
    named = joins.join_station_names(clean.dropDuplicates(["value"]), station_table(spark, tables_dir), how="left")
    table = records.with_observation_time(named).select(
        "station_id", st.display_name("station_name", "station_id").alias("station_name"), "year", "observed_at", "temperature", "quality"
    )
    replace_output(spark, f"{out}/quarantine", lambda staging: malformed.select(*records.QUARANTINE_COLUMNS).write.parquet(staging))
    replace_output(spark, f"{out}/table", lambda staging: table.hint("rebalance", "year").write.partitionBy("year").parquet(staging))
    return spark.read.schema(table.schema).parquet(f"{out}/table").select(*table.columns)


# Reference SQL (DuckDB over the input tables) for the jobs above.
APPLY_RESENT_FILES_SQL = sql.DELIVERY_VERSIONS_CTE + """
SELECT source_file, line_offset, value, received_at FROM current_lines"""

_MAX_BY_YEAR = """
SELECT CAST(substring(value, 16, 4) AS INTEGER) AS year, max(CAST(substring(value, 88, 5) AS INTEGER)) AS max_temperature
FROM {} WHERE regexp_matches(value, '^.{{15}}[0-9]{{4}}.{{68}}[+-][0-9]{{4}}[01459]') AND substring(value, 88, 5) <> '+9999' GROUP BY 1"""

RESTATE_YEARLY_MAX_SQL = sql.DELIVERY_VERSIONS_CTE + f"""
SELECT n.year, n.max_temperature, o.max_temperature AS previous_max_temperature
FROM ({_MAX_BY_YEAR.format("current_lines")}) n LEFT JOIN ({_MAX_BY_YEAR.format("observation_lines")}) o USING (year)"""

RESENT_FILE_DIFFERENCES_SQL = """
WITH counts AS (
    SELECT source_file, value, count(DISTINCT line_offset) AS n
    FROM (SELECT * FROM observation_lines UNION ALL SELECT * FROM resent_lines) GROUP BY ALL
),
deliveries AS (
    SELECT DISTINCT source_file, left(source_file, length(source_file) - 7) AS replaced_file FROM counts WHERE source_file LIKE '%.resent'
),
compared AS (
    SELECT d.source_file, d.replaced_file, c.value, sum(CASE WHEN c.source_file = d.source_file THEN n ELSE -n END) AS more
    FROM deliveries d JOIN counts c ON c.source_file IN (d.source_file, d.replaced_file) GROUP BY ALL
)
SELECT source_file, replaced_file, value, CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(more) AS BIGINT) AS line_count
FROM compared WHERE more <> 0"""


BUILD_OBSERVATION_TABLE_SQL = sql.DELIVERY_VERSIONS_CTE + "," + sql.STATIONS_CTE + """,
lines AS (
    SELECT DISTINCT value, substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id FROM current_lines
    WHERE regexp_matches(value, '^.{15}[0-9]{4}.{68}[+-][0-9]{4}.')
)
SELECT station_id, """ + sql.DISPLAY_NAME + """ AS station_name, CAST(substring(value, 16, 4) AS INTEGER) AS year,
       CASE WHEN regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
            THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS observed_at,
       CAST(substring(value, 88, 5) AS INTEGER) AS temperature, substring(value, 93, 1) AS quality
FROM lines LEFT JOIN stations s USING (station_id)"""
