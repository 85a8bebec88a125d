"""Jobs over the station list, and jobs that label observations with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import workspace
from isobar.functions import stations as st
from isobar.operators import joins, metrics, ordering, records
from isobar.operators import stations as ops
from isobar.sinks.folders import replace_output
from isobar.sinks.text import write_delimited
from isobar.plans import sql_fragments as sql
from isobar.sources import tables
from isobar.sources.text import read_written_lines


def station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated station list: one row per id, last line winning."""
    return ops.dedupe_stations(ops.parse_stations(tables.station_lines(spark, tables_dir)))


def parse_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_stations(tables.station_lines(spark, tables_dir))


def dedupe_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_table(spark, tables_dir)


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_station_ids(ops.parse_stations(tables.station_lines(spark, tables_dir)))


def apply_station_update(spark: SparkSession, table_path: str, update_lines: DataFrame) -> None:
    """Merge newly delivered station lines into the stored table, in place.

    The merged table is written beside the stored one and swapped in when
    complete, so a failed merge changes nothing; applying the same update
    again gives the same table.
    """
    current = spark.read.parquet(table_path)
    merged = ops.upsert_stations(current, ops.parse_stations(update_lines))
    replace_output(spark, table_path, lambda staging: merged.write.parquet(staging))


def upsert_station_names(spark: SparkSession, tables_dir: str, update_suffix: str = "stations-3.txt") -> DataFrame:
    """Store the list without the newest file, then merge that file into it."""
    lines = tables.station_lines(spark, tables_dir)
    is_update = F.col("source_file").endswith(update_suffix)
    table = workspace.new_output_dir(spark, "station-table")
    ops.dedupe_stations(ops.parse_stations(lines.where(~is_update))).write.parquet(table)
    apply_station_update(spark, table, lines.where(is_update))
    return spark.read.parquet(table)


def write_delimited_text(spark: SparkSession, tables_dir: str, compression: str | None = None) -> DataFrame:
    """The station table as 'station_id TAB station_name' lines, read back."""
    out = workspace.new_output_dir(spark, "stations-text")
    write_delimited(station_table(spark, tables_dir), out, ["station_id", "station_name"], compression=compression)
    return read_written_lines(spark, out).select(F.col("value").alias("line"))


def join_records_with_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation line of a listed station with the station's name.

    Written as 'station_id TAB station_name TAB line' text and read back.
    """
    observations = joins.observation_station_ids(tables.observation_lines(spark, tables_dir))
    joined = joins.join_station_names(observations, station_table(spark, tables_dir))
    out = workspace.new_output_dir(spark, "records-with-station-names")
    write_delimited(joined, out, ["station_id", "station_name", "value"])
    return read_named_records(spark, out)


def read_named_records(spark: SparkSession, path: str) -> DataFrame:
    """Read 'station_id TAB station_name TAB line' text back into columns.

    Listed ids are 12 characters and names exactly 29, so the fields are cut
    by position: a tab inside a name or a line cannot shift them.
    """
    text = read_written_lines(spark, path)
    return text.select(
        F.substring("value", 1, 12).alias("station_id"),
        F.substring("value", 14, st.NAME_WIDTH).alias("station_name"),
        F.substring("value", 15 + st.NAME_WIDTH, 1 << 30).alias("value"),
    )


def lookup_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    observations = joins.observation_station_ids(tables.observation_lines(spark, tables_dir))
    return joins.lookup_station_names(observations, station_table(spark, tables_dir))


def max_temperature_by_station_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid reading per station id, labelled with its display name.

    Aggregated per station before the join, so only one row per station
    meets the station list.  Also written as 'station_name TAB max' text.
    """
    valid = records.filter_valid(records.parse_observations(tables.observation_lines(spark, tables_dir)))
    per_station = metrics.max_temperature_by_station(valid)
    named = joins.join_station_names(per_station, station_table(spark, tables_dir), how="left")
    result = ops.with_display_name(named).select("station_id", "station_name", "max_temperature")
    out = workspace.new_output_dir(spark, "max-temperature-by-station-name")
    result.write.parquet(out)
    write_delimited(spark.read.parquet(out), out + "-text", ["station_name", "max_temperature"])
    return spark.read.parquet(out)


def hottest_station_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, one line holding the year's hottest valid reading, with its station's name.

    Ties go to the smallest station id, then the smallest line, so reruns agree.
    """
    valid = records.filter_valid(records.parse_observations(tables.observation_lines(spark, tables_dir)))
    hottest = ordering.first_per_group(
        valid.select("year", "temperature", "station_id", "value"),
        "year",
        [F.col("temperature").desc(), F.col("station_id"), F.col("value")],
    )
    named = joins.join_station_names(hottest, station_table(spark, tables_dir), how="left")
    return named.select("year", "temperature", "station_id", st.display_name("station_name", "station_id").alias("station_name"), "value")


def observations_without_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation station ids missing from the station list, with line counts."""
    observations = joins.observation_station_ids(tables.observation_lines(spark, tables_dir))
    counts = observations.groupBy("station_id").agg(F.count(F.lit(1)).alias("line_count"))
    known = ops.parse_stations(tables.station_lines(spark, tables_dir)).select("station_id")
    return joins.stations_without_entry(counts, known)


def union_tagged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = ops.parse_stations(tables.station_lines(spark, tables_dir))
    observations = joins.observation_station_ids(tables.observation_lines(spark, tables_dir))
    return joins.union_tagged_sources(stations, observations)


# Reference SQL (DuckDB over the input tables) for the jobs above.
PARSE_STATIONS_SQL = "WITH" + sql.STATIONS_CTE + """
SELECT station_id, station_name, source_file, line_offset FROM station_rows"""

DEDUPE_STATIONS_SQL = "WITH" + sql.STATIONS_CTE + """
SELECT station_id, station_name, source_file, line_offset FROM stations"""

DUPLICATE_STATION_IDS_SQL = "WITH" + sql.STATIONS_CTE + """
SELECT station_id, count(*) AS line_count, count(DISTINCT station_name) AS name_count
FROM station_rows GROUP BY station_id HAVING count(*) >= 2"""

UPSERT_STATION_NAMES_SQL = "WITH" + sql.STATIONS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, source_file LIKE '%stations-3.txt'
                                 ORDER BY source_file DESC, line_offset DESC) AS rn,
           source_file LIKE '%stations-3.txt' AS is_update
    FROM station_rows
)
SELECT station_id, station_name, source_file, line_offset FROM ranked
WHERE rn = 1 AND (is_update OR station_id NOT IN (SELECT station_id FROM ranked WHERE is_update))"""

WRITE_DELIMITED_TEXT_SQL = "WITH" + sql.STATIONS_CTE + """
SELECT station_id || chr(9) || station_name AS line FROM stations"""

JOIN_RECORDS_WITH_STATION_NAMES_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATION_STATIONS_CTE + """
SELECT o.station_id, s.station_name, o.value FROM obs_stations o JOIN stations s USING (station_id)"""

LOOKUP_STATION_NAMES_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATION_STATIONS_CTE + """
SELECT station_id, """ + sql.DISPLAY_NAME + """ AS station_name
FROM (SELECT DISTINCT station_id FROM obs_stations) o LEFT JOIN stations s USING (station_id)"""

MAX_TEMPERATURE_BY_STATION_NAME_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATIONS_CTE + """
SELECT station_id, """ + sql.DISPLAY_NAME + """ AS station_name, max_temperature
FROM (SELECT station_id, max(temperature) AS max_temperature FROM obs WHERE valid GROUP BY station_id) m
LEFT JOIN stations s USING (station_id)"""

HOTTEST_STATION_PER_YEAR_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATIONS_CTE + """,
hottest AS (
    SELECT year, temperature, station_id, value
    FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY temperature DESC, station_id, value) AS rn
          FROM obs WHERE valid)
    WHERE rn = 1
)
SELECT year, temperature, station_id, """ + sql.DISPLAY_NAME + """ AS station_name, value
FROM hottest LEFT JOIN stations s USING (station_id)"""

OBSERVATIONS_WITHOUT_STATION_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATION_STATIONS_CTE + """
SELECT station_id, count(*) AS line_count FROM obs_stations
WHERE station_id NOT IN (SELECT station_id FROM station_rows)
GROUP BY station_id"""

UNION_TAGGED_SOURCES_SQL = "WITH" + sql.STATIONS_CTE + "," + sql.OBSERVATION_STATIONS_CTE + """
SELECT station_id, '0' AS tag, station_name AS payload FROM station_rows
UNION ALL
SELECT station_id, '1' AS tag, value AS payload FROM obs_stations"""
