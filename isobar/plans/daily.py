"""The daily climate table: what each station measured on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import workspace
from isobar.functions import observations as obs
from isobar.operators import deliveries, records
from isobar.plans import sql_fragments as sql
from isobar.plans.deliveries import all_lines
from isobar.sinks.folders import replace_output


def summaries(lines: DataFrame) -> DataFrame:
    """Per station and day with a temperature: readings, mean, least and largest temperature, and the means of the other elements.

    Each element counts where it was measured, also in lines without a
    temperature.  Equal lines count once.
    """
    elements = {"dew_point": obs.dew_point(), "pressure": obs.pressure(), "wind_speed": obs.wind_speed()}
    parsed = lines.where(F.length("value") >= obs.MIN_LINE_LENGTH).select(
        "value", obs.station_id().alias("station_id"), obs.measured_temperature().alias("temperature"), *[c.alias(name) for name, c in elements.items()]
    )
    return (
        records.dated_readings(parsed, *elements)
        .groupBy("station_id", "day")
        .agg(
            F.count("temperature").alias("reading_count"),
            F.avg("temperature").alias("mean_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            *[F.avg(name).alias(f"mean_{name}") for name in elements],
        )
        .where("reading_count > 0")
    )


def write_summaries(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace the table at ``output`` by the summaries of the current versions of all delivered ``lines``.

    The table has a folder for each year, so that a filter on ``year`` reads
    those years only.  Files given twice change nothing.
    """
    table = summaries(deliveries.current_versions(lines)).withColumn("year", F.year("day"))
    replace_output(spark, output, lambda staging: table.hint("rebalance", "year").write.partitionBy("year").parquet(staging))
    return spark.read.schema(table.schema).parquet(output)


def daily_station_summaries(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    out = output or workspace.new_output_dir(spark, "daily-summaries")
    return write_summaries(spark, all_lines(spark, tables_dir), out).drop("year")


def _element_sql(start: int, width: int, pattern: str, missing: str) -> str:
    field = f"substring(value, {start}, {width})"
    is_good = f"regexp_full_match(substring(value, {start}, {width + 1}), '{pattern}[01459]') AND {field} <> '{missing}'"
    return f"CASE WHEN {is_good} THEN CAST({field} AS INTEGER) END"


# Reference SQL (DuckDB over the input tables) for the job above.
DAILY_STATION_SUMMARIES_SQL = sql.DELIVERY_VERSIONS_CTE + f""",
parsed AS (
    SELECT substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id,
           CASE WHEN regexp_full_match(substring(value, 16, 8), '[0-9]{{8}}')
                THEN CAST(try_strptime(substring(value, 16, 8), '%Y%m%d') AS DATE) END AS day,
           {_element_sql(88, 5, "[+-][0-9]{4}", "+9999")} AS temperature, {_element_sql(94, 5, "[+-][0-9]{4}", "+9999")} AS dew_point,
           {_element_sql(100, 5, "[0-9]{5}", "99999")} AS pressure, {_element_sql(66, 4, "[0-9]{4}", "9999")} AS wind_speed
    FROM (SELECT DISTINCT value FROM current_lines WHERE length(value) >= 93)
)
SELECT station_id, day, count(temperature) AS reading_count, avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(dew_point) AS mean_dew_point, avg(pressure) AS mean_pressure, avg(wind_speed) AS mean_wind_speed
FROM parsed WHERE day IS NOT NULL GROUP BY ALL HAVING count(temperature) > 0"""
