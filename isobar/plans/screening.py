"""Readings checked against what their station usually measures, and estimates for those that are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions import observations as obs
from isobar.operators import records
from isobar.plans import climate
from isobar.sources import tables

# Lowest and highest air temperature ever measured on Earth, in tenths of a degree.
RECORD_LOW, RECORD_HIGH = -892, 567


def outlying_temperatures(valid: DataFrame, min_lines: int = 20, max_spreads: float = 5) -> DataFrame:
    """``station_id, month, temperature``: the readings far from the station's median of that calendar month.

    Far means more than ``max_spreads`` times the median distance from that
    median, where a month has ``min_lines`` readings or more.  Readings are
    counted by temperature first, so a busy station has a few thousand rows.
    """
    month = Window.partitionBy("station_id", "month")
    counts = records.dated_readings(valid).groupBy("station_id", F.month("day").alias("month"), "temperature").agg(F.count("*").alias("n"))
    distances = counts.withColumns(
        {"distance": F.abs(F.col("temperature") - F.percentile("temperature", F.lit(0.5), F.col("n")).over(month)), "lines": F.sum("n").over(month)}
    )
    spread = F.percentile("distance", F.lit(0.5), F.col("n")).over(month)
    return (
        distances.withColumn("spread", spread)
        .where((F.col("lines") >= min_lines) & (F.col("spread") > 0) & (F.col("distance") > max_spreads * F.col("spread")))
        .select("station_id", "month", "temperature")
    )


def screen(valid: DataFrame, min_lines: int = 20, max_spreads: float = 5) -> DataFrame:
    """One row per different line and check that it fails.

    ``record``: beyond the temperatures ever measured.  ``dew_point``: a dew
    point above the temperature.  ``outlier``: see :func:`outlying_temperatures`.
    """
    outliers = outlying_temperatures(valid, min_lines, max_spreads).withColumn("is_outlier", F.lit(True))
    lines = valid.select("value", "station_id", "temperature", F.month(obs.observed_on()).alias("month")).where("month IS NOT NULL")
    checks = {
        "record": ~F.col("temperature").between(RECORD_LOW, RECORD_HIGH),
        "dew_point": obs.dew_point() > F.col("temperature"),
        "outlier": F.col("is_outlier"),
    }
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in checks.items()]))
    checked = lines.join(outliers, ["station_id", "month", "temperature"], "left")
    return checked.select("value", "station_id", "temperature", F.explode(failed).alias("failed_check")).distinct()


def screen_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen(climate.valid_readings(spark, tables_dir))


HELD_OUT_DAYS = (5, 15, 25)


def estimates(lines: DataFrame, held_out_days: tuple[int, ...] = HELD_OUT_DAYS) -> DataFrame:
    """An estimate for every line without a temperature, and for the valid lines of the days held out to measure the error.

    An estimate is what its zone of ten degrees of latitude usually has in that
    calendar month, plus how far the station usually is from that, plus how far
    it is in that month.  All three are medians over the valid lines of other
    days, and the last two count less the fewer lines they rest on.  Unknown
    zones and months take the median of all lines; without any, the estimate is 0.
    """
    latitude = F.substring("value", 29, 6)
    zone = F.when(latitude.rlike(r"\A[+-][0-9]{5}\z"), F.floor(latitude.try_cast("int") / 10_000)).otherwise(99).cast("int")
    is_missing = F.substring("value", 88, 5) == "+9999"
    known = lines.where(F.length("value") >= obs.MIN_LINE_LENGTH).select(
        "value", obs.station_id().alias("station_id"), obs.observed_on().alias("day"), zone.alias("zone"),
        obs.measured_temperature().alias("temperature"), is_missing.alias("is_missing"),
    ).where("day IS NOT NULL AND (is_missing OR temperature IS NOT NULL)")
    is_held_out = ~F.col("is_missing") & F.dayofmonth("day").isin(*held_out_days)
    wanted = known.where(F.col("is_missing") | is_held_out).distinct().withColumns({"held_out": is_held_out, "month": F.month("day")})

    counts = (
        records.dated_readings(known.where(~F.col("is_missing") & ~is_held_out), "zone")
        .groupBy("station_id", "zone", F.month("day").alias("month"), "temperature").agg(F.count("*").alias("n"))
    )
    median = lambda column: F.percentile(column, F.lit(0.5), F.col("n"))
    damped = lambda column: median(column) * F.sum("n") / (F.sum("n") + 2)
    overall = counts.groupBy("temperature").agg(F.sum("n").alias("n")).agg(median("temperature").alias("overall"))
    zones = counts.groupBy("zone", "month", "temperature").agg(F.sum("n").alias("n")).groupBy("zone", "month").agg(median("temperature").alias("usual"))
    apart = counts.join(F.broadcast(zones), ["zone", "month"]).withColumn("apart", F.col("temperature") - F.col("usual"))  # 20 zones at most
    stations = apart.groupBy("station_id").agg(damped("apart").alias("station_apart"))
    months = (
        apart.join(stations, "station_id").withColumn("apart", F.col("apart") - F.col("station_apart"))
        .groupBy("station_id", "month").agg(damped("apart").alias("month_apart"))
    )
    parts = ["station_apart", "month_apart"]
    return (
        wanted.join(F.broadcast(zones), ["zone", "month"], "left")
        .join(stations, "station_id", "left")
        .join(months, ["station_id", "month"], "left")
        .crossJoin(F.broadcast(overall))  # a single row
        .select(
            "value", "station_id", "held_out", "temperature",
            (F.coalesce("usual", "overall", F.lit(0.0)) + sum(F.coalesce(part, F.lit(0.0)) for part in parts)).alias("estimate"),
        )
    )


def estimate_missing_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates(tables.observation_lines(spark, tables_dir))


# Reference SQL (DuckDB over the input tables) for screen_readings.
SCREEN_READINGS_SQL = climate.VALID_DAYS_CTE + """,
lines AS (
    SELECT *, month(day) AS month, count(*) OVER m AS n, median(temperature) OVER m AS middle,
           CASE WHEN regexp_full_match(substring(value, 94, 6), '[+-][0-9]{4}[01459]') AND substring(value, 94, 5) <> '+9999'
                THEN CAST(substring(value, 94, 5) AS INTEGER) END AS dew_point
    FROM dated WHERE day IS NOT NULL WINDOW m AS (PARTITION BY station_id, month(day))
),
spread AS (SELECT *, median(abs(temperature - middle)) OVER (PARTITION BY station_id, month) AS spread FROM lines)
SELECT value, station_id, temperature, 'record' AS failed_check FROM spread WHERE temperature < -892 OR temperature > 567
UNION ALL SELECT value, station_id, temperature, 'dew_point' FROM spread WHERE dew_point > temperature
UNION ALL SELECT value, station_id, temperature, 'outlier' FROM spread WHERE n >= 20 AND spread > 0 AND abs(temperature - middle) > 5 * spread"""
