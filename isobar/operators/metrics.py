"""Aggregations over parsed observation lines.

Every aggregate here is a built-in (``max``, ``min``, ``count``, ``count_if``,
``sum``, ``max_by``), so Spark computes it in two phases: a partial aggregate inside each task and
a final one after the shuffle.  Only one row per group and task crosses the
network, which keeps a hot station or year from overloading one reducer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions import observations as obs


def _percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when either is NULL or whole is 0."""
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def max_temperature_by_year(valid: DataFrame) -> DataFrame:
    """``year, max_temperature`` over valid rows; years without one are absent."""
    return valid.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def max_temperature_by_station(valid: DataFrame) -> DataFrame:
    return valid.groupBy("station_id").agg(F.max("temperature").alias("max_temperature"))


def max_temperature_by_station_year(valid: DataFrame) -> DataFrame:
    return valid.groupBy("station_id", "year").agg(
        F.max("temperature").alias("max_temperature"),
        F.count(F.lit(1)).alias("valid_count"),
    )


def max_and_suspects_by_year(valid: DataFrame, threshold: int = obs.SUSPECT_THRESHOLD) -> DataFrame:
    return valid.groupBy("year").agg(
        F.max("temperature").alias("max_temperature"),
        F.count_if(obs.is_suspect("temperature", threshold)).alias("suspect_count"),
    )


def suspect_readings_by_station(valid: DataFrame, threshold: int = obs.SUSPECT_THRESHOLD) -> DataFrame:
    return valid.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.count_if(obs.is_suspect("temperature", threshold)).alias("suspect_count"),
    )


def record_counters(parsed: DataFrame) -> DataFrame:
    """One row: ``input_records, missing, malformed``; zeros for no input.

    Missing counts a 9999 reading whatever its quality; malformed counts rows
    whose temperature could not be read.
    """
    return parsed.agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(obs.is_missing()).alias("missing"),
        F.count_if(F.col("temperature").isNull()).alias("malformed"),
    )


def missing_percentage(parsed: DataFrame) -> DataFrame:
    """One row: ``input_records, missing, missing_percentage`` (NULL for no input)."""
    counts = parsed.agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(obs.is_missing()).alias("missing"),
    )
    return counts.withColumn("missing_percentage", _percent(F.col("missing"), F.col("input_records")))


def missing_percentage_by_station(parsed: DataFrame) -> DataFrame:
    counts = parsed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("input_records"),
        F.count_if(obs.is_missing()).alias("missing"),
    )
    return counts.withColumn("missing_percentage", _percent(F.col("missing"), F.col("input_records")))


def quality_histogram(parsed: DataFrame) -> DataFrame:
    """``quality, line_count`` over all rows, valid or not."""
    return parsed.groupBy("quality").agg(F.count(F.lit(1)).alias("line_count"))


def status_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("line_count"))


def _status_is(name: str) -> Column:
    return F.count_if(F.col("status") == name)


def status_counts_by_station_year(classified: DataFrame) -> DataFrame:
    """Per (station_id, year): line counts by status and the missing share.

    Rows without a readable year are left out.
    """
    counts = (
        classified.where(F.col("year").isNotNull())
        .groupBy("station_id", "year")
        .agg(
            F.count(F.lit(1)).alias("total"),
            _status_is(obs.VALID).alias("valid"),
            _status_is(obs.MISSING).alias("missing"),
            _status_is(obs.MALFORMED).alias("malformed"),
            _status_is(obs.BAD_QUALITY).alias("bad_quality"),
        )
    )
    return counts.withColumn("missing_percentage", _percent(F.col("missing"), F.col("total")))


def lines_per_source_file(classified: DataFrame) -> DataFrame:
    """Per delivered file: line count, valid, missing and malformed lines, arrival span."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        _status_is(obs.VALID).alias("valid"),
        _status_is(obs.MISSING).alias("missing"),
        _status_is(obs.MALFORMED).alias("malformed"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def yearly_quality_summary(parsed: DataFrame) -> DataFrame:
    """Per (year, quality): lines, unreadable and missing readings, best valid reading.

    One pass over the lines yields this small table, from which both the
    yearly maximum and the record counters follow without a second scan.
    """
    return parsed.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("temperature").isNull()).alias("malformed"),
        F.count_if(obs.is_missing()).alias("missing"),
        F.max(F.when(obs.is_valid(), F.col("temperature"))).alias("max_valid"),
    )


def counters_from_summary(summary: DataFrame) -> DataFrame:
    """``counter_group, counter_name, value`` rows from a yearly quality summary."""
    totals = summary.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("lines", "malformed", "missing")),
    )

    def entry(group: str, name: str, column: str) -> Column:
        return F.struct(
            F.lit(group).alias("counter_group"),
            F.lit(name).alias("counter_name"),
            F.col(column).alias("value"),
        )

    fixed = totals.select(
        F.inline(
            F.array(
                entry("TaskCounter", "MAP_INPUT_RECORDS", "lines"),
                entry("Temperature", "MALFORMED", "malformed"),
                entry("Temperature", "MISSING", "missing"),
            )
        )
    ).where(F.col("value").isNotNull())
    per_quality = summary.groupBy("quality").agg(F.sum("lines").alias("value")).select(
        F.lit("TemperatureQuality").alias("counter_group"),
        F.col("quality").alias("counter_name"),
        "value",
    )
    return fixed.unionByName(per_quality).select("counter_group", "counter_name", F.col("value").cast("bigint").alias("value"))


def yearly_max_from_summary(summary: DataFrame) -> DataFrame:
    return (
        summary.where(F.col("max_valid").isNotNull())
        .groupBy("year")
        .agg(F.max("max_valid").alias("max_temperature"))
    )


def missing_percentage_for_jobs(counters: DataFrame) -> DataFrame:
    """Per job: input and missing counts of its latest attempt, and their ratio.

    Repeated counter rows are copies and count once.  A counter that is
    absent or NULL gives NULL, as does an input count of 0.
    """
    def counter(group: str, name: str) -> Column:
        hit = (F.col("counter_group") == group) & (F.col("counter_name") == name)
        return F.max(F.when(hit, F.col("value")))

    per_attempt = counters.groupBy("job_id", "attempt").agg(
        counter("TaskCounter", "MAP_INPUT_RECORDS").alias("input_records"),
        counter("Temperature", "MISSING").alias("missing"),
    )
    latest = per_attempt.groupBy("job_id").agg(
        F.max_by(F.struct("attempt", "input_records", "missing"), "attempt").alias("latest")
    )
    return latest.select(
        "job_id",
        "latest.attempt",
        "latest.input_records",
        "latest.missing",
        _percent(F.col("latest.missing"), F.col("latest.input_records")).alias("missing_percentage"),
    )


def duplicate_lines(lines: DataFrame, resent_suffix: str = ".resent") -> DataFrame:
    """Lines delivered more than once, before they inflate any count.

    A file delivered again under ``<name><resent_suffix>`` counts as the same
    file.  One row per (file, offset, line) held by two or more rows:
    ``source_file`` (without the suffix), ``line_offset``, ``value``,
    ``copies`` and ``resent`` (some copy came from a resent file).
    """
    is_resent = F.col("source_file").endswith(F.lit(resent_suffix))
    canonical = F.regexp_replace("source_file", re.escape(resent_suffix) + r"\z", "")
    placed = lines.select(canonical.alias("source_file"), "line_offset", "value", is_resent.alias("is_resent"))
    # Places are counted first, so only the text of repeated ones has to be compared.
    repeated = placed.groupBy("source_file", "line_offset").count().where("count >= 2")
    copies = placed.join(repeated, ["source_file", "line_offset"], "left_semi").groupBy("source_file", "line_offset", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("is_resent").alias("resent"),
    )
    return copies.where(F.col("copies") >= 2)


def station_year_coverage(valid: DataFrame) -> DataFrame:
    """Per station: first and last year with a valid reading, and the years between without one.

    Two aggregates, first per (station, year), then per station, so each
    step is a partial aggregate and a busy station costs no more than a quiet one.
    """
    years = valid.groupBy("station_id", "year").agg(F.count(F.lit(1)).alias("_readings"))
    per_station = years.groupBy("station_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years_with_readings"),
    )
    return per_station.withColumn(
        "missing_years", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_with_readings")).cast("bigint")
    )
