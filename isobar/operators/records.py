"""Row-level operators on observation lines: parse, classify, filter, flag.

They are narrow: they add or filter columns within each partition and never
shuffle, so Spark fuses a chain of them with the scan into one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import observations as obs


def parse_observations(
    lines: DataFrame, value: str = "value", strict: bool = False, allow_unsigned: bool = False
) -> DataFrame:
    """Add ``station_id, year, temperature, quality`` parsed from each line.

    Input columns are kept, so the raw line and its origin stay available;
    columns a later step does not use are pruned from the scan.  A bad line
    yields NULL fields.  With ``strict=True`` a line that is too short or has
    non-digits in its year or temperature fails the job instead.  With
    ``allow_unsigned=True`` the reading follows the earlier rule, which also
    accepts an unsigned five-character field.
    """
    v = F.col(value)
    year = obs.year(v)
    temperature = obs.lenient_temperature(v) if allow_unsigned else obs.temperature(v)
    if strict:
        bad = F.concat(F.lit("malformed observation line: "), v)
        year = F.when(year.isNull(), F.raise_error(bad).cast("int")).otherwise(year)
        temperature = F.when(temperature.isNull(), F.raise_error(bad).cast("int")).otherwise(temperature)
    return lines.withColumns(
        {
            "station_id": obs.station_id(v),
            "year": year,
            "temperature": temperature,
            "quality": obs.quality(v),
        }
    )


def parse_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse with the earlier sign rule, which also accepts an unsigned field."""
    v = F.col(value)
    parsed = lines.withColumns(
        {
            "year": obs.year(v),
            "temperature": obs.lenient_temperature(v),
            "quality": obs.quality(v),
        }
    )
    return parsed.withColumn("valid", obs.is_valid())


def classify_observations(parsed: DataFrame) -> DataFrame:
    """Add ``status``: MALFORMED, MISSING, VALID or BAD_QUALITY."""
    return parsed.withColumn("status", obs.status())


def filter_valid(parsed: DataFrame, value: str = "value", allow_unsigned: bool = False) -> DataFrame:
    """Keep well-formed, non-missing readings of acceptable quality.

    The test runs on the raw line, so the scan filters before any field is
    parsed and each kept line is parsed once.  ``allow_unsigned`` is to be the
    same as for :func:`parse_observations`.
    """
    return parsed.where(obs.is_valid_line_lenient(value) if allow_unsigned else obs.is_valid_line(value))


def flag_suspect_readings(valid: DataFrame, threshold: int = obs.SUSPECT_THRESHOLD) -> DataFrame:
    """Add ``suspect``: the reading is strictly above the threshold.

    Suspect rows stay in the data and still count towards maxima.
    """
    return valid.withColumn("suspect", obs.is_suspect("temperature", threshold))


def with_observation_time(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``observed_at``, the observation minute as a zone-less timestamp."""
    return lines.withColumn("observed_at", obs.observed_at(F.col(value)))


def dated_readings(valid: DataFrame, *more: str, value: str = "value") -> DataFrame:
    """``station_id, day, temperature`` of each different line with a real date, and the columns named in ``more``.

    Equal lines count once.  They are told by a digest of 16 bytes, so that no
    text is shuffled.
    """
    dated = valid.select("station_id", obs.observed_on(value).alias("day"), "temperature", *more, F.unhex(F.md5(value)).alias("_line"))
    return dated.where("day IS NOT NULL").distinct().drop("_line")


def key_by_temperature(valid: DataFrame) -> DataFrame:
    """Valid lines keyed by their temperature: ``temperature, value``."""
    return valid.select("temperature", "value")


# Columns of the clean table and of the quarantine of a validation run.
CLEAN_COLUMNS = ["source_file", "line_offset", "station_id", "year", "temperature", "quality", "value", "received_at"]
QUARANTINE_COLUMNS = ["source_file", "line_offset", "value", "received_at", "reason"]
CLEAN, QUARANTINE = "clean", "quarantine"


def with_outcome(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Add ``outcome`` (clean or quarantine) and, for quarantined rows, ``reason``.

    Both tables of a validation run can then be written in one pass, as the
    two ``outcome=`` partitions of one dataset.
    """
    well_formed = obs.is_well_formed_line(value)
    return parsed.withColumns(
        {
            "outcome": F.when(well_formed, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)),
            "reason": F.when(~well_formed, obs.malformed_reason(value)),
        }
    )


def split_malformed(parsed: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): lines with a usable year and temperature, and the rest.

    The quarantine keeps each line's origin and a ``reason``: short_line,
    bad_year or bad_temperature.  Together the two hold every input row.
    """
    well_formed = obs.is_well_formed_line(value)
    clean = parsed.where(well_formed)
    quarantine = parsed.where(~well_formed).withColumn("reason", obs.malformed_reason(value))
    return clean, quarantine
