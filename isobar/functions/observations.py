"""Column expressions for fixed-width weather observation lines.

An observation line carries its fields at fixed 1-based character positions:

==========  =========  ==============================================
chars       field      rule
==========  =========  ==============================================
5-10        USAF id    station_id = USAF + '-' + WBAN
11-15       WBAN id
16-19       year       an int only when all four are ASCII digits
16-27       timestamp  ``yyyyMMddHHmm``, no time zone
88          sign       '+' or '-'
89-92       reading    air temperature in tenths of a degree Celsius
93          quality    one character, '' when the line is shorter
==========  =========  ==============================================

Every function here returns a plain Spark ``Column`` built from built-in
expressions, so parsing runs inside whole-stage code generation and no row
ever enters a Python worker.  The expressions never raise on a bad line: a
malformed field becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.columns import as_column as _col

# Reading that marks a missing air temperature.
MISSING_TEMPERATURE = 9999
# Quality codes that mark a reading as trustworthy.
GOOD_QUALITY_CODES = ("0", "1", "4", "5", "9")
# Shortest line that carries the temperature and its quality code.
MIN_LINE_LENGTH = 93
# Valid readings above this many tenths of a degree are suspect.
SUSPECT_THRESHOLD = 200

# Status labels, in the order in which they are tested.
MALFORMED = "MALFORMED"
MISSING = "MISSING"
VALID = "VALID"
BAD_QUALITY = "BAD_QUALITY"
STATUSES = (MALFORMED, MISSING, VALID, BAD_QUALITY)

_FOUR_DIGITS = r"\A[0-9]{4}\z"
# The whole validity rule as one pattern over the raw line: four digits at
# 16-19, a signed four-digit reading at 88-92 other than +9999, and a good
# quality code at 93.  One match per row is cheaper than testing the parsed
# fields, which the optimizer would re-derive inside the filter.
_VALID_LINE = r"\A(?s).{15}[0-9]{4}.{68}(?!\+9999)[+-][0-9]{4}[01459]"
# The earlier rule's validity as one pattern: after a '+', four digits or a
# sign and three digits; otherwise '-' and four digits, or five digits; the
# value 9999 ('+9999' or '09999') is missing.
_VALID_LINE_LENIENT = (
    r"\A(?s).{15}[0-9]{4}.{68}(?!\+9999|09999)"
    r"(?:\+(?:[0-9]{4}|[+-][0-9]{3})|-[0-9]{4}|[0-9]{5})[01459]"
)
# A line whose year and reading can both be read (valid, missing or of bad
# quality, but not malformed), as one pattern over the raw line.
_WELL_FORMED_LINE = r"\A(?s).{15}[0-9]{4}.{68}[+-][0-9]{4}."
_SIGNED_READING = r"\A[+-][0-9]{4}\z"
_LENIENT_INTEGER = r"\A[+-]?[0-9]+\z"
_TWELVE_DIGITS = r"\A[0-9]{12}\z"
_EIGHT_DIGITS = r"\A[0-9]{8}\z"


def station_id(value: str | Column = "value") -> Column:
    """USAF id, '-', WBAN id: whatever characters exist at positions 5-15."""
    v = _col(value)
    return F.concat(F.substring(v, 5, 6), F.lit("-"), F.substring(v, 11, 5))


def has_station(value: str | Column = "value") -> Column:
    """True when the line is long enough to carry a whole station id."""
    return F.length(_col(value)) >= 15


def year(value: str | Column = "value") -> Column:
    """Observation year; NULL unless characters 16-19 are ASCII digits."""
    text = F.substring(_col(value), 16, 4)
    return F.when(text.rlike(_FOUR_DIGITS), text.try_cast("int"))


def temperature(value: str | Column = "value") -> Column:
    """Signed reading in tenths of a degree; NULL when the field is malformed.

    The field must be a '+' or '-' followed by four ASCII digits, and the line
    must reach the quality code.  9999 stays 9999: it is the missing marker,
    which callers filter with :func:`is_valid`.
    """
    v = _col(value)
    field = F.substring(v, 88, 5)
    return F.when(
        (F.length(v) >= MIN_LINE_LENGTH) & field.rlike(_SIGNED_READING),
        field.try_cast("int"),
    )


def lenient_temperature(value: str | Column = "value") -> Column:
    """Reading under the earlier rule that also accepts an unsigned field.

    After a '+' the four digits that follow are the reading; otherwise the
    whole five-character field must be an optional sign and ASCII digits.
    """
    v = _col(value)
    plus = F.substring(v, 88, 1) == "+"
    text = F.when(plus, F.substring(v, 89, 4)).otherwise(F.substring(v, 88, 5))
    return F.when(
        (F.length(v) >= MIN_LINE_LENGTH) & text.rlike(_LENIENT_INTEGER),
        text.try_cast("int"),
    )


def quality(value: str | Column = "value") -> Column:
    """Quality code at character 93, or '' when the line is shorter."""
    return F.substring(_col(value), 93, 1)


def is_valid(
    year_col: str | Column = "year",
    temperature_col: str | Column = "temperature",
    quality_col: str | Column = "quality",
) -> Column:
    """A well-formed, non-missing reading with an acceptable quality code."""
    y, t, q = _col(year_col), _col(temperature_col), _col(quality_col)
    return (
        y.isNotNull()
        & t.isNotNull()
        & (t != MISSING_TEMPERATURE)
        & q.isin(*GOOD_QUALITY_CODES)
    )


def is_valid_line(value: str | Column = "value") -> Column:
    """The same rule as :func:`is_valid`, tested on the raw line in one match."""
    return _col(value).rlike(_VALID_LINE)


def is_valid_line_lenient(value: str | Column = "value") -> Column:
    """Validity under the earlier sign rule, tested on the raw line in one match."""
    return _col(value).rlike(_VALID_LINE_LENIENT)


def status(
    year_col: str | Column = "year",
    temperature_col: str | Column = "temperature",
    quality_col: str | Column = "quality",
) -> Column:
    """MALFORMED, MISSING, VALID or BAD_QUALITY; the first rule that holds wins.

    A missing reading is MISSING whatever its quality; -9999 is a reading.
    """
    y, t, q = _col(year_col), _col(temperature_col), _col(quality_col)
    return (
        F.when(t.isNull() | y.isNull(), F.lit(MALFORMED))
        .when(t == MISSING_TEMPERATURE, F.lit(MISSING))
        .when(q.isin(*GOOD_QUALITY_CODES), F.lit(VALID))
        .otherwise(F.lit(BAD_QUALITY))
    )


def is_well_formed_line(value: str | Column = "value") -> Column:
    """Not malformed: the year and the reading can be read, tested in one match."""
    return _col(value).rlike(_WELL_FORMED_LINE)


def is_malformed(
    year_col: str | Column = "year", temperature_col: str | Column = "temperature"
) -> Column:
    return _col(temperature_col).isNull() | _col(year_col).isNull()


def is_missing(temperature_col: str | Column = "temperature") -> Column:
    return F.coalesce(_col(temperature_col) == MISSING_TEMPERATURE, F.lit(False))


def malformed_reason(
    value: str | Column = "value", year_col: str | Column = "year"
) -> Column:
    """Why a malformed line was quarantined: short_line, bad_year or bad_temperature."""
    return (
        F.when(F.length(_col(value)) < MIN_LINE_LENGTH, F.lit("short_line"))
        .when(_col(year_col).isNull(), F.lit("bad_year"))
        .otherwise(F.lit("bad_temperature"))
    )


def observed_at(value: str | Column = "value") -> Column:
    """Observation time from characters 16-27 as ``yyyyMMddHHmm``, no time zone.

    NULL when the line is too short, a character is not an ASCII digit, or the
    date or time does not exist (month 13, 30 February, hour 24).
    """
    text = F.substring(_col(value), 16, 12)
    return F.when(
        text.rlike(_TWELVE_DIGITS),
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).cast("int"),
            F.substring(text, 5, 2).cast("int"),
            F.substring(text, 7, 2).cast("int"),
            F.substring(text, 9, 2).cast("int"),
            F.substring(text, 11, 2).cast("int"),
            F.lit(0),
        ),
    )


def observed_on(value: str | Column = "value") -> Column:
    """Observation date from characters 16-23; NULL when they are no real date, whatever the time says."""
    text = F.substring(_col(value), 16, 8)
    year, month, day = (F.substring(text, at, width).cast("int") for at, width in ((1, 4), (5, 2), (7, 2)))
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(_EIGHT_DIGITS), midnight.cast("date"))


def _measured(value: str | Column, start: int, digits: int, signed: bool) -> Column:
    """The field at ``start`` as an int; NULL if malformed, missing (all nines) or of bad quality by the code behind it."""
    width = digits + signed
    text = F.substring(_col(value), start, width + 1)
    sign, missing = (r"[+-]", r"\+" + "9" * digits) if signed else ("", "9" * digits)
    is_good = text.rlike(rf"\A(?!{missing}){sign}[0-9]{{{digits}}}[{''.join(GOOD_QUALITY_CODES)}]\z")
    return F.when(is_good, F.substring(text, 1, width).try_cast("int"))


def measured_temperature(value: str | Column = "value") -> Column:
    """Air temperature in tenths of a degree, from characters 88-93."""
    return _measured(value, 88, 4, signed=True)


def dew_point(value: str | Column = "value") -> Column:
    """Dew point in tenths of a degree, from characters 94-99."""
    return _measured(value, 94, 4, signed=True)


def pressure(value: str | Column = "value") -> Column:
    """Sea-level pressure in tenths of a hectopascal, from characters 100-105."""
    return _measured(value, 100, 5, signed=False)


def wind_speed(value: str | Column = "value") -> Column:
    """Wind speed in tenths of a metre a second, from characters 66-70."""
    return _measured(value, 66, 4, signed=False)


def is_suspect(temperature_col: str | Column = "temperature", threshold: int = SUSPECT_THRESHOLD) -> Column:
    """Valid readings strictly above the threshold may come from a faulty sensor."""
    return _col(temperature_col) > F.lit(threshold)
