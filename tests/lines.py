"""Builders for made-up observation and station lines used by the tests."""

from pyspark.sql import DataFrame, SparkSession

from isobar.sources import tables

# A 105-character observation line in the fixed-width layout, as textbooks on the format quote it:
# station 011990-99999, 1950-05-15 18:00, reading -0011 of quality 1.
BASE_LINE = (
    "0043011990999991950051518004+68750+023550FM-12+038299999"
    "V0203201N00261220001CN9999999N9-00111+99999999999"
)


def with_reading(field: str, line: str = BASE_LINE) -> str:
    """The line with characters 88-93 (reading and quality) replaced."""
    return line[:87] + field + line[93:]


def with_station(usaf: str, wban: str, line: str = BASE_LINE) -> str:
    return line[:4] + usaf + wban + line[15:]


def with_year(year: str, line: str = BASE_LINE) -> str:
    return line[:15] + year + line[19:]


def observation_frame(spark: SparkSession, values: list[str], source: str = "made-up/obs.txt") -> DataFrame:
    rows = [(source, i * 106, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, tables.OBSERVATION_LINES)


def station_line(usaf: str, wban: str, name: str) -> str:
    """A made-up station line: id fields and a name padded to 29 characters."""
    return f"{usaf} {wban} {name:<29}"


def station_frame(spark: SparkSession, values: list[str], source: str = "made-up/stations-1.txt") -> DataFrame:
    rows = [(source, i * 100, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, tables.STATION_LINES)
