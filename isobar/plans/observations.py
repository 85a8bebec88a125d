"""Record-level jobs over observation lines: parse, classify, validate, flag.

Most of these jobs are narrow: one scan, column expressions and filters, no
shuffle.  The exception is the global sort by byte offset.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from isobar import workspace
from isobar.plans import sql_fragments as sql
from isobar.operators import ordering, records
from isobar.sinks.text import write_delimited, write_lines
from isobar.sources import tables
from isobar.sources.text import read_lines_with_offsets

log = logging.getLogger("isobar")

VALIDATED_SCHEMA = (
    "source_file string, line_offset bigint, station_id string, year int, temperature int, quality string, "
    "value string, received_at timestamp_ntz, reason string, outcome string"
)


def parse_observations(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``station_id, year, temperature, quality, value`` for every line."""
    parsed = records.parse_observations(tables.observation_lines(spark, tables_dir), strict=strict)
    return parsed.select("station_id", "year", "temperature", "quality", "value")


def parse_observations_lenient_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier parser: an unsigned five-character reading is accepted too."""
    parsed = records.parse_lenient(tables.observation_lines(spark, tables_dir))
    return parsed.select("year", "temperature", "quality", "valid", "value")


def classify_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value, temperature, quality, status`` for every line."""
    parsed = records.parse_observations(tables.observation_lines(spark, tables_dir))
    return records.classify_observations(parsed).select("value", "temperature", "quality", "status")


def filter_valid_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = records.parse_observations(tables.observation_lines(spark, tables_dir))
    return records.filter_valid(parsed).select("station_id", "year", "temperature", "quality", "value")


def observation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value, observed_at`` for every line; NULL when the time does not exist."""
    return records.with_observation_time(tables.observation_lines(spark, tables_dir)).select("value", "observed_at")


def flag_suspect_lines(valid: DataFrame, log_dir: str, threshold: int = 200) -> tuple[DataFrame, int]:
    """Write every suspect line to ``log_dir`` and count them in the same pass.

    Returns the flagged rows and the suspect counter.
    """
    flagged = records.flag_suspect_readings(valid, threshold)
    counter = Observation("suspect_readings")
    suspects = flagged.where("suspect").observe(counter, F.count(F.lit(1)).alias("OVER_20"))
    write_lines(suspects, log_dir)
    over_20 = int(counter.get["OVER_20"])
    log.info("Temperature OVER_20=%d; suspect lines logged under %s", over_20, log_dir)
    return flagged, over_20


def flag_suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with ``suspect``; suspect lines are logged and counted.

    The log of suspect lines and the ``OVER_20`` counter are written under the
    shared folder; the returned rows are all valid rows, suspect or not.
    """
    parsed = records.parse_observations(tables.observation_lines(spark, tables_dir))
    valid = records.filter_valid(parsed)
    flagged, _ = flag_suspect_lines(valid, workspace.new_output_dir(spark, "suspect-lines"))
    return flagged.select("station_id", "year", "temperature", "value", "suspect")


def quarantine_malformed(lines: DataFrame, output: str) -> None:
    """Validate lines in one pass: parsed clean rows and quarantined rows.

    The two tables are the ``outcome=clean`` and ``outcome=quarantine``
    partitions of one dataset at ``output``, so the input is read once.  Read
    them with :func:`read_clean` and :func:`read_quarantine`.
    """
    rows = records.with_outcome(records.parse_observations(lines))
    rows.select(*records.CLEAN_COLUMNS, "reason", "outcome").write.partitionBy("outcome").parquet(output)


def _read_validated(spark: SparkSession, output: str) -> DataFrame:
    if not workspace.exists(spark, output):  # nothing has arrived yet
        return spark.createDataFrame([], VALIDATED_SCHEMA)
    return spark.read.schema(VALIDATED_SCHEMA).parquet(output)


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """The clean table of a validation run: parsed, well-formed lines."""
    rows = _read_validated(spark, output)
    return rows.where(F.col("outcome") == records.CLEAN).select(*records.CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantine of a validation run: malformed lines with origin and reason."""
    rows = _read_validated(spark, output)
    return rows.where(F.col("outcome") == records.QUARANTINE).select(*records.QUARANTINE_COLUMNS)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table after a validation run, read back."""
    out = workspace.new_output_dir(spark, "validation")
    quarantine_malformed(tables.observation_lines(spark, tables_dir), out)
    return read_quarantine(spark, out)


def sort_lines_by_offset(lines: DataFrame, output: str) -> DataFrame:
    """Every line keyed by its byte offset, globally sorted by offset.

    Writes 'offset TAB line' text whose files, in order, follow the sort;
    lines of different files interleave.  Returns ``position, line_offset,
    value`` with the 1-based rank of each line in that order.  The source file
    is a tie-breaker in the range key, so the many lines sharing a small
    offset spread over several partitions.
    """
    ordered = (
        lines.select("line_offset", "value", "source_file")
        .orderBy("line_offset", "source_file")
        .select("line_offset", "value")
        .checkpoint(eager=True)
    )
    write_delimited(ordered, output, ["line_offset", "value"])
    return ordering.with_global_position(ordered).select("position", "line_offset", "value")


def lines_ordered_by_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = workspace.new_output_dir(spark, "lines-by-offset")
    return sort_lines_by_offset(tables.observation_lines(spark, tables_dir), out)


def ingest_observation_files(spark: SparkSession, paths: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Raw observation files as observation_lines rows.

    One row per line of the files under a file, folder or glob, compressed
    ones decompressed by extension: ``source_file``, ``line_offset`` (bytes
    from the start of the decompressed text), ``value`` and ``received_at``,
    the file's modification time.  Write the result as Parquet to feed every
    table-based job.
    """
    lines = read_lines_with_offsets(spark, paths, relative_to=relative_to, with_times=True)
    return lines.select(
        F.col("path").alias("source_file"),
        "line_offset",
        "value",
        F.col("modified_at").alias("received_at"),
    )


def load_new_files(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Append the lines of files in ``landing`` that the line table at ``table`` doesn't hold yet, and return the table.

    Files are known by their names without folders, so two files of one name are
    an error; ``delivery_folders`` tells files apart by their paths.  Hidden and
    empty files hold no lines and are left out.  What the driver compares are file
    names alone, as many as Spark's own file listing has; a run without new files
    writes nothing.
    """
    schema = "source_file string, line_offset bigint, value string, received_at timestamp_ntz"
    loaded = set()
    if workspace.exists(spark, table):
        loaded = {row[0] for row in spark.read.schema(schema).parquet(table).select("source_file").distinct().toLocalIterator()}
    name = lambda path: path.rsplit("/", 1)[-1]
    landed = [path for path, is_folder, size, _ in workspace.list_tree(spark, landing) if not is_folder and size and name(path)[0] not in "._"]
    if clashing := [path for path, count in Counter(map(name, landed)).items() if count > 1]:
        raise ValueError(f"several landed files are named {', '.join(sorted(clashing)[:5])}")
    new = [path for path in landed if name(path) not in loaded]
    if new:
        lines = ingest_observation_files(spark, new)
        lines.withColumn("source_file", F.substring_index("source_file", "/", -1)).write.mode("append").parquet(table)
    return spark.read.schema(schema).parquet(table) if workspace.exists(spark, table) else spark.createDataFrame([], schema)


# Reference SQL (DuckDB over the input tables) for the jobs above.
PARSE_OBSERVATIONS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year, temperature, quality, value FROM obs"""

PARSE_OBSERVATIONS_LENIENT_SIGN_SQL = """
WITH lenient AS (
    SELECT value,
           CASE WHEN regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
                THEN CAST(substring(value, 16, 4) AS INTEGER) END AS year,
           CASE WHEN length(value) < 93 THEN NULL
                WHEN substring(value, 88, 1) = '+' AND regexp_full_match(substring(value, 89, 4), '[+-]?[0-9]+')
                THEN CAST(substring(value, 89, 4) AS INTEGER)
                WHEN substring(value, 88, 1) <> '+' AND regexp_full_match(substring(value, 88, 5), '[+-]?[0-9]+')
                THEN CAST(substring(value, 88, 5) AS INTEGER) END AS temperature,
           substring(value, 93, 1) AS quality
    FROM observation_lines
)
SELECT year, temperature, quality,
       (year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999
        AND quality IN ('0', '1', '4', '5', '9')) AS valid,
       value
FROM lenient"""

CLASSIFY_OBSERVATIONS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT value, temperature, quality, status FROM obs"""

FILTER_VALID_OBSERVATIONS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year, temperature, quality, value FROM obs WHERE valid"""

FLAG_SUSPECT_READINGS_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year, temperature, value, temperature > 200 AS suspect FROM obs WHERE valid"""

OBSERVATION_TIMES_SQL = """
SELECT value,
       CASE WHEN regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
            THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS observed_at
FROM observation_lines"""

QUARANTINE_MALFORMED_LINES_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT source_file, line_offset, value, received_at,
       CASE WHEN length(value) < 93 THEN 'short_line'
            WHEN year IS NULL THEN 'bad_year'
            ELSE 'bad_temperature' END AS reason
FROM obs WHERE temperature IS NULL OR year IS NULL"""
