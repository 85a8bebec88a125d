"""File tools: pack small files, select files, read and recompress text, code points.

The jobs that read files take a file, folder or glob; the jobs that work on a
table of files (``path, content``) take its DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import workspace
from isobar.functions.text import code_point_hex, code_points, is_hidden
from isobar.sinks.containers import write_container
from isobar.sinks.text import check_text_codec, write_lines
from isobar.sources import tables
from isobar.sources.containers import read_container
from isobar.sources.files import CODEC_SUFFIX, decompress_by_extension, select_matching_files
from isobar.sources.text import explode_line_pieces, piece_text, read_lines


def pack_files(files: DataFrame, path: str, codec: str = "none") -> None:
    """Pack ``path, content`` rows into a few containers of (path, bytes).

    Hidden files are skipped; empty files are kept.  Rows are range-
    partitioned by path and sorted within each partition, so every container
    is ordered by path; adaptive execution merges small ranges into few files.
    """
    visible = files.where(~is_hidden("path")).select("path", "content")
    ordered = visible.repartitionByRange("path").sortWithinPartitions("path")
    write_container(ordered, path, key="path", value="content", codec=codec)


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    if not workspace.list_files(spark, path):  # no file was visible
        return spark.createDataFrame([], "path string, content binary")
    return read_container(spark, path).select(F.col("key").alias("path"), F.col("value").alias("content"))


def pack_small_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = workspace.new_output_dir(spark, "packed-files")
    pack_files(tables.small_files(spark, tables_dir), out)
    return read_packed_files(spark, out)


def list_files_excluding_pattern(
    spark: SparkSession, tables_dir: str, glob: str = "inbox/*/notes/*", exclude: str = r".*\.gz"
) -> DataFrame:
    """Files of the listing that match the glob and not the exclusion regex, with sizes."""
    listing = tables.small_files(spark, tables_dir)
    chosen = select_matching_files(listing, glob, exclude)
    return chosen.select("path", F.octet_length("content").cast("bigint").alias("size"))


def explode_code_points(files: DataFrame) -> DataFrame:
    """``path, position, code_point`` for every code point of valid UTF-8 text files."""
    text_files = files.where(F.col("path").endswith(".txt")).withColumn("text", F.col("content").cast("string"))
    valid = text_files.where(F.is_valid_utf8("text"))
    exploded = valid.select("path", F.posexplode(code_points("text")).alias("position", "ch"))
    return exploded.select("path", F.col("position").cast("bigint").alias("position"), code_point_hex("ch").alias("code_point"))


def text_code_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_code_points(tables.small_files(spark, tables_dir))


def decompress_files(files: DataFrame) -> DataFrame:
    """``path, line_number, line`` for the decompressed text of a table of files.

    The codec comes from each path's extension, which is dropped from the
    reported path.  Lines end at LF, CR or CRLF; a final terminator adds no
    line.  Each file is one row, so line numbers come from its own explode,
    with no shuffle.
    """
    plain = files.select("path", decompress_by_extension("path", "content").alias("text"))
    pieces = explode_line_pieces(plain, "text", keep=["path"])
    return pieces.select(
        F.regexp_replace("path", CODEC_SUFFIX, "").alias("path"),
        (F.col("pos") + 1).cast("bigint").alias("line_number"),
        piece_text("raw").alias("line"),
    )


def recompress_files(files: DataFrame, output: str, codec: str) -> DataFrame:
    """Recompress a table of compressed text files: lines written with ``codec``.

    An unknown codec name is rejected before anything runs.  The output keeps
    the bag of lines, not file names or line endings.  Returns the lines:
    ``path`` (without its codec suffix), ``line_number``, ``line``.
    """
    check_text_codec(codec)
    lines = decompress_files(files).checkpoint(eager=True)
    write_lines(lines, output, column="line", compression=codec)
    return lines


def recompress_text_files(spark: SparkSession, tables_dir: str, codec: str = "bzip2") -> DataFrame:
    """The gzip files of the small-file table, decompressed and written with ``codec``."""
    gz = tables.small_files(spark, tables_dir).where(F.col("path").endswith(".gz"))
    return recompress_files(gz, workspace.new_output_dir(spark, "recompressed"), codec)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_number``, 1-based within each file, in file order."""
    ordered = lines.withColumn("_seq", F.monotonically_increasing_id())
    per_file = Window.partitionBy("path").orderBy("_seq")
    return ordered.withColumn("line_number", F.row_number().over(per_file).cast("bigint")).drop("_seq")


def recompress_text(spark: SparkSession, source: str, output: str, codec: str, relative_to: str | None = None) -> DataFrame:
    """Decompress text files by extension and write their lines with ``codec``.

    An unknown codec name is rejected before anything is read.  The output
    keeps the bag of lines, not file names or line endings.  Returns the
    lines read: ``path`` (without its codec suffix), ``line_number``, ``line``.
    """
    check_text_codec(codec)
    lines = read_lines(spark, source, relative_to=relative_to)
    write_lines(lines, output, compression=codec)
    numbered = numbered_lines(lines)
    return numbered.select(
        F.regexp_replace("path", r"\.(gz|bz2|deflate|lz4|snappy)\z", "").alias("path"),
        "line_number",
        F.col("value").alias("line"),
    )


# Reference SQL (DuckDB over the input tables) for the jobs above.
PACK_SMALL_FILES_SQL = """
SELECT path, content FROM small_files
WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')"""

LIST_FILES_EXCLUDING_PATTERN_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS size FROM small_files
WHERE regexp_full_match(path, 'inbox/[^/]*/notes/[^/]*') AND NOT regexp_full_match(path, '.*\\.gz')"""
