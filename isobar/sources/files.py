"""Whole-file readers and file selection."""

from __future__ import annotations

import bz2
import gzip
import lzma
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

from isobar import workspace
from isobar.functions.text import glob_to_regex, is_hidden, matches_whole

WHOLE_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("content", BinaryType()),
        StructField("length", LongType()),
    ]
)
# The same with each file's modification time, as a UTC wall clock.
TIMED_FILE_SCHEMA = StructType(WHOLE_FILE_SCHEMA.fields + [StructField("modified_at", TimestampNTZType())])


def relative_path(path: Column, root: str | None) -> Column:
    """The path relative to ``root`` when it lies under it; unchanged otherwise."""
    if root is None:
        return path
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def decoded_path(file_path: Column) -> Column:
    """A path from Spark's file metadata, where it is URL-encoded, as it is in storage."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def with_hidden_folders(tree: list[tuple], patterns: list[str]) -> list[str]:
    """The patterns and those folders below them that Spark's own listing leaves out.

    Only a file's own name decides whether it is hidden, not its folder's.
    """
    name = lambda path: path.rstrip("/").rsplit("/", 1)[-1]
    skipped = [path for path, is_folder, *_ in tree if is_folder and (name(path).startswith(".") or name(path).startswith("_") and "=" not in name(path))]
    return patterns + [path for path in skipped if path not in patterns]


def read_whole_files(
    spark: SparkSession, paths: str | list[str], relative_to: str | None = None, with_times: bool = False
) -> DataFrame:
    """One unsplit row per file: ``path string, content binary, length bigint``.

    Content is byte for byte, never decompressed.  Hidden files (own names
    starting with '_' or '.') are skipped.  Spark's ``binaryFile`` source reads
    the files in parallel but plans no task for a zero-length file, so those
    are added back from the file listing, which carries only their paths.  A
    single file must stay under 2 GB, the limit of one binary value.
    With ``with_times`` a ``modified_at`` column gives each file's modification
    time.
    """
    patterns = [paths] if isinstance(paths, str) else list(paths)
    tree = [entry for pattern in patterns for entry in workspace.list_tree(spark, pattern)]
    data = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(with_hidden_folders(tree, patterns))
        .select(
            F.col("path"),
            F.col("content"),
            F.col("length").cast("bigint").alias("length"),
            F.to_utc_timestamp("modificationTime", spark.conf.get("spark.sql.session.timeZone")).cast("timestamp_ntz").alias("modified_at"),
        )
    )
    empty = [(path, bytearray(), 0, modified) for path, is_folder, size, modified in tree if not is_folder and not size]
    if empty:
        data = data.unionByName(spark.createDataFrame(empty, TIMED_FILE_SCHEMA))
    columns = ["content", "length"] + (["modified_at"] if with_times else [])
    return data.where(~is_hidden("path")).select(relative_path(F.col("path"), relative_to).alias("path"), *columns)


def select_matching_files(files: DataFrame, glob: str, exclude_regex: str | None = None, path_col: str = "path") -> DataFrame:
    """Keep listing rows whose whole path matches the glob and not the regex.

    ``*`` matches any run of characters except '/', ``?`` one such character.
    The exclusion expression must match the entire path to exclude it.
    Hidden names are not skipped here; matching is case-sensitive.
    """
    keep = F.col(path_col).rlike(glob_to_regex(glob))
    if exclude_regex is not None:
        keep = keep & ~matches_whole(F.col(path_col), exclude_regex)
    return files.where(keep)


def read_matching_files(spark: SparkSession, glob: str, exclude_regex: str | None = None) -> DataFrame:
    """Lines of the files a path glob matches, minus files whose whole path matches a regex.

    The exclusion is a filter on the file path metadata column, which Spark
    applies to the file listing, so excluded files are never opened.  Paths
    are qualified (``file:/...``, ``hdfs://...``) as Spark reports them.
    Returns ``path string, value string``.
    """
    lines = spark.read.schema("value string").text(glob).select(decoded_path(F.col("_metadata.file_path")).alias("path"), "value")
    if exclude_regex is not None:
        lines = lines.where(~matches_whole(F.col("path"), exclude_regex))
    return lines


# Decompressors by file extension; other files pass through unchanged.
_DECOMPRESSORS = {".gz": gzip.decompress, ".bz2": bz2.decompress, ".deflate": zlib.decompress, ".xz": lzma.decompress}
CODEC_SUFFIX = r"\.(gz|bz2|deflate|xz)\z"


@F.pandas_udf(BinaryType())
def decompress_by_extension(path: pd.Series, content: pd.Series) -> pd.Series:
    """Each file's bytes decompressed with the codec its extension names."""

    def one(name: str, data: bytes) -> bytes:
        for suffix, decompress in _DECOMPRESSORS.items():
            if name.endswith(suffix):
                return decompress(data)
        return data

    return pd.Series([one(name, data) for name, data in zip(path, content)])
