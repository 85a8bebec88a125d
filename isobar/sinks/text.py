"""Text writers: delimited key-value lines and plain lines with a chosen codec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Codec names the text writer accepts.
TEXT_CODECS = ("none", "uncompressed", "bzip2", "deflate", "gzip", "lz4", "snappy")


def check_text_codec(codec: str | None) -> str:
    name = "none" if codec is None else codec.lower()
    if name not in TEXT_CODECS:
        raise ValueError(f"unknown text codec {codec!r}; use one of {', '.join(TEXT_CODECS)}")
    return name


def delimited_lines(df: DataFrame, columns: list[str], sep: str = "\t") -> DataFrame:
    """One ``value`` string per row: the columns joined by ``sep``, untouched.

    Unlike the CSV writer this adds no header, quoting or escaping and keeps
    padding; a NULL column is written as an empty field.
    """
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value"))


def write_delimited(
    df: DataFrame,
    path: str,
    columns: list[str],
    compression: str | None = None,
    sort_by: list[str] | None = None,
    num_files: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key TAB value ...`` lines, optionally compressed, sorted or re-filed.

    ``sort_by`` orders the lines across files (a range-partitioned sort);
    ``num_files`` sets the file count.  By default an existing output folder
    is refused.
    """
    codec = check_text_codec(compression)
    out = df
    if sort_by:
        out = out.repartitionByRange(num_files, *sort_by) if num_files else out.orderBy(*sort_by)
        out = out.sortWithinPartitions(*sort_by)
    elif num_files:
        out = out.repartition(num_files)
    delimited_lines(out, columns).write.mode(mode).option("compression", codec).text(path)


def write_lines(df: DataFrame, path: str, column: str = "value", compression: str | None = None, mode: str = "errorifexists") -> None:
    """Write one string column as lines with the named codec."""
    codec = check_text_codec(compression)
    df.select(F.col(column).alias("value")).write.mode(mode).option("compression", codec).text(path)
