"""Writers for Hadoop SequenceFile key-value containers.

``write_container`` turns each DataFrame partition into one container file,
records in partition order, so a caller that sorts within partitions gets sorted
files.  ``write_shared_containers`` lets many tasks compress the records of each
file, for sorted outputs of a few large files.  Like every sink here both refuse
an existing output folder.
"""

from __future__ import annotations

import bz2
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegerType, LongType, StringType

# Spark types and the Hadoop Writable class each is stored as.
_WRITABLES: dict[type[DataType], str] = {
    IntegerType: "org.apache.hadoop.io.IntWritable",
    LongType: "org.apache.hadoop.io.LongWritable",
    StringType: "org.apache.hadoop.io.Text",
    BinaryType: "org.apache.hadoop.io.BytesWritable",
}

# Codec names accepted for container blocks.
CONTAINER_CODECS = {
    "none": None,
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
}

_OUTPUT_FORMATS = {
    "sequence": "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
    # A MapFile per partition: the sorted records plus a sparse key index.
    "map": "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat",
}


def _writable(dtype: DataType) -> str:
    try:
        return _WRITABLES[type(dtype)]
    except KeyError:
        raise ValueError(f"containers store int, bigint, string or binary, not {dtype.simpleString()}") from None


def write_container(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    codec: str = "bzip2",
    block: bool = True,
    layout: str = "sequence",
) -> None:
    """Write ``key, value`` records as SequenceFiles, one file per partition.

    ``layout="map"`` writes a MapFile per partition instead, for readers that
    seek by key; each partition must then be sorted by key, which
    ``sortWithinPartitions`` gives.
    """
    if layout not in _OUTPUT_FORMATS:
        raise ValueError(f"unknown container layout {layout!r}; use 'sequence' or 'map'")
    if codec not in CONTAINER_CODECS:
        raise ValueError(f"unknown container codec {codec!r}; use one of {sorted(CONTAINER_CODECS)}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    key_class, value_class = _writable(fields[key]), _writable(fields[value])
    conf = {"mapreduce.output.fileoutputformat.compress": "false"}
    if CONTAINER_CODECS[codec] is not None:
        conf = {
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK" if block else "RECORD",
            "mapreduce.output.fileoutputformat.compress.codec": CONTAINER_CODECS[codec],
        }
    records = df.select(key, value).rdd.map(tuple)
    records.saveAsNewAPIHadoopFile(path, _OUTPUT_FORMATS[layout], keyClass=key_class, valueClass=value_class, conf=conf)


# Bytes of values after which a block of records is compressed, as in Hadoop's own writer.
_BLOCK_BYTES = 1_000_000
# Stands before the file's marker wherever a block starts.
_MARKER_ESCAPE = "\xff" * 4


def _vint(n: int) -> bytes:
    """A length as Hadoop writes it: one byte up to 127, else a byte that tells how many follow."""
    if n <= 127:
        return bytes([n])
    size = (n.bit_length() + 7) // 8
    return bytes([144 - size]) + n.to_bytes(size, "big")


def _header(marker: str) -> bytes:
    """The head of a block-compressed (int, text) container."""
    key, value, codec = (
        _vint(len(name)) + name.encode()
        for name in (_WRITABLES[IntegerType], _WRITABLES[StringType], CONTAINER_CODECS["bzip2"])
    )
    compressed, in_blocks, no_metadata = b"\x01", b"\x01", bytes(4)
    return b"SEQ\x06" + key + value + compressed + in_blocks + codec + no_metadata + marker.encode()


def _block(keys: list[int], values: list[bytes]) -> bytes:
    """Records as one compressed block: their count, then key lengths, keys, value lengths and values."""
    texts = [_vint(len(value)) + value for value in values]
    columns = (
        _vint(4) * len(keys),
        b"".join(key.to_bytes(4, "big", signed=True) for key in keys),
        b"".join(_vint(len(text)) for text in texts),
        b"".join(texts),
    )
    packed = [bz2.compress(column) for column in columns]
    return _vint(len(keys)) + b"".join(_vint(len(column)) + column for column in packed)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file, position, key, value`` rows as ``file, position, block``, the position being that of its first record."""
    file, first, keys, values, held = None, 0, [], [], 0

    def packed() -> pa.RecordBatch:
        columns = [pa.array([file], pa.int32()), pa.array([first], pa.int64()), pa.array([_block(keys, values)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["file", "position", "block"])

    for batch in batches:
        for to_file, position, key, value in zip(*(column.to_pylist() for column in batch.columns)):
            if keys and (to_file != file or held >= _BLOCK_BYTES):
                yield packed()
                keys, values, held = [], [], 0
            if not keys:
                file, first = to_file, position
            keys.append(key)
            values.append(value)
            held += len(value)
    if keys:
        yield packed()


def write_shared_containers(
    df: DataFrame, path: str, files: int, file: str, position: str = "position", key: str = "key", value: str = "value"
) -> None:
    """Write int ``key`` and string ``value`` records as ``files`` bzip2 SequenceFiles, each compressed by many tasks.

    Column ``file`` (0 to ``files`` - 1) names a record's file and ``position``
    its place there; each partition must hold unbroken runs of a file's records
    in order.  Compression takes most of the time of writing a container, so it
    is done where the records are.  One task per file then puts the compressed
    blocks one after another.  A file without records has only its header.
    """
    marker = secrets.token_urlsafe(12)  # 16 characters
    records = df.select(F.col(file).cast("int"), F.col(position).cast("bigint"), F.col(key), F.col(value).cast("binary"))
    blocks = records.mapInArrow(_pack, "file int, position bigint, block binary")
    headers = df.sparkSession.range(files).select(
        F.col("id").cast("int").alias("file"), F.lit(0).cast("bigint").alias("position"), F.lit(_header(marker)).alias("block")
    )
    # The marker separates blocks as a line end separates lines, so Spark's text writer can write them (as .txt files).
    (
        headers.unionByName(blocks)
        .repartitionById(files, F.col("file"))
        .sortWithinPartitions("file", "position")
        .select(F.col("block").cast("string"))
        .write.options(lineSep=_MARKER_ESCAPE + marker, encoding="ISO-8859-1", compression="none")
        .text(path)
    )
