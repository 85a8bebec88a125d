"""Reader for Hadoop SequenceFile key-value containers.

A container file starts with a header naming its key class, value class and
compression codec.  The reader takes the types from that header, maps them
to Spark types and returns a DataFrame of ``key, value``.

SequenceFiles have no DataFrame source in Spark.  Its RDD reader turns their
records into plain values, and those into rows, all in the JVM: no Python worker
takes part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from isobar import workspace

# Hadoop Writable classes and the Spark type each is read as.
WRITABLE_TYPES: dict[str, DataType] = {
    "org.apache.hadoop.io.IntWritable": IntegerType(),
    "org.apache.hadoop.io.LongWritable": LongType(),
    "org.apache.hadoop.io.Text": StringType(),
    "org.apache.hadoop.io.BytesWritable": BinaryType(),
}


@dataclass(frozen=True)
class ContainerHeader:
    key_class: str
    value_class: str
    codec: str | None
    block_compressed: bool

    @property
    def schema(self) -> StructType:
        try:
            return StructType(
                [
                    StructField("key", WRITABLE_TYPES[self.key_class]),
                    StructField("value", WRITABLE_TYPES[self.value_class]),
                ]
            )
        except KeyError as missing:
            raise ValueError(f"unsupported container type {missing}") from None


def _data_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The glob to scan and the container files under ``path``.

    A MapFile is a folder holding ``data`` and ``index``; only ``data`` holds
    the records.
    """
    files = [f for f, _ in workspace.list_files(spark, path)]
    if any(f.endswith("/index") for f in files):
        return f"{path.rstrip('/')}/*/data", [f for f in files if f.endswith("/data")]
    return path, files


def read_header(spark: SparkSession, path: str) -> ContainerHeader:
    """Header of the first container file under a file, folder or glob."""
    _, files = _data_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no container files under {path}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    first = jvm.org.apache.hadoop.fs.Path(files[0])
    reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(first.getFileSystem(conf), first, conf)
    try:
        codec = reader.getCompressionCodec()
        return ContainerHeader(
            key_class=reader.getKeyClassName(),
            value_class=reader.getValueClassName(),
            codec=codec.getClass().getName() if codec is not None else None,
            block_compressed=bool(reader.isBlockCompressed()),
        )
    finally:
        reader.close()


def read_container(spark: SparkSession, path: str) -> DataFrame:
    """All records of the containers (SequenceFiles or MapFiles) under ``path``."""
    header = read_header(spark, path)
    schema = header.schema
    scan, _ = _data_files(spark, path)
    pairs = spark.sparkContext.sequenceFile(scan, header.key_class, header.value_class)
    # What createDataFrame does with an RDD, but for its check of every row in Python: here the header gives the types.
    rows = spark.sparkContext._jvm.SerDeUtil.toJavaArray(pairs._to_java_object_rdd())
    return DataFrame(spark._jsparkSession.applySchemaToPythonRDD(rows.rdd(), schema.json()), spark)
