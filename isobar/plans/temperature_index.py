"""Sorting, indexing and lookup of valid observation lines by temperature.

The pipeline is clean → container → sort (partial or total) or index →
lookup.

* The cleaned container holds ``(temperature, line)`` records as bzip2
  block-compressed SequenceFiles.
* The partial sort puts bucket ``(t AND 0x7fffffff) mod n`` in file ``n``,
  ascending by signed temperature.
* The total sort range-partitions by temperature so that the files, taken in
  order, are sorted.
* The index is a Parquet dataset partitioned by bucket, sorted by temperature
  within each bucket.  It stores its bucket count in ``_buckets``, because an
  empty bucket leaves no folder.  A lookup recomputes the bucket of its key
  and reads that one folder, and Parquet min/max statistics on the sorted
  files let it skip row groups inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from isobar import workspace
from isobar.functions import observations as obs
from isobar.functions.text import bucket_of, hash_bucket
from isobar.operators import ordering, records
from isobar.sinks.containers import write_container, write_shared_containers
from isobar.plans import sql_fragments as sql
from isobar.sources import tables
from isobar.sources.containers import read_container

INDEX_SCHEMA = StructType(
    [
        StructField("temperature", IntegerType()),
        StructField("value", StringType()),
        StructField("bucket", IntegerType()),
    ]
)
_BUCKET_FILE = "_buckets"
# Bytes of a cleaned container that one task sorts and compresses again: some 25 MB of lines.
_SORTED_BYTES = 4 << 20


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.filter_valid(records.parse_observations(tables.observation_lines(spark, tables_dir)))


def write_cleaned_container(lines: DataFrame, path: str) -> None:
    """Map-only cleaning: valid lines keyed by temperature, as (int, text) containers."""
    keyed = records.key_by_temperature(records.filter_valid(records.parse_observations(lines)))
    write_container(keyed, path, key="temperature", value="value", codec="bzip2")


def read_keyed_container(spark: SparkSession, path: str) -> DataFrame:
    """A cleaned container as ``temperature, value`` rows."""
    return read_container(spark, path).select(F.col("key").alias("temperature"), "value")


def key_lines_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = workspace.new_output_dir(spark, "keyed-lines")
    write_cleaned_container(tables.observation_lines(spark, tables_dir), out)
    return read_keyed_container(spark, out)


def read_key_value_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump the cleaned container, types taken from its header."""
    out = workspace.new_output_dir(spark, "keyed-lines")
    write_cleaned_container(tables.observation_lines(spark, tables_dir), out)
    return read_container(spark, out)


def _sorting_tasks(spark: SparkSession, container: str, files: int) -> int:
    """Tasks that sort a container into ``files`` files: as many for each file, more for a larger container."""
    size = sum(length for _, length in workspace.list_files(spark, container))
    return files * max(1, -(-size // (files * _SORTED_BYTES)))


def sort_container_in_buckets(spark: SparkSession, container: str, output: str, buckets: int) -> DataFrame:
    """Partial sort of a cleaned container: one sorted container file per bucket.

    Returns ``bucket, position, temperature, value`` as written.
    """
    # The range exchange samples its input before it sorts it, and a checkpoint is cheaper to read again than bzip2.
    records_in = read_keyed_container(spark, container).checkpoint(eager=True)
    tasks = _sorting_tasks(spark, container, buckets)
    sorted_rows = ordering.sort_within_buckets(records_in, buckets, partitions=tasks).checkpoint(eager=True)
    placed = ordering.with_position_in_group(sorted_rows, "bucket")
    write_shared_containers(placed, output, buckets, file="bucket", key="temperature")
    return placed.select("bucket", "position", "temperature", "value")


def sort_by_temperature_in_buckets(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    base = workspace.new_output_dir(spark, "bucket-sort")
    write_cleaned_container(tables.observation_lines(spark, tables_dir), f"{base}/cleaned")
    return sort_container_in_buckets(spark, f"{base}/cleaned", f"{base}/sorted", buckets)


def sort_container_total_order(spark: SparkSession, container: str, output: str, files: int) -> DataFrame:
    """Total sort of a cleaned container into ``files`` ordered containers.

    Returns ``file_index, position, temperature, value`` as written; file i
    holds only temperatures at most those of file i+1.
    """
    # As in the partial sort, the input is read twice.
    records_in = read_keyed_container(spark, container).checkpoint(eager=True)
    sorted_rows = ordering.sort_total_order(records_in, _sorting_tasks(spark, container, files)).checkpoint(eager=True)
    # Each file takes an equal share of the key ranges, in order; few distinct records give fewer ranges than asked for.
    ranges = sorted_rows.rdd.getNumPartitions()
    in_files = sorted_rows.withColumn("file_index", F.floor(F.spark_partition_id() * files / F.lit(max(ranges, files))).cast("int"))
    placed = ordering.with_position_in_group(in_files, "file_index")
    write_shared_containers(placed, output, files, file="file_index", key="temperature")
    return placed.select("file_index", "position", "temperature", "value")


def sort_by_temperature_total_order(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    base = workspace.new_output_dir(spark, "total-sort")
    write_cleaned_container(tables.observation_lines(spark, tables_dir), f"{base}/cleaned")
    return sort_container_total_order(spark, f"{base}/cleaned", f"{base}/sorted", files)


def sample_sort_boundaries(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    """Boundaries a total sort into ``files`` files would draw from a key sample."""
    return ordering.sample_boundaries(valid_lines(spark, tables_dir).select("temperature"), files)


def write_index(keyed: DataFrame, path: str, buckets: int) -> None:
    """Write ``temperature, value`` rows as a bucketed, sorted index.

    Rows are range-partitioned on (bucket, temperature, hash of the line), so
    each task writes a contiguous key range and a key that many rows share is
    spread over several files; every file is sorted by temperature.  An
    existing index folder is refused.
    """
    spark = keyed.sparkSession
    (
        keyed.withColumns(
            {"bucket": hash_bucket("temperature", buckets), "_tie": ordering.tie_breaker("value")}
        )
        .repartitionByRange("bucket", "temperature", "_tie")
        .sortWithinPartitions("bucket", "temperature", "_tie")
        .select("temperature", "value", "bucket")
        .write.partitionBy("bucket")
        .parquet(path)
    )
    workspace.write_small_text(spark, f"{path}/{_BUCKET_FILE}", str(buckets))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def index_buckets(spark: SparkSession, path: str) -> int:
    return int(workspace.read_small_text(spark, f"{path}/{_BUCKET_FILE}").strip())


def lookup(spark: SparkSession, index_path: str, key: int) -> DataFrame:
    """``station_id, year`` of every indexed line with temperature ``key``.

    Reads one bucket folder; a key no line has gives no rows.
    """
    bucket = bucket_of(key, index_buckets(spark, index_path))
    hits = read_index(spark, index_path).where((F.col("bucket") == bucket) & (F.col("temperature") == key))
    return hits.select(obs.station_id("value").alias("station_id"), obs.year("value").alias("year"))


def count_matches(spark: SparkSession, index_path: str, probes: DataFrame) -> DataFrame:
    """Per probe row: ``probe_id, temperature, match_count`` from the index.

    The probes' buckets and keys drive a semi-join, so Spark's dynamic
    partition pruning reads only the bucket folders some probe needs.  A NULL
    probe temperature gives a NULL count, an unknown one 0.
    """
    buckets = index_buckets(spark, index_path)
    wanted = probes.where(F.col("temperature").isNotNull()).select(
        hash_bucket("temperature", buckets).alias("bucket"), "temperature"
    ).distinct()
    hits = read_index(spark, index_path).join(wanted, ["bucket", "temperature"], "left_semi")
    counts = hits.groupBy("temperature").agg(F.count(F.lit(1)).alias("_hits"))
    answered = probes.join(counts, "temperature", "left")
    return answered.select(
        "probe_id",
        "temperature",
        F.when(F.col("temperature").isNotNull(), F.coalesce(F.col("_hits"), F.lit(0))).cast("bigint").alias("match_count"),
    )


def build_index(spark: SparkSession, tables_dir: str, buckets: int) -> str:
    path = workspace.new_output_dir(spark, "temperature-index")
    write_index(records.key_by_temperature(valid_lines(spark, tables_dir)), path, buckets)
    return path


def index_lines_by_temperature(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    path = build_index(spark, tables_dir, buckets)
    return read_index(spark, path).select("bucket", "temperature", "value")


def lookup_lines_by_temperature(spark: SparkSession, tables_dir: str, key: int = -11, buckets: int = 4) -> DataFrame:
    return lookup(spark, build_index(spark, tables_dir, buckets), key)


def lookup_probe_temperatures(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    index = build_index(spark, tables_dir, buckets)
    return count_matches(spark, index, tables.temperature_probes(spark, tables_dir))


def scan_index_in_key_order(spark: SparkSession, index_path: str) -> DataFrame:
    """Every indexed record with its 1-based position in ascending temperature."""
    ordered = (
        read_index(spark, index_path)
        .withColumn("_tie", ordering.tie_breaker("value"))
        .orderBy("temperature", "_tie")
        .select("temperature", "value")
        .checkpoint(eager=True)
    )
    return ordering.with_global_position(ordered).select("position", "temperature", "value")


def scan_indexed_dataset(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    return scan_index_in_key_order(spark, build_index(spark, tables_dir, buckets))


def temperature_bucket_sizes(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    """Valid lines and distinct temperatures per bucket, empty buckets included."""
    keyed = valid_lines(spark, tables_dir).withColumn("bucket", hash_bucket("temperature", buckets))
    sizes = keyed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("line_count"), F.countDistinct("temperature").alias("key_count")
    )
    every_bucket = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return every_bucket.join(sizes, "bucket", "left").select(
        "bucket",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("key_count", F.lit(0)).alias("key_count"),
    )


# Reference SQL (DuckDB over the input tables) for the jobs whose rows are fixed.
KEY_LINES_BY_TEMPERATURE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT temperature, value FROM obs WHERE valid"""

READ_KEY_VALUE_CONTAINER_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT temperature AS key, value FROM obs WHERE valid"""

INDEX_LINES_BY_TEMPERATURE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT CAST((temperature & 2147483647) % 4 AS INTEGER) AS bucket, temperature, value FROM obs WHERE valid"""

LOOKUP_LINES_BY_TEMPERATURE_SQL = "WITH" + sql.OBSERVATIONS_CTE + """
SELECT station_id, year FROM obs WHERE valid AND temperature = -11"""

LOOKUP_PROBE_TEMPERATURES_SQL = "WITH" + sql.OBSERVATIONS_CTE + """,
counts AS (SELECT temperature, count(*) AS n FROM obs WHERE valid GROUP BY temperature)
SELECT p.probe_id, p.temperature,
       CASE WHEN p.temperature IS NOT NULL THEN coalesce(c.n, 0) END AS match_count
FROM temperature_probes p LEFT JOIN counts c ON c.temperature = p.temperature"""

TEMPERATURE_BUCKET_SIZES_SQL = "WITH" + sql.OBSERVATIONS_CTE + """,
keyed AS (SELECT CAST((temperature & 2147483647) % 4 AS INTEGER) AS bucket, temperature FROM obs WHERE valid)
SELECT CAST(b.bucket AS INTEGER) AS bucket, count(k.temperature) AS line_count, count(DISTINCT k.temperature) AS key_count
FROM range(4) b(bucket) LEFT JOIN keyed k ON k.bucket = b.bucket
GROUP BY b.bucket"""
