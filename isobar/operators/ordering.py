"""Ranking, placement and sorting operators.

* Top-1 per group is a ``row_number`` window; Spark inserts a partial
  ``WindowGroupLimit`` that keeps only each task's best row per group before
  the shuffle, so a hot group costs no more than a cold one.
* Placement operators (buckets, secondary sort) decide which partition, and
  so which output file, a row lands in, then sort within partitions.
* Global order uses range partitioning on the key plus a tie-breaker, so a
  key held by a large share of rows still spreads over several partitions.
* Positions in a sorted result come from per-partition row counts and their
  prefix sums, never from a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.text import hash_bucket


def _row_in_partition() -> Column:
    """Row index inside its partition, from the id Spark gives each row
    (partition index in the upper 31 bits, row index in the lower 33)."""
    return F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)


def first_per_group(df: DataFrame, group: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order``; exactly one row per group."""
    keys = [group] if isinstance(group, str) else list(group)
    ranked = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1).drop("_rank")


def with_partition_position(df: DataFrame, partition: str = "partition", position: str = "position") -> DataFrame:
    """Add the partition index and the 1-based row position inside it."""
    return df.withColumns(
        {
            partition: F.spark_partition_id(),
            position: _row_in_partition() + F.lit(1),
        }
    )


def with_global_position(ordered: DataFrame, position: str = "position") -> DataFrame:
    """Add the 1-based position of each row over all partitions in order.

    ``ordered`` must already be materialised (for example checkpointed), so
    that its partitions hold the same rows each time they are read.  Rows are
    counted per partition; the prefix sums over those counts, one row per
    partition, are joined back as a broadcast whose size is the partition
    count, not the data.
    """
    tagged = ordered.withColumns({"_part": F.spark_partition_id(), "_row": _row_in_partition()})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_before") + F.col("_row") + F.lit(1))
        .drop("_part", "_row", "_before")
    )


def with_position_in_group(ordered: DataFrame, group: str, position: str = "position") -> DataFrame:
    """Add each row's 1-based position among the rows of its group, over all partitions in order.

    ``ordered`` must already be materialised, and each partition must hold the
    rows of a group side by side.  As in ``with_global_position``, only one row
    per partition and group in it is broadcast.
    """
    tagged = ordered.withColumns({"_part": F.spark_partition_id(), "_row": _row_in_partition()})
    runs = tagged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select("_part", group, (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (
        tagged.join(F.broadcast(shifts), ["_part", group])
        .withColumn(position, F.col("_row") + F.col("_shift") + F.lit(1))
        .drop("_part", "_row", "_shift")
    )


def secondary_sort(df: DataFrame, partitions: int, group: str = "first", value: str = "second") -> DataFrame:
    """Place each group's rows in one partition, ordered by group asc, value desc."""
    return df.repartition(partitions, group).sortWithinPartitions(F.col(group).asc(), F.col(value).desc())


def sort_within_buckets(
    df: DataFrame,
    buckets: int,
    key: str = "temperature",
    bucket: str = "bucket",
    payload: str = "value",
    partitions: int | None = None,
) -> DataFrame:
    """Partial sort: bucket ``b`` becomes partition ``b``, ascending by signed key.

    There is no order across buckets.  With ``partitions`` the buckets follow
    one another over that many partitions of about equal size, so that a large
    bucket is sorted by several tasks, even if its rows share one key.
    """
    keyed = df.withColumn(bucket, hash_bucket(key, buckets))
    if partitions is not None:
        ranged = keyed.repartitionByRange(partitions, F.col(bucket), F.col(key), tie_breaker(payload))
        return ranged.sortWithinPartitions(bucket, key)
    return keyed.repartitionById(buckets, F.col(bucket)).sortWithinPartitions(key)


def tie_breaker(*columns: str) -> Column:
    """A hash of the row's payload, to split runs of equal keys across ranges."""
    return F.xxhash64(*columns)


def sort_total_order(df: DataFrame, partitions: int, key: str = "temperature", payload: str = "value") -> DataFrame:
    """Global ascending sort into ``partitions`` ordered partitions.

    Spark samples the keys to choose range boundaries.  The tie-breaker in the
    range key lets a key that many rows share span more than one partition,
    which keeps the law that every key in partition i is at most every key in
    partition i+1.
    """
    return (
        df.withColumn("_tie", tie_breaker(payload))
        .repartitionByRange(partitions, key, "_tie")
        .sortWithinPartitions(key, "_tie")
        .drop("_tie")
    )


def sample_boundaries(
    df: DataFrame,
    partitions: int,
    key: str = "temperature",
    rate: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """``boundary_index, key`` of the n-1 range boundaries a key sample suggests.

    Keys are sampled at ``rate`` from all of the input, so the boundaries hold
    for sorted input too.  They are the sample's i/n-quantiles, merged from
    small summaries that each task makes of its part.
    """
    if partitions < 2:
        raise ValueError("a total order over fewer than two partitions has no boundaries")
    sampled = df.select(key).sample(fraction=rate, seed=seed)
    points = [i / partitions for i in range(1, partitions)]
    quantiles = sampled.agg(F.percentile_approx(F.col(key), points, 10_000).alias("q"))
    return quantiles.select(F.posexplode("q").alias("boundary_index", key))
