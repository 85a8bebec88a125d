"""Cut a corpus into shards of near-equal size, keeping equal texts together.

Equal texts are one atomic group, and groups are ordered by a hash of their
text.  The smallest capacity with which that order can be cut into the wanted
number of shards is found by binary search, each capacity being checked
greedily: fill a shard as far as it goes, then start the next.

The search never holds the groups themselves.  It works on sums over ranges of
the hash, some hundreds for each shard, and has Spark split further only the
ranges in which a cut can fall, until the best capacity is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.tables import saved

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8
#: Further bits by which ranges are split in each step.
STEP_BITS = 6
#: Rows numbered together within a shard.
ROWS_NUMBERED_TOGETHER = 2000


@dataclass(frozen=True)
class Range:
    """Groups whose key starts at ``start`` or after, up to the next range."""

    start: int
    size: int
    atomic: bool  # one group, which can't be cut


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every document, slots counting from 0 without gaps in each shard.

    A group larger than a fair share of what is left gets a shard of its own,
    and the others are cut among the remaining shards.  NULL counts as the empty
    text.  Repeated rows have a slot each; with few groups some shards are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "document-sizes",
    )
    large = _groups_over_share(rows, shards)
    others = rows.filter(~F.col("key").isin(large)) if large else rows
    starts = minimax_starts(others, shards - len(large))
    cut = reduce(add, ((F.col("key") >= start).cast("int") for start in starts), F.lit(0))
    own = F.array_position(F.array(*map(F.lit, large)), F.col("key")).cast("int") if large else F.lit(0)
    return _numbered(rows.withColumn("shard", F.when(own > 0, shards - own).otherwise(cut)), shards, id_col)


def _groups_over_share(rows: DataFrame, shards: int) -> list[int]:
    """Keys of the groups, fewer than ``shards``, that are larger than a fair share of what the larger ones leave."""
    left = rows.agg(F.sum("size")).first()[0] or 0
    largest = rows.groupBy("key").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "key").limit(shards - 1)
    found = []
    for key, size in largest.collect():
        if size * (shards - len(found)) <= left:
            break
        found.append(key)
        left -= size
    return found


def minimax_starts(rows: DataFrame, shards: int) -> list[int]:
    """The keys at which all shards but the first start, so that the largest is as small as can be.

    ``rows`` has a ``key``, by which groups are ordered, and a ``size``.
    """
    bits = shards.bit_length() + 7
    ranges = _sums(rows, bits)
    while True:
        ends = [0]
        for part in ranges:
            ends.append(ends[-1] + part.size)
        low = _least(ends[-1], lambda capacity: _fill(ends, ranges, capacity, shards, True)[-1] == ends[-1])
        high = _least(ends[-1], lambda capacity: _fill(ends, ranges, capacity, shards, False)[-1] == ends[-1])
        earliest, latest = _fill(ends, ranges, low, shards, False), _fill(ends, ranges, high, shards, True)
        coarse = {
            at
            for first, last in zip(earliest, latest)
            for at in range(bisect_right(ends, first) - 1, min(len(ranges), bisect_right(ends, last)))
            if not ranges[at].atomic
        }
        if low == high or not coarse:
            return [ranges[at].start for at in _level_cuts(ends, high, shards)]
        shift = 64 - bits
        chosen = rows.filter(F.shiftright("key", shift).isin([ranges[at].start >> shift for at in coarse]))
        bits = min(64, bits + STEP_BITS)
        kept = [part for at, part in enumerate(ranges) if at not in coarse]
        ranges = sorted(kept + _sums(chosen, bits), key=lambda part: part.start)


def _sums(rows: DataFrame, bits: int) -> list[Range]:
    sums = rows.groupBy(F.shiftright("key", 64 - bits).alias("range")).agg(
        F.sum("size"), F.min("key") == F.max("key"), F.min("key")
    )
    return sorted((Range(start >> (64 - bits) << (64 - bits), size, atomic) for _, size, atomic, start in sums.collect()), key=lambda part: part.start)


def _least(total: int, feasible) -> int:
    return bisect_left(range(total + 1), True, key=feasible)


def _fill(ends: list[int], ranges: list[Range], capacity: int, shards: int, divisible: bool) -> list[int]:
    """Where each shard ends if it is filled as far as ``capacity`` goes.

    Ranges of several groups are taken as ``divisible`` anywhere, which no real
    cut can beat, or only at their ends, which a real cut can always do.
    """
    at, found = 0, []
    for _ in range(shards):
        reach = min(at + capacity, ends[-1])
        within = bisect_right(ends, reach) - 1
        if not divisible or ends[within] == reach or ranges[within].atomic:
            reach = max(at, ends[within])
        found.append(at := reach)
    return found


def _level_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Places in ``ends`` to cut at: no shard above ``capacity``, each cut as near to an even split as that allows."""
    earliest = [len(ends) - 1]  # places from which 0, 1, ... shards still hold all that follows
    for _ in range(shards):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for shard in range(1, shards):
        even = ends[-1] * shard / shards
        near = min(bisect_left(ends, even), len(ends) - 1)
        if near and even - ends[near - 1] < ends[near] - even:
            near -= 1
        furthest = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, earliest[shards - shard], at), furthest)
        if at < len(ends) - 1:
            cuts.append(at)
    return cuts


def _numbered(rows: DataFrame, shards: int, id_col: str) -> DataFrame:
    """Adds ``slot``: rows are numbered in small cells, which start where the cells before them end."""
    cells = max(1, rows.count() // (shards * ROWS_NUMBERED_TOGETHER) + 1)
    placed = rows.withColumn("cell", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot")
    )
    within = Window.partitionBy("shard", "cell").orderBy(id_col)
    return (
        placed.join(first, ["shard", "cell"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
        .select(id_col, "size", "text_crc32", "shard", "slot")
    )
