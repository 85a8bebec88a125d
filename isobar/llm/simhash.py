"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Documents whose fingerprints differ in a few
bits at most are linked, and linked documents form groups.

Fingerprints are cut into ``BLOCKS`` blocks of bits.  Two that differ in at
most ``max_bits`` bits agree in at least ``BLOCKS - max_bits`` blocks, so the
values of every such choice of blocks name shards that together hold every
link.  Each shard's distinct fingerprints go into a BK-tree, and each is looked
up there along edges within the radius only.  A shard of more than
``tree_limit`` fingerprints is dealt into several trees, one task for each pair
of them, so no task holds an unbounded shard and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from isobar.llm.components import connected_components
from isobar.llm.tables import saved, utf8

HASH_SEED = 42
BLOCKS = 6
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int16) * 256
_UNSIGNED = (1 << 64) - 1


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    A text of fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    digests = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    per_byte = np.bincount((digests + _BYTE_PLACE).ravel(), minlength=8 * 256).reshape(8, 256)
    set_bits = (per_byte @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * set_bits > len(shingles)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint's 64 bits are held in a signed long."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[id_col, "fingerprint"])

    return docs.select(F.col(id_col), utf8(text_col).alias("text")).mapInArrow(run, schema)


class BKTree:
    """Integers arranged so that each child hangs on an edge named by its Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        here, children = self.root
        while distance := (value ^ here).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            here, children = children[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        pending = [self.root] if self.root else []
        while pending:
            here, children = pending.pop()
            distance = (value ^ here).bit_count()
            if distance <= radius:
                yield here
            pending += [child for edge, child in children.items() if -radius <= edge - distance <= radius]


def spanning_links(values: Iterable[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values which chains of distances up to ``radius`` connect."""
    tree, group, links = BKTree(), {}, []

    def root(value: int) -> int:
        while group[value] != value:
            group[value] = value = group[group[value]]
        return value

    for value in values:
        group[value] = value
        for near in tree.within(value, radius):
            one, other = root(value), root(near)
            if one != other:
                group[one] = other
                links.append((value, near))
        tree.add(value)
    return links


def shard_keys(value: str, max_bits: int, blocks: int) -> Column:
    """One key for each choice of blocks of which two fingerprints within ``max_bits`` agree in at least one."""
    starts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [
        F.shiftrightunsigned(F.col(value), start).bitwiseAND(F.lit((1 << (end - start)) - 1))
        for start, end in zip(starts, starts[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(i), *chosen) for i, chosen in enumerate(combinations(parts, blocks - max_bits))))


def near_links(values: DataFrame, max_bits: int = 4, tree_limit: int = 2048, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) among distinct fingerprints that connect every pair within ``max_bits`` differing bits."""
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be less than the number of blocks")
    keyed = values.select("fingerprint", F.explode(shard_keys("fingerprint", max_bits, blocks)).alias("shard"))
    trees = keyed.groupBy("shard").count().filter("count > 1").select("shard", F.ceil(F.col("count") / tree_limit).alias("trees"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees"))
    other = F.explode(F.when(F.col("trees") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1), lambda i: i != F.col("own"))))
    tasks = (
        keyed.join(trees, "shard")
        .withColumn("own", own)
        .withColumn("other", other)
        .groupBy("shard", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                link
                for members in batch.column(0)
                for link in spanning_links((value & _UNSIGNED for value in members.as_py()), max_bits)
            ]
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return tasks.mapInArrow(search, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) of every document; the component is named by its least id.

    Documents with equal fingerprints are one node of the search, however many
    they are.  NULL and empty texts have fingerprint 0 and are linked like any
    other.  A repeated row stays repeated; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    linked = nodes.join(roots, nodes["fingerprint"] == roots["node"]).select("fingerprint", "root", "first_id")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(groups, "root").select("fingerprint", "group_id")
    labels = nodes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with one of each near-duplicate group kept: the one with the least id.

    Rows are told apart by id and text, so a text like no other stays even if
    its row has no id or repeats one.  A row without an id is kept only if its
    group has no row with one.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.md5(utf8(text_col)).alias("text"))
    named = docs.withColumn("_row", row)
    groups = near_duplicate_groups(named, shingle_words, max_bits, "_row", text_col)
    keep = groups.filter(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return named.join(keep, "_row", "left_semi").dropDuplicates(["_row"]).select(*(F.col(f"`{name}`") for name in docs.columns))
