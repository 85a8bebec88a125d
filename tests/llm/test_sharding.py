import random

import pytest
from corpus import ODD_TEXTS, documents, sentences

from isobar.llm import sharding


def least_capacity(sizes: list[int], shards: int) -> int:
    """Each capacity tried in turn, from the largest group up."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity


@pytest.mark.parametrize("seed, groups, shards", [(1, 5, 3), (2, 60, 7), (3, 300, 4), (4, 40, 40)])
def test_the_largest_shard_is_as_small_as_can_be(spark, seed, groups, shards):
    draw = random.Random(seed)
    spread = 64 if seed % 2 else 20  # keys close together need many steps
    sizes = {draw.getrandbits(spread) - (1 << 63 if spread == 64 else 0): draw.choice([1, 5, 40]) for _ in range(groups)}
    rows = spark.createDataFrame([(key, 1) for key, size in sizes.items() for _ in range(size)], "key long, size long")
    starts = sharding.minimax_starts(rows, shards)
    assert len(starts) < shards and starts == sorted(starts)
    filled = [0] * shards
    for key, size in sizes.items():
        filled[sum(key >= start for start in starts)] += size
    assert max(filled) == least_capacity([size for _, size in sorted(sizes.items())], shards)


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    texts = ODD_TEXTS + sentences(5, 400) + ["the same text"] * 150 + [None, ""]
    docs = documents(spark, texts, shard=texts, key=texts, size=texts)
    found = sharding.assign_shards(docs, 5).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    shard_of, slots = {}, {}
    for row in found:
        text = texts[row.doc_id] or ""
        assert row["size"] == len(text.encode()) + 8
        assert shard_of.setdefault(text, row.shard) == row.shard and 0 <= row.shard < 5
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_sizes_are_near_equal(spark):
    sizes = {}
    for row in sharding.assign_shards(documents(spark, sentences(6, 3000)), 6).collect():
        sizes[row.shard] = sizes.get(row.shard, 0) + row["size"]
    assert len(sizes) == 6 and max(sizes.values()) < 1.02 * min(sizes.values())


@pytest.mark.parametrize("texts", [[], ["one"], [None, None]])
def test_fewer_documents_than_shards(spark, texts):
    assert sharding.assign_shards(documents(spark, texts), 4).count() == len(texts)
