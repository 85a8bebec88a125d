import random
import re

import pytest
from corpus import ODD_TEXTS, documents, sentences
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from isobar.llm import simhash


def slow_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int) -> dict[int, int]:
    """Every pair compared, and the least id spread until nothing changes."""
    least, changed = {i: i for i in values}, True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_fingerprints_and_groups_as_by_comparing_every_pair(spark):
    base = sentences(1, 8, words=120)
    draw = random.Random(2)
    texts = ODD_TEXTS + base + base[:3]
    for _ in range(30):  # copies of copies, so that groups are chains
        words = draw.choice(texts[len(ODD_TEXTS) :]).split()
        words[draw.randrange(len(words))] = "New"
        texts.append(" ".join(words))
    found = {row.doc_id: row for row in simhash.near_duplicate_groups(documents(spark, texts, component_id=texts, node=texts)).collect()}
    prints = {i: slow_fingerprint(text) for i, text in enumerate(texts)}
    assert {i: row.fingerprint % 2**64 for i, row in found.items()} == prints
    assert {i: row.component_id for i, row in found.items()} == components(prints, 4)


@pytest.mark.parametrize("tree_limit", [3, 2048])
def test_no_link_is_lost_when_a_shard_has_several_trees(spark, tree_limit):
    draw = random.Random(3)
    values = [0, 2**64 - 1, 0xF0F0]
    for _ in range(150):
        value = draw.choice(values) if draw.random() < 0.8 else draw.getrandbits(64)
        for bit in draw.sample(range(64), draw.randrange(1, 7)):
            value ^= 1 << bit
        values.append(value)
    signed = [(value - (value >> 63 << 64),) for value in sorted(set(values))]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 4, tree_limit).collect()
    nodes = dict(enumerate(sorted(set(values))))
    number = {value: i for i, value in nodes.items()}
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    linked, changed = dict(zip(nodes, nodes)), True
    while changed:
        changed = False
        for a, b in links:
            one, other = number[a % 2**64], number[b % 2**64]
            if linked[one] != linked[other]:
                linked[one] = linked[other] = min(linked[one], linked[other])
                changed = True
    assert linked == components(nodes, 4)


def test_one_document_of_each_group_stays(spark):
    texts = [None, "a b c d e", "A B C D E", "", "f g h"]
    docs = documents(spark, texts, fingerprint=texts, group_id=texts)
    again = docs.unionByName(docs.filter("doc_id = 1")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    found = simhash.without_near_duplicates(again)
    assert found.columns == docs.columns
    assert sorted(row.doc_id for row in found.collect()) == [0, 1, 4]
    assert simhash.without_near_duplicates(documents(spark, [])).count() == 0


def test_unique_texts_stay_without_an_id_or_with_a_repeated_one(spark):
    texts = sentences(5, 5, words=60)
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (8, texts[4])]
    found = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])}
    assert found.count() == len(expected) and set(map(tuple, found.collect())) == expected
