import os
import random

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isobar.llm import byte_bpe, token_files
from isobar.llm.bpe import read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@given(st.lists(st.integers(0, 10_000) | st.integers(0, 3), max_size=700), st.randoms())
def test_packed_integers_are_found_again(steps, draw):
    values = np.cumsum(steps, dtype=np.int64)
    packed = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
    places = np.array([draw.randrange(len(values)) for _ in range(20)] if len(values) else [], np.int64)
    assert packed.values().tolist() == values.tolist()
    assert packed.select(places).tolist() == values[places].tolist()


def test_ends_take_little_room():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert len(token_files.EliasFano.of(ends).to_bytes()) < 1.5 * len(ends)


@pytest.mark.parametrize("block_ids", [50, 1 << 21])
def test_datasets_hold_what_the_tokenizers_library_gives(spark, reference, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    texts = [*ODD_TEXTS, "<|endoftext|> in a text", "\n \n" * 400_000 + "a", *(f"text {i} " * (i % 7) for i in range(60))]
    docs = documents(spark, texts, ids=texts, part=texts, documents=texts)
    rows = docs.collect()
    random.Random(1).shuffle(rows)
    found = token_files.token_files(spark.createDataFrame(rows, docs.schema), read_definition(PATH), end_id=0)
    start = 0
    for i, row in enumerate(sorted(found.collect())):
        ids = reference.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start) == (i, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert i == len(texts) - 1


def test_missing_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([("b", "one"), (None, "two"), ("b", "one"), ("a", None)], "name string, text string")
    found = token_files.token_files(docs, read_definition(PATH), id_col="name").orderBy("start").collect()
    assert [row.name for row in found] == [None, "a", "b", "b"]
    assert [row.start for row in found] == [0, 2, 3, 5]
    assert token_files.token_files(docs.limit(0), read_definition(PATH), id_col="name").count() == 0


def test_every_character_is_encoded_as_by_the_tokenizers_library(reference):
    own = byte_bpe.ByteBPE(read_definition(PATH))
    texts = [f":{chr(point)}a{chr(point)} {chr(point)}1 " for point in range(0x30000) if not 0xD800 <= point < 0xE000]
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert not [text for text, one in zip(texts, expected) if own.encode(text).tolist() != one.ids]
