import os
import random
from time import process_time

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isobar.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "The quick brown fox's 3.14 <|endoftext|> jumps<|startoftext|>over", "ΟΔΟΣ Σ ΑΣ.", "İstanbul İ ǅ ß ẞ", "a\x1cb\x1db\x85c d\xa0e",
    "naïve naïve Å", "antidisestablishmentarianism " * 3, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "don't we'll I'M", "‍﻿\x00\x7f", "१२३ ٣٤",
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module")
def own():
    return bpe.WordBPE(bpe.read_definition(PATH))


def test_documents_are_encoded_and_decoded_as_by_the_tokenizers_library(spark, reference):
    texts = ODD_TEXTS + TEXTS
    docs = documents(spark, texts, ids=texts, n_tokens=texts)
    found = {row.doc_id: row for row in bpe.encode_documents(docs, bpe.read_definition(PATH)).collect()}
    counts = {row.doc_id: row.tokens for row in bpe.count_tokens(docs, bpe.read_definition(PATH)).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, text
        assert found[i].decoded == reference.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == counts[i] == len(ids)
    assert bpe.encode_documents(documents(spark, []), bpe.read_definition(PATH)).count() == 0


def test_very_long_words(reference, own):
    draw = random.Random(1)
    for size, letters in ((1_000_000, "abcdefghijklmnopqrstuvwxyz"), (300_000, "ab"), (300_000, "é")):
        text = "".join(draw.choices(letters, k=size))
        start = process_time()
        found = own.encode([text])[0]
        assert process_time() - start < 60
        assert found.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert own._merge("antidisestablishmentarianism" * 3) == own.encode(["antidisestablishmentarianism" * 3])[0].tolist()


def test_every_character(reference, own):
    texts = [f":{chr(point)}a{chr(point)} " for point in range(0x110000) if not 0xD800 <= point < 0xE000 and (point < 0x30000 or point % 97 == 0)]
    expected = reference.encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, ids, one in zip(texts, own.encode(texts), expected) if ids.tolist() != one.ids]
    assert not wrong, (len(wrong), wrong[:20])


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("abcdefghinorst'", max_size=40), st.text("etaoin sh.12<|>", max_size=80)))
def test_any_text(reference, own, text):
    assert own.encode([text])[0].tolist() == reference.encode(text, add_special_tokens=False).ids
