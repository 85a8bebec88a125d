"""Encode texts with a byte-level BPE vocabulary, given as a ``tokenizers`` JSON file.

The ids are those of the ``tokenizers`` library.  ``tiktoken`` works them out,
as it takes a seventh of the time.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from isobar.llm.bpe import byte_symbols

#: How byte-level vocabularies split a text: English contractions, letters, digits, marks, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class ByteBPE:
    """A vocabulary; ``special_as_text`` says whether special tokens' strings in a text are ordinary text."""

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        spec = json.loads(definition)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        value_of = {symbol: value for value, symbol in enumerate(byte_symbols())}
        #: The bytes that each ordinary token stands for.
        self.token_bytes = {i: bytes(map(value_of.__getitem__, token)) for token, i in spec["model"]["vocab"].items() if token not in special}
        self.size = max(*self.token_bytes, *special.values()) + 1
        self._definition, self._special_as_text = definition, special_as_text
        ranks = {token: i for i, token in self.token_bytes.items()}
        self._encoding = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._allowed = set() if special_as_text else set(special)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids, as unsigned 32-bit integers."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self._allowed, disallowed_special=())
        except ValueError:  # a run of white space too long for the pattern's stack
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=1)
def vocabulary(definition: str, special_as_text: bool = False) -> ByteBPE:
    """The vocabulary, built once in each worker process."""
    return ByteBPE(definition, special_as_text)
