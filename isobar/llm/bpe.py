"""Encode documents with a word-level BPE vocabulary, and decode them again.

The vocabulary is a ``tokenizers`` JSON file whose BPE model marks word ends
with a suffix.  Words are encoded by speculation: the longest vocabulary entry
that fits is proposed again and again, and all adjacent pairs of proposals are
then tested at once.  A pair stands if merging by rank never joins anything
across its border; if all pairs of a word stand, the proposal is what merging
would give.  Only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Encoded words that a task keeps between batches.
CACHED_WORDS = 400_000
#: Texts whose new words are proposed and tested together.
TEXTS_AT_ONCE = 500
_NEVER = np.iinfo(np.int64).max
_SPECIAL = " "  # no chunk holds a blank, so this marks special tokens among them
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def _last_marked(word: str) -> str:
    """The word with its last character moved to a range of its own, which says that the word ends there."""
    return word[:-1] + chr(ord(word[-1]) + 0x1000)


class WordBPE:
    """A word-level BPE vocabulary, built from the text of its ``tokenizers`` JSON file."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {i: token for token, i in (self.ids | self.special).items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self._index_merges([pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]])
        self._cache: dict[str, bytes] = {}

    def _index_merges(self, merges: list[list[str]]) -> None:
        size = max(self.ids.values()) + 1
        left, right = (np.array([self.ids[pair[side]] for pair in merges]) for side in (0, 1))
        merged = np.array([self.ids["".join(pair)] for pair in merges])
        self.made_by: list[int] = merged.tolist()
        #: For each token, when merging makes it and of what; -1 for single symbols.
        self.made_at, self.left_part, self.right_part = (np.full(size, -1) for _ in range(3))
        self.made_at[merged], self.left_part[merged], self.right_part[merged] = np.arange(len(merges)), left, right
        codes = left * size + right
        self.rank_of = dict(zip(codes.tolist(), range(len(merges))))
        order = np.argsort(codes)
        self._codes, self._ranks, self._size = codes[order], order, size
        # A token is only proposed if merging its own characters makes it.
        sound = np.ones(size, dtype=bool)
        sound[merged] = self._first_join(left, right) == np.arange(len(merges))
        for token in merged:
            sound[token] &= sound[self.left_part[token]] and sound[self.right_part[token]]
        self.matcher = Automaton()
        for token, i in self.ids.items():
            if sound[i]:
                self.matcher.add_word(_last_marked(token.removesuffix(self.end)) if token.endswith(self.end) else token, i)
        self.matcher.make_automaton()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left * self._size + right
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return np.where(self._codes[at] == codes, self._ranks[at], _NEVER)

    def _first_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The earliest rank at which merging joins something across each border, ``_NEVER`` if none.

        Seen from the border, a token's last piece (or its first, to the right)
        grows as merging goes on.  The walk goes back in time: the piece made
        last is split, and each pair of pieces that stood side by side is looked
        up.  It joins if its rank comes before that of the next merge of either
        piece; of equal ranks, the one further left is merged first.
        """
        first = np.full(len(left), _NEVER)
        rows = np.arange(len(left))
        left_until, right_until = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(rows):
            rank = self._pair_ranks(left, right)
            joins = (rank < left_until) & (rank <= right_until) & (rank != _NEVER)
            first[rows[joins]] = rank[joins]  # the walk goes back, so the last one found is the earliest
            made_left, made_right = self.made_at[left], self.made_at[right]
            split_left = made_left > made_right
            left_until = np.where(split_left, made_left, left_until)
            right_until = np.where(split_left, right_until, made_right)
            more = np.maximum(made_left, made_right) >= 0
            left, right = np.where(split_left, self.right_part[left], left), np.where(split_left, right, self.left_part[right])
            rows, left, right, left_until, right_until = (x[more] for x in (rows, left, right, left_until, right_until))
        return first

    def _merge(self, word: str) -> list[int]:
        """The word's tokens by merging the adjacent pair of lowest rank, the first of several, until none is left.

        Pairs wait in a heap, and each part knows its neighbours, so that long words take little more than linear time.
        """
        rank_of, size = self.rank_of, self._size
        parts = [self.ids[symbol] for symbol in word[:-1]] + [self.ids[word[-1] + self.end]]
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        waiting = [(rank_of.get(one * size + other, _NEVER), at) for at, (one, other) in enumerate(zip(parts, parts[1:]))]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            if rank == _NEVER:
                break
            joined = after[at]
            if parts[at] < 0 or joined == count or rank_of.get(parts[at] * size + parts[joined]) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[joined], after[at] = self.made_by[rank], -1, after[joined]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < count:
                    heappush(waiting, (rank_of.get(parts[left] * size + parts[after[left]], _NEVER), left))
        return [part for part in parts if part >= 0]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Tokens of each word, given as normalised text."""
        words = list(words)
        if not words:
            return {}
        spelled = [word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode())) for word in words]
        # No entry goes on past a marked character, so all words can be matched as one string.
        matches = list(self.matcher.iter_long("".join(map(_last_marked, spelled))))
        at, flat = np.array(matches, dtype=np.int64).T
        word_of = np.searchsorted(np.cumsum([len(word) for word in spelled]), at, side="right")
        starts = np.searchsorted(word_of, np.arange(len(words) + 1)).tolist()
        tokens = flat.tolist()
        proposals = [tokens[start:stop] for start, stop in zip(starts, starts[1:])]
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        failing = self._first_join(flat[inside], flat[inside + 1]) != _NEVER
        for at in np.unique(word_of[inside[failing]]):
            proposals[at] = self._merge(spelled[at])
        return dict(zip(words, proposals))

    def _chunks(self, text: str) -> list[str]:
        """A text's stretches between white space, normalised.

        Letters are lower-cased one by one, as the vocabulary's normaliser does: no final form of sigma.
        """
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _SEPARATORS.search(text):  # white space to str.split, but not to the vocabulary
            return _WHITE_SPACE.split(text)
        return text.split()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _words(self, chunk: str) -> list[str]:
        """A chunk's words; characters too new for Python's Unicode tables are left to the ``tokenizers`` library's."""
        if chunk.isascii() or "Cn" not in map(unicodedata.category, chunk):
            return self.word_pattern.findall(chunk)
        text = self._tokenizer.normalizer.normalize_str(chunk)
        return [text[start:stop] for _, (start, stop) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the special tokens' own strings in a text are encoded as those tokens."""
        split = []
        for text in texts:
            if "<" in text and len(pieces := self.special_pattern.split(text)) > 1:
                split.append([x for piece in pieces for x in ([_SPECIAL + piece] if piece in self.special else self._chunks(piece))])
            else:
                split.append(self._chunks(text))
        if len(self._cache) > CACHED_WORDS:
            self._cache = {}
        cache = self._cache
        if not cache:
            cache.update((_SPECIAL + token, np.array([i], "<u4").tobytes()) for token, i in self.special.items())
        new = {chunk: self._words(chunk) for chunk in set(chain.from_iterable(split)).difference(cache)}
        words = self.encode_words(set(chain.from_iterable(new.values())).difference(cache))
        cache.update((word, np.array(ids, "<u4").tobytes()) for word, ids in words.items())
        cache.update((chunk, b"".join(map(cache.__getitem__, found))) for chunk, found in new.items() if found != [chunk])
        return [np.frombuffer(b"".join(map(cache.__getitem__, chunks)), "<u4") for chunks in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings joined by blanks, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def read_definition(path: str) -> str:
    """The text of a vocabulary file that the driver can open; it goes to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids, decoded) of every document.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers, ready to
    be appended to a training file, and ``decoded`` is what they decode to.
    NULL counts as the empty text, which has no tokens and decodes to the empty
    text.  Repeated rows stay repeated; other columns are not looked at.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.StringType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBPE(shared.value)  # goes with the task, so that idle workers hold no words
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                encoded = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                columns = [
                    part.column(0),
                    pa.array(map(len, encoded), pa.int64()),
                    pa.array([ids.tobytes() for ids in encoded], pa.binary()),
                    pa.array([bpe.decode(ids.tolist()) for ids in encoded], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def count_tokens(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", also: Sequence[str] = ()
) -> DataFrame:
    """(id, ``also``, tokens) of every document: how many tokens its text has; NULL has none.

    ``also`` names further columns to keep, so that counts need not be joined back to their documents.
    """
    kept = [id_col, *also]
    schema = T.StructType([*(T.StructField(name, docs.schema[name].dataType) for name in kept), T.StructField("tokens", T.LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBPE(shared.value)  # goes with the task, so that idle workers hold no words
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                *columns, texts = part.columns
                encoded = bpe.encode([text or "" for text in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([*columns, pa.array(map(len, encoded), pa.int64())], names=schema.names)

    return docs.select(*kept, text_col).mapInArrow(run, schema)
