"""Align the tokens that two tokenizers cut the same texts into.

One is a byte-level BPE vocabulary, the other a ``sentencepiece`` model that puts
a space before each text; the first then gets that space too.  Both cut the same
bytes, so where both end a token the text falls into groups, and a token of one is
linked to every token of the other that it shares bytes with.

All steps within a batch are Arrow's: tokens are flattened with the document they
come from, running sums of their bytes give the place where each ends, and both
sides are joined by document and end.  Each row of that join is one link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from isobar.llm.byte_bpe import vocabulary
from isobar.llm.tables import saved

#: Characters of text that are aligned together; a longer text is aligned by itself.
CHARACTERS_AT_ONCE = 1 << 18
#: Linked pairs of tokens whose counts are looked up together; they take some 100 MB in each executor.
PAIRS_AT_ONCE = 4_000_000
_BASE = 1 << 32


class Pieces:
    """A ``sentencepiece`` model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self.token_bytes = [
            bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _lengths(token_bytes: dict[int, bytes], size: int) -> pa.Array:
    return pa.array([len(token_bytes.get(i, b"")) for i in range(size)], pa.int64())


def _ends(tokens: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """(key, ``name``) of each token, the key being its document times 2^32 plus the byte of the document where it ends."""
    ids, documents = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    sums = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(lengths.take(ids))])
    before = sums.take(tokens.offsets.slice(0, len(tokens))).take(documents)
    return pa.table({"key": pc.add(pc.multiply(documents.cast(pa.int64()), _BASE), pc.subtract(sums.slice(1), before)), name: ids})


def _cut(values: pa.Array, last: np.ndarray) -> pa.ListArray:
    """``values`` in lists that each end at a place where ``last`` holds."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.flatnonzero(last) + 1), pa.int32()), values)


def align(first: pa.ListArray, second: pa.ListArray, first_lengths: pa.Array, second_lengths: pa.Array) -> tuple[pa.Array, pa.Array, pa.ListArray]:
    """Groups of each document as text, their number, and its links.

    A document's tokens must stand for the same bytes on both sides.  Groups read
    ``a1,a2|b1;a3|b2,b3``.  A link is a token of the first side times 2^32 plus
    one of the second.
    """
    count = len(first)
    sides = _ends(first, first_lengths, "a"), _ends(second, second_lengths, "b")
    cuts = sides[0].join(sides[1], "key", join_type="full outer", use_threads=False).sort_by("key")
    documents = cuts["key"].to_numpy() // _BASE
    a, b = (cuts[name].combine_chunks() for name in "ab")
    shared = pc.and_(a.is_valid(), b.is_valid()).to_numpy(zero_copy_only=False)
    # Between two cuts lie bytes of one token on each side: the one that ends next.
    links = pc.add(pc.multiply(pc.fill_null_backward(a).cast(pa.int64()), _BASE), pc.fill_null_backward(b).cast(pa.int64()))
    groups = [
        pc.binary_join(_cut(side.drop_null().cast(pa.string()), shared[side.is_valid().to_numpy(zero_copy_only=False)]), ",")
        for side in (a, b)
    ]
    per_document = np.bincount(documents[shared], minlength=count)
    in_document = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)
    text = pc.binary_join(in_document(pc.binary_join_element_wise(*groups, "|"), per_document), ";")
    return text, pa.array(per_document, pa.int64()), in_document(links, np.bincount(documents, minlength=count))


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, links) of every document, as ``align`` gives them.

    ``definition`` is the text of the byte-level vocabulary's file and ``model``
    the bytes of the other one's.  Special tokens' strings are ordinary text.
    Texts that are NULL or empty, or that either side gives back changed, have no
    tokens: zeros, an empty text and no links.  Repeated rows stay repeated;
    other columns are not looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))  # two vocabulary files
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()),
        T.StructField("n_groups", T.LongType()),
        T.StructField("groups", T.StringType()),
        T.StructField("links", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, pieces = vocabulary(shared.value[0], special_as_text=True), _pieces(shared.value[1])
        lengths = _lengths(bpe.token_bytes, bpe.size), _lengths(dict(enumerate(pieces.token_bytes)), len(pieces.token_bytes))

        def both(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            if text:
                a, b = bpe.encode(" " + text), pieces.encode(text)
                if bpe.decode(a) == b"".join(map(pieces.token_bytes.__getitem__, b)) == b" " + text.encode():
                    return a, np.array(b, np.uint32)
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)

        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHARACTERS_AT_ONCE, prepend=-1)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                part = batch.slice(start, stop - start)
                tokens = [
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, side)]), pa.int32()), pa.array(np.concatenate(side)))
                    for side in zip(*(both(text.as_py()) for text in part.column(1)))
                ]
                text, groups, links = align(*tokens, *lengths)
                counts = [pc.list_value_length(side).cast(pa.int64()) for side in tokens]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, groups, text, links], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, b, n): how often each pair of tokens is linked in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pa.table({"link": pc.list_flatten(batch.column(0))})
            yield from links.group_by("link").aggregate([([], "count_all")]).select(["link", "count_all"]).to_batches()

    partial = aligned.select("links").mapInArrow(run, "link long, count_all long")
    return partial.groupBy("link").agg(F.sum("count_all").alias("n")).select("link", F.pmod("link", F.lit(_BASE)).alias("b"), "n")


def scored(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of the links.

    ``count_sum`` adds up how often each of a document's links occurs in all
    documents, and ``n_best`` counts those that are the most frequent one of their
    second token, ties included.

    The counts are looked up in broadcast pieces of bounded size, one after the other.
    """
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = saved(link_counts(rows), "link-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = saved(counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "best-links")
    pieces = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    links = rows.select("row", F.explode("links").alias("link"))
    found = []
    for piece in range(pieces):
        some = counts.filter(F.pmod(F.xxhash64("link"), F.lit(pieces)) == piece)
        looked_up = links.join(F.broadcast(some), "link").groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
        found.append(saved(looked_up, "link-sums"))
    sums = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = [name for name in aligned.columns if name != "links"]
    return rows.select("row", *kept, F.size("links").cast("long").alias("n_links")).join(sums, "row", "left").select(
        *kept, "n_links", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum"))
    )
