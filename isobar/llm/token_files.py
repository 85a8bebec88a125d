"""Write a corpus as token ids, one long array with documents' ends beside it, and read it back.

A token dataset is a folder of Parquet files.  Each row is a block: the ids of
consecutive documents in one binary value, as narrow as the vocabulary allows,
and the places where the documents end.  Ends only ever grow, so they are kept
in Elias-Fano form: a few low bits of each end side by side, the rest as gaps in
unary.  That takes some ten bits a document, and any single end can be looked up
without unpacking the others.

Blocks follow each other in the order of the documents' ids.  Spark's writer puts
a task's files in place only when the task has ended well, so lost executors
leave no half-written or doubled blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import workspace
from isobar.llm.byte_bpe import vocabulary

#: Ids after which a block is closed; only a document that is longer itself makes a larger one.
BLOCK_IDS = 1 << 21
#: Bits of the unary part between two entries of the directory that look-ups start from.
_STRIDE = 512
#: Values looked up together when all are wanted.
_AT_ONCE = 4096


class EliasFano:
    """Integers from 0 on that never fall, packed; ``select`` looks some of them up."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self._low, self._high = count, low_bits, low, high
        #: How many values come before each stretch of the unary part.
        self._before = np.cumsum(np.bitwise_count(high).reshape(-1, _STRIDE // 8).sum(axis=1), dtype=np.uint32)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, last = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (last // max(count, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1, bitorder="little")
        unary = np.zeros(-(-((last >> low_bits) + count + 1) // _STRIDE) * _STRIDE, np.uint8)
        unary[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.append(low, np.zeros(8, np.uint8)), np.packbits(unary, bitorder="little"))

    def to_bytes(self) -> bytes:
        return np.array([self.count, self.low_bits], "<u4").tobytes() + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits = np.frombuffer(data, "<u4", 2).tolist()
        split = 8 + -(-count * low_bits // 8) + 8
        return cls(count, low_bits, np.frombuffer(data, np.uint8, split - 8, 8), np.frombuffer(data, np.uint8, offset=split))

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at these places, counted from 0."""
        places = np.asarray(places, np.int64)
        stretch = np.searchsorted(self._before, places, side="right")
        earlier = np.where(stretch > 0, self._before[stretch - 1], 0)
        bits = np.unpackbits(self._high.reshape(-1, _STRIDE // 8)[stretch], axis=1, bitorder="little")
        found = np.argmax(np.cumsum(bits, axis=1, dtype=np.int64) > (places - earlier)[:, None], axis=1)
        high = stretch * _STRIDE + found - places
        at = places * self.low_bits
        window = self._low[(at // 8)[:, None] + np.arange(8)].copy().view("<u8").ravel() if len(places) else at.astype("<u8")
        low = (window >> (at % 8).astype("<u8")) & np.uint64((1 << self.low_bits) - 1)
        return (high << self.low_bits) + low.astype(np.int64)

    def values(self) -> np.ndarray:
        stretches = range(0, self.count, _AT_ONCE)
        return np.concatenate([np.zeros(0, np.int64), *(self.select(np.arange(i, min(i + _AT_ONCE, self.count))) for i in stretches)])


def write_tokens(
    docs: DataFrame, definition: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, each followed by ``end_id``, and write them in the order of their ids.

    NULL counts as the empty text, which has only its end.  Rows without an id
    come first.  Repeated rows stay repeated, and rows that share an id are
    ordered by a hash of their texts.  Other columns are not looked at.  An
    empty table gives a dataset without blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    schema = T.StructType([
        T.StructField("part", T.IntegerType()),
        T.StructField("ids_before", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("id_bytes", T.IntegerType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("ends", T.BinaryType()),
        T.StructField("documents", T.ArrayType(docs.schema[id_col].dataType)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(shared.value)
        kind = np.dtype("<u2" if max(bpe.size, end_id + 1) <= 1 << 16 else "<u4")
        part, before = TaskContext.get().partitionId(), 0
        encoded, names, held = [], [], 0

        def block() -> pa.RecordBatch:
            documents = pa.concat_arrays(names)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([before], pa.int64()),
                pa.array([held], pa.int64()),
                pa.array([kind.itemsize], pa.int32()),
                pa.array([np.concatenate(encoded).tobytes()], pa.binary()),
                pa.array([EliasFano.of(np.cumsum([len(ids) for ids in encoded])).to_bytes()], pa.binary()),
                pa.ListArray.from_arrays([0, len(documents)], documents),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                ids = np.append(bpe.encode(text.as_py() or ""), end_id).astype(kind)
                encoded.append(ids)
                names.append(batch.column(0).slice(row, 1))
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    encoded, names, held = [], [], 0
        if encoded:
            yield block()

    tie = F.xxhash64(text_col)
    ordered = docs.select(F.col(id_col), F.col(text_col)).repartitionByRange(F.col(id_col), tie).sortWithinPartitions(F.col(id_col), tie)
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of every document in a token dataset.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own, with the end id, as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("held"))  # one row for each task that wrote
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("part_start"))
    schema = T.StructType([
        T.StructField(id_col, blocks.schema["documents"].dataType.elementType),
        T.StructField("start", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, id_bytes, data, packed = (batch.column(i)[row].as_py() for i in range(4))
                ids = np.frombuffer(data, f"<u{id_bytes}").astype("<u4")
                ends = EliasFano.from_bytes(packed).values()
                offsets = pa.array(np.append(0, 4 * ends).astype(np.int64)).buffers()[1]
                found = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)]).cast(pa.binary())
                starts = pa.array(first + np.append(0, ends[:-1]))
                yield pa.RecordBatch.from_arrays([batch.column(4)[row].values, starts, found], names=schema.names)

    first = F.col("part_start") + F.col("ids_before")
    return blocks.join(F.broadcast(starts), "part").select(first, "id_bytes", "ids", "ends", "documents").mapInArrow(run, schema)


def token_files(docs: DataFrame, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write a token dataset into a new folder of the shared work area and read it back, as ``read_tokens`` does."""
    path = workspace.new_output_dir(docs.sparkSession, "llm-token-files")
    write_tokens(docs, definition, path, end_id, id_col, text_col)
    return read_tokens(docs.sparkSession, path, id_col)
