"""Remove lines that repeat an earlier line, but for one word at most.

Two lines are alike if one becomes the other by changing, adding or dropping a
single word.  Each line then shares a variant with the other: itself, or itself
without one word.  Variants are joined by hash, and the place of the missing
word settles the edit distance: it is one if both lines lack the word at the
same place, or if one of them lacks none.

In a short line one word is much of what it says, so short lines are alike only
if all their words are equal.

Most lines are like no other, and an edit leaves one half of a line as it was.
So lines are joined by their halves first, and only those that share a half emit
variants, without the words of the other half in turn.  What they are joined
with grows with the corpus, so nothing is broadcast, however small it is, and
disk use follows the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.tables import saved, utf8

#: Shorter lines, such as headings, only go if all their words are repeated, unless the caller says otherwise.
MIN_WORDS = 5
#: Bytes of text that a task hashes together; a longer text is hashed in blocks of this size.
BYTES_AT_ONCE = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class Lines:
    """The lines of some texts that have ``least_words`` words or more, with hashes of parts of them.

    Words are hashed as polynomials of their bytes, and runs of words as
    polynomials of those, so that the hash of a line without its i-th word
    comes from running sums, however long the line is.
    """

    def __init__(self, texts: list[bytes], least_words: int) -> None:
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(_WHITE_SPACE[data])) + 1
        starts, stops = edges[::2], edges[1::2]
        before = np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        lengths = np.diff(before)  # words in each line
        lines = np.flatnonzero(lengths >= least_words)
        first_lines = np.cumsum([0, *(text.count(b"\n") + 1 for text in texts)])
        #: Which text a line belongs to, and its number there.
        self.texts = np.searchsorted(first_lines, lines, side="right") - 1
        self.numbers = lines - first_lines[self.texts]
        self.lengths = lengths[lines]
        self.starts = np.cumsum(self.lengths) - self.lengths
        #: The place of each word within its line.
        self.places = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        kept = np.repeat(lengths >= least_words, lengths)
        words = _run_hashes(data, starts[kept], stops[kept])
        self.inverses = _powers(_INVERSE, int(self.lengths.max(initial=0)))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(_BASE, int(self.lengths.max(initial=0)))[self.places], out=self.sums[1:])

    def whole(self) -> np.ndarray:
        return _mixed(self.sums[self.starts + self.lengths] - self.sums[self.starts], self.lengths)

    def halves(self) -> np.ndarray:
        """Four hashes for each line: its first and last half, as the longer and as the shorter of two lines is halved.

        Of two lines that differ by a word at most, the longer is halved as if
        it had the shorter's length, so an edit in one half leaves the other.
        """
        found, stop = [], self.starts + self.lengths
        for length in (self.lengths, self.lengths - 1):
            first_half, last_half = length // 2, length - length // 2
            found.append(_mixed(self.sums[self.starts + first_half] - self.sums[self.starts], 4 * length))
            ending = (self.sums[stop] - self.sums[stop - last_half]) * self.inverses[self.lengths - last_half]
            found.append(_mixed(ending, 4 * length + 1))
        return np.stack(found, axis=1)

    def without_each_word(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, place, hash) of lines without the word at each place where an edit can be.

        ``shared`` says whether another line has a line's first half and its last half; the edit is then in the other.
        """
        line_of = np.repeat(np.arange(len(self.lengths)), self.lengths)
        late = np.where(shared[:, 0], (self.lengths - 1) // 2, self.lengths)
        early = np.where(shared[:, 1], self.lengths // 2, -1)
        at = np.flatnonzero((self.places >= late[line_of]) | (self.places <= early[line_of]))
        line_of = line_of[at]
        before = self.sums[at] - self.sums[self.starts[line_of]]
        after = self.sums[self.starts[line_of] + self.lengths[line_of]] - self.sums[at + 1]
        return line_of, self.places[at], _mixed(before + after * _INVERSE, self.lengths[line_of] - 1)


def _mixed(sums: np.ndarray, length: np.ndarray) -> np.ndarray:
    mixed = (sums ^ (sums >> np.uint64(31))) * _MIX + length.astype(np.uint64)
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def _powers(base: np.uint64, most: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``most``."""
    powers = np.full(most + 1, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _run_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its stop, the runs being in order; long data is hashed in blocks."""
    found = np.zeros(len(starts), np.uint64)
    cuts = np.flatnonzero(np.diff(starts // BYTES_AT_ONCE)) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(starts)]):
        if first < last:
            start, stop = starts[first:last] - starts[first], stops[first:last] - starts[first]
            block = data[starts[first] : stops[last - 1]]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((block + np.uint64(1)) * _powers(_BASE, len(block) - 1), out=sums[1:])
            found[first:last] = (sums[stop] - sums[start]) * _powers(_INVERSE, len(block) - 1)[start]
    return _mixed(found, stops - starts)


def _parts(batch: pa.RecordBatch, least_words: int) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """The rows of a batch and the lines of their texts, some texts at a time."""
    cuts = np.flatnonzero(np.diff(np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // BYTES_AT_ONCE)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
        part = batch.slice(start, stop - start)
        yield part, Lines(part.column(1).to_pylist(), least_words)


def _hashed_lines(docs: DataFrame, id_col: str, min_words: int) -> DataFrame:
    """(id, line, whole, halves) of every line that has words; those under ``min_words`` have no halves."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("line", T.IntegerType()),
        T.StructField("whole", T.LongType()),
        T.StructField("halves", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lines in _parts(batch, 1):
                long = lines.lengths >= min_words
                halves = lines.halves()[long].view(np.int64)
                ends = np.cumsum([0, *(4 * long)], dtype=np.int32)
                columns = [
                    part.column(0).take(pa.array(lines.texts)),
                    pa.array(lines.numbers.astype(np.int32)),
                    pa.array(lines.whole().view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(halves.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _sharing_a_half(distinct: DataFrame) -> DataFrame:
    """(id, shared) of documents with lines that have a half in common with a different line.

    ``shared`` has an entry for each such half: the line's number and hash, and whether it is the last half.
    """
    halves = distinct.select("first", "whole", F.posexplode("halves").alias("place", "half"))
    repeated = saved(halves.groupBy("half").count().filter("count > 1").select("half"), "repeated-halves")
    shared = F.struct("first.line", "whole", (F.col("place") % 2).alias("last"))
    return saved(halves.join(repeated.hint("merge"), "half").groupBy("first.id").agg(F.collect_set(shared).alias("shared")), "lines-sharing-a-half")


def _shared_halves(lines: Lines, shared: pa.ListArray) -> np.ndarray:
    """Which of the lines have their first half and their last half in common with another line."""
    number, whole, last = (column.to_numpy() for column in shared.flatten().flatten())
    text = np.repeat(np.arange(len(shared)), pc.list_value_length(shared).to_numpy())
    at = np.searchsorted(lines.texts << 32 | lines.numbers, text << 32 | number)
    # Rows that repeat an id may have other lines under these numbers.
    found = np.append(lines.whole().view(np.int64), 0)[at] == whole
    known = np.zeros((len(lines.lengths) + 1, 2), bool)
    known[at[found], last[found]] = True
    return known[:-1]


def _variants(docs: DataFrame, min_words: int) -> DataFrame:
    """(id, line, whole, variant, place) of every line that shares a half, without each word that the other line may lack."""
    schema = T.StructType([
        docs.schema["id"],
        T.StructField("line", T.IntegerType()),
        T.StructField("whole", T.LongType()),
        T.StructField("variant", T.LongType()),
        T.StructField("place", T.IntegerType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, lines in _parts(batch, min_words):
                line_of, places, variants = lines.without_each_word(_shared_halves(lines, part.column(2)))
                columns = [
                    part.column(0).take(pa.array(lines.texts[line_of])),
                    pa.array(lines.numbers[line_of].astype(np.int32)),
                    pa.array(lines.whole()[line_of].view(np.int64)),
                    pa.array(variants.view(np.int64)),
                    pa.array(places.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, lines) of every document that has lines like an earlier one, ``lines`` being their numbers from 0.

    Earlier means a smaller id, or the same document and a smaller number.  A
    line goes if any earlier line is like it, even one that goes itself.  Lines
    of fewer than ``min_words`` words, 2 at least, are alike only if they are equal.
    """
    texts = docs.filter(F.col(id_col).isNotNull()).select(id_col, utf8(text_col).alias("text"))
    at = F.struct("id", "line")
    lines = saved(_hashed_lines(texts, id_col, min_words), "lines")
    distinct = saved(
        lines.groupBy("whole").agg(F.min(at).alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves")), "distinct-lines"
    )
    suspects = texts.withColumnRenamed(id_col, "id").join(_sharing_a_half(distinct).hint("merge"), "id")
    variants = saved(_variants(suspects, min_words).select("variant", "place", "whole", at.alias("first")), "line-variants")
    changed = (
        variants.groupBy("variant", "place").agg(F.min("first").alias("earliest"), F.count("*").alias("lines")).filter("lines > 1")
        .join(variants, ["variant", "place"])
        .filter("first > earliest")
        .select("whole")
    )
    shorter = distinct.filter(F.size("halves") > 0).select(F.col("whole").alias("variant"), F.col("first").alias("shorter_first"))
    longer_or_shorter = variants.join(shorter, "variant").select(
        F.when(F.col("first") > F.col("shorter_first"), F.col("whole")).otherwise(F.col("variant")).alias("whole")
    )
    alike = changed.union(longer_or_shorter).distinct().withColumn("alike", F.lit(True))
    repeated = distinct.drop("halves").join(alike, "whole", "left").filter("copies > 1 or alike").select("whole", "first", "alike")
    return (
        lines.select("id", "line", "whole")
        .join(repeated, "whole")
        .filter(F.col("alike").isNotNull() | (at != F.col("first")))
        .groupBy(F.col("id").alias(id_col))
        .agg(F.collect_set("line").alias("lines"))
    )


def _without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers."""
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    joined = lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n")
    return F.transform(F.array(F.split(text, "\n", -1)), joined)[0]  # so the text is split once, not for each line


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents, all columns as they were, without lines that are like an earlier one.

    A document that loses all its words goes as a whole; one that had none
    stays.  Documents without an id stay as they are, and rows that repeat an id
    are treated alike.
    """
    gone = repeated_lines(docs, id_col, text_col, min_words).select(F.col(id_col).alias("_gone_id"), F.col("lines").alias("_gone_lines"))
    left = F.when(F.col("_gone_lines").isNull(), F.col(text_col)).otherwise(_without_lines(F.col(text_col), F.col("_gone_lines")))
    kept = [left.alias(name) if name == text_col else F.col(f"`{name}`") for name in docs.columns]
    return (
        docs.join(gone, F.col(id_col) == F.col("_gone_id"), "left")
        .select(*kept, "_gone_lines")
        .filter(F.col("_gone_lines").isNull() | F.col(text_col).rlike("[^ \t\n\r\x0b\f]"))
        .drop("_gone_lines")
    )
