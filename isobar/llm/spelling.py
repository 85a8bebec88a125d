"""Group words with their rare misspellings.

Two words are near if one becomes the other by adding, dropping or changing one
character.  A word's form is the most frequent word near it, if that is much more
frequent; following forms to the last gives the root that a group shares.

One edit leaves three quarters of a word as they were.  So words are put into
blocks by their length and each choice of three quarters, and only words of one
block are compared.  A block's words are matrices of code points, one row a word,
padded at the end.  Comparing every row with every other gives the lengths of
their common beginnings and, reversed, endings; the words are near if both
together reach the longer one's length less one.

A block of more than ``TILE`` words is dealt into tiles, with one task for each
pair of tiles, so that no task holds an unbounded block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.tables import saved

#: Maximal runs of Latin letters; the accented ones include the signs for times and divided by.
WORD = r"[A-Za-zÀ-ÿ]+"
PARTS = 4
TILE = 256
#: Characters that one comparison of matrices covers.
CELLS_AT_ONCE = 1 << 23


def lower_ascii(text: str | Column) -> Column:
    """The text with A to Z, and no other letter, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of all words of the texts that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("run"))
    counted = runs.filter(F.length("run") >= least_length).groupBy("run").count()
    return counted.groupBy(lower_ascii("run").alias("word")).agg(F.sum("count").alias("n")).filter(F.col("n") >= least_count)


def _blocks(words: DataFrame) -> DataFrame:
    """(block, length, part, longer, word, n): every word in the blocks that hold all words near it.

    ``length`` is that of the shorter of two words compared, ``longer`` says
    whether this word has one character more, and ``part`` is where they differ.
    """
    places = []
    for longer in (0, 1):
        length = F.length("word") - longer
        for part in range(PARTS):
            start, stop = F.floor(length * part / PARTS).cast("int"), F.floor(length * (part + 1) / PARTS).cast("int")
            beginning, ending = F.substring("word", F.lit(1), start), F.substring("word", stop + longer + 1, F.length("word"))
            places.append(F.struct(
                F.xxhash64(length, F.lit(part), beginning, ending).alias("block"), length.alias("length"),
                F.lit(part).alias("part"), F.lit(bool(longer)).alias("longer"),
            ))
    return words.select(F.explode(F.array(*places)).alias("at"), "word", "n").select("at.*", "word", "n")


def _tasks(blocks: DataFrame) -> DataFrame:
    """(length, part, split, longer, tile, word, n): lists of words to compare; if ``split``, only with those of the other tile."""
    tiles = blocks.groupBy("block").count().filter("count > 1").select("block", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (
        blocks.join(tiles, "block")
        .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(others))
        .groupBy("block", "length", "part", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
        .agg(F.collect_list(F.struct("longer", "tile", "word", "n")).alias("words"))
        .filter(F.size("words") > 1)
        .select("length", "part", (F.col("first") != F.col("second")).alias("split"), *(f"words.{name}" for name in ("longer", "tile", "word", "n")))
    )


def _code_points(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _common(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many characters each row has in common with each other row, from the start on."""
    return np.argmax(rows[:, :, None] != others[:, None], axis=3)


def near_within(length: int, parts: np.ndarray, split: np.ndarray, longer: np.ndarray, tiles: np.ndarray, words: list[str]) -> Iterator[np.ndarray]:
    """Places (i, j) in ``words`` of near words, for blocks of equal size.

    ``longer`` and ``tiles`` have a row for each block, and ``words`` lists all
    blocks' words in turn.  Words near each other share several blocks; only the
    one whose part holds the last place where they can differ gives the pair.
    """
    blocks, size = longer.shape
    forward, backward = (_code_points(side, length + 1).reshape(blocks, size, -1) for side in (words, [word[::-1] for word in words]))
    rows_at_once = max(1, CELLS_AT_ONCE // (size * (length + 1)))
    blocks_at_once = max(1, rows_at_once // size)
    for block in range(0, blocks, blocks_at_once):
        some = slice(block, block + blocks_at_once)
        for row in range(0, size, rows_at_once):
            rows = slice(row, row + rows_at_once)
            starts, endings = (_common(side[some, rows], side[some]) for side in (forward, backward))
            one, other = longer[some, rows, None], longer[some, None]
            near = (starts + endings >= length - 1 + (one | other)) & ~(one & other)
            near &= np.arange(size)[None, rows, None] < np.arange(size)
            near &= ~split[some, None, None] | (tiles[some, rows, None] != tiles[some, None])
            part, differs = parts[some, None, None], length - endings
            near &= (differs <= length * (part + 1) // PARTS) & ((part == 0) | (differs > length * part // PARTS))
            at, i, j = np.nonzero(near)
            yield (block + at)[:, None] * size + np.stack([row + i, j], axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two near words, both ways round; ``words`` has each word once, with its ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, parts, split = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            sizes = batch.column(5).value_lengths().to_numpy()
            for length, size in np.unique(np.stack([lengths, sizes], axis=1), axis=0).tolist():
                alike = np.flatnonzero((lengths == length) & (sizes == size))
                longer, tiles, texts, counts = (column.take(pa.array(alike)).flatten() for column in batch.columns[3:])
                shape = lambda values: values.to_numpy(zero_copy_only=False).reshape(-1, size)
                for pairs in near_within(length, parts[alike], split[alike], shape(longer), shape(tiles), texts.to_pylist()):
                    word, near = pa.array(np.append(pairs[:, 0], pairs[:, 1])), pa.array(np.append(pairs[:, 1], pairs[:, 0]))
                    yield pa.RecordBatch.from_arrays([texts.take(word), texts.take(near), counts.take(near)], names=["word", "near", "near_n"])

    return _tasks(_blocks(words)).mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form.  Counts grow from form to form, so there are few steps and no circles."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_groups(
    docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts that is long and frequent enough.

    ``n`` counts the word in all texts and ``n_near`` the words near it.  ``form``
    is the most frequent of these, the first in code-point order if several are,
    and NULL if it isn't ``times`` as frequent as the word.  ``root`` is the last
    form that forms lead to, or the word itself.  Texts that are NULL have no
    words, and other columns are not looked at.
    """
    words = saved(word_counts(docs, text_col, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= times * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
    ), "spelling-forms")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
