"""Sample documents so that sources, languages and topics take their target shares of tokens.

The tokens of every combination of source, language and topic are raked: weights
are scaled to each dimension's targets in turn, again and again, until all hold at
once.  No weight may exceed the tokens that there are, so that the share of a
combination's tokens that its weight makes up is the probability with which each
of its documents is drawn.

Scarce values often have less than their target asks for.  They are then taken
whole, and what is missing goes to the others; ``report`` tells both figures.

Topics are clusters of documents with similar words, learnt from all documents.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.samples import share_of
from isobar.llm.tables import saved

TOPICS = 12
#: One task looks at about as many documents while topics are learnt.
DOCUMENTS_PER_TASK = 5000
#: Words are counted by their hash modulo this.
WORD_HASHES = 1 << 12
#: A dotted capital I, which gets a mark of its own in lower case, and capitals that Java calls letters only in lower case.
CHANGED_BY_LOWER_CASE = "\u0130\ua7cb\ua7dc"
#: Times that all dimensions are scaled between two looks at how far off they are.
SWEEPS = 4
MOST_ROUNDS = 15
TOLERANCE = 1e-3
DIMENSIONS = ["source", "language", "topic"]


def described(docs: DataFrame, text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """(row, order, source, language, counts, tokens) of every document, ``row`` being all its columns.

    A NULL source or language is the value ``unknown``.  ``counts`` holds how often
    each word occurs, and ``order`` is a hash of the row.  Tokens are counted as
    words and single marks, and are one at least, so that empty texts have a share too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("unknown"))
    found = docs.select(
        F.struct("*").alias("row"), known(source_col).alias("source"), known(lang_col).alias("language"),
        text.alias("text"), F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("words"),
    )
    counted = HashingTF(numFeatures=WORD_HASHES, inputCol="words", outputCol="counts").transform(found)
    tokens = F.greatest(_tokens("text", "words"), F.lit(1)).cast("long").alias("tokens")
    return counted.select("row", F.xxhash64("row").alias("order"), "source", "language", "counts", tokens)


def _tokens(text: str, words: str) -> Column:
    """The number of words and single marks in ``text``, whose lower-cased ``words`` are known.

    Marks are the characters that belong neither to words nor to white space, so most texts needn't be searched again.
    """
    dense = reduce(lambda left, space: F.replace(left, F.lit(space)), " \t\n\x0b\f\r", F.col(text))
    marks = F.length(dense) - F.length(F.array_join(words, ""))
    searched = F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))
    changed = reduce(Column.__or__, [F.contains(F.col(text), F.lit(letter)) for letter in CHANGED_BY_LOWER_CASE])
    return F.when(changed, searched).otherwise(F.size(F.array_remove(words, "")) + marks)


def fit_topics(documents: DataFrame, topics: int = TOPICS) -> PipelineModel | None:
    """A model that adds the ``topic`` of described documents, learnt from all of them; None if there are none.

    Documents are dealt out and put in order by their rows alone, so every run starts from the same clusters.
    """
    tasks = math.ceil(documents.count() / DOCUMENTS_PER_TASK)
    if not tasks:
        return None
    weights = Pipeline(stages=[
        IDF(minDocFreq=5, inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]).fit(documents)
    # Counts take less than half the room of weighted features, and what is kept is dealt out only once.
    dealt = documents.select("counts", "order").repartition(tasks, "order").sortWithinPartitions("order").persist(StorageLevel.DISK_ONLY)
    clusters = KMeans(k=topics, seed=1, maxIter=15, solver="row", predictionCol="topic").fit(weights.transform(dealt).select("features"))
    dealt.unpersist()
    return PipelineModel([weights, clusters])


def with_topics(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    found = model.transform(documents) if model else documents.withColumn("topic", F.lit(0))
    return found.select("row", "source", "language", F.col("topic").cast("string").alias("topic"), "tokens")


def _attainable(held: DataFrame, *within: str) -> DataFrame:
    """Adds ``target``: ``wanted``, as far as there is enough, with what scarce values lack spread over the others.

    ``most`` is what there is, and ``total`` what the targets of a group
    ``within`` add up to.  Values are looked at from the scarcest on.  Each that
    has less than its part of what is left is taken whole; the first one that has
    enough sets how much it and the rest get, which is the most that any could set.
    """
    group = Window.partitionBy(F.lit(0), *within)
    scarcest = group.orderBy(F.col("most") / F.col("wanted"), "wanted")
    left = F.col("total") - F.coalesce(F.sum("most").over(scarcest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("wanted").over(scarcest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    enough = F.col("part") * F.col("wanted") <= F.col("most")
    return held.withColumn("part", left / rest).withColumn("level", F.max(F.when(enough, F.col("part"))).over(group)).withColumn(
        "target", F.least("most", F.coalesce(F.col("level") * F.col("wanted"), "most"))
    )


def tempered_targets(cells: DataFrame, share: float = 0.8, power: float = 0.7) -> dict[str, DataFrame]:
    """(value, wanted, target) for each dimension, if ``share`` of all tokens are drawn.

    ``wanted`` lies between the values' own shares (power 1) and equal ones (power 0).  ``target`` is below it where
    the tokens don't suffice, and makes up for that elsewhere.

    Topics often belong to one language.  So theirs are worked out within each language, and those of all languages
    added up: then the targets of topics and languages can't contradict each other.
    """
    everything = Window.partitionBy(F.lit(0))
    most = F.col("tokens") / (share * F.sum("tokens").over(everything))
    raised = F.pow(F.col("tokens").cast("double"), F.lit(power))

    def held(*by: str) -> DataFrame:
        return cells.groupBy(*by).agg(F.sum("tokens").alias("tokens")).withColumn("most", most)

    found = {}
    for name in ("source", "language"):
        wanted = held(name).withColumn("wanted", raised / F.sum(raised).over(everything)).withColumn("total", F.lit(1.0))
        found[name] = _attainable(wanted).select(name, "wanted", "target")
    languages = found["language"].select("language", F.col("wanted").alias("language_wanted"), F.col("target").alias("total"))
    topics = held("language", "topic").withColumn("wanted", raised / F.sum(raised).over(Window.partitionBy("language"))).join(languages, "language")
    wanted = F.sum(F.col("wanted") * F.col("language_wanted")).alias("wanted")
    found["topic"] = _attainable(topics, "language").groupBy("topic").agg(wanted, F.sum("target").alias("target"))
    return found


def rake(cells: DataFrame, targets: dict[str, DataFrame], share: float) -> DataFrame:
    """``cells`` with a ``weight``, in tokens, whose sums over every dimension are its targets' shares of the whole draw.

    ``cells`` has ``tokens`` for each combination of the dimensions, which no
    weight exceeds.  Values without a target get weight 0.  Where targets
    contradict each other, raking ends once it brings them no nearer; ``report``
    shows how near they are.
    """
    drawn = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for name, wanted in targets.items():
        cells = cells.join(wanted.select(name, (F.col("target") * drawn).alias(f"{name}_target")), name, "left")
    cells = saved(cells.fillna(0.0, [f"{name}_target" for name in targets]).withColumn("weight", F.col("tokens").cast("double")), "mix-cells")
    off = drawn
    for _ in range(MOST_ROUNDS):
        for name in [*targets] * SWEEPS:
            held = F.sum("weight").over(Window.partitionBy(name))
            scaled = F.when(held > 0, F.col("weight") * F.col(f"{name}_target") / held).otherwise(0.0)
            cells = cells.withColumn("weight", F.least(scaled, F.col("tokens").cast("double")))
        cells = saved(cells, "mix-weights")
        before, off = off, max(_off(cells, name) for name in targets)
        if off <= TOLERANCE * drawn or off > 0.95 * before:
            break
    return cells


def _off(cells: DataFrame, name: str) -> float:
    sums = cells.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"{name}_target")).alias("off"))
    return sums.agg(F.max("off")).first()[0] or 0.0


def chances(documents: DataFrame, share: float = 0.8, power: float = 0.7) -> DataFrame:
    """(dimensions, tokens, weight, probability) of each combination, its documents being drawn with ``probability``."""
    cells = saved(documents.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-tokens")
    raked = rake(cells, tempered_targets(cells, share, power), share)
    return saved(raked.select(*DIMENSIONS, "tokens", "weight", (F.col("weight") / F.col("tokens")).alias("probability")), "mix-probabilities")


def report(cells: DataFrame, share: float = 0.8, power: float = 0.7) -> DataFrame:
    """(dimension, value, wanted, target, expected): shares of the draw, for what ``chances`` gave.

    ``wanted`` and ``target`` are those of ``tempered_targets``, and ``expected`` is what the probabilities give.
    """
    found = []
    for name, targets in tempered_targets(cells, share, power).items():
        sums = cells.groupBy(name).agg(F.sum("weight").alias("weight"))
        expected = F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(0)))
        found.append(targets.join(sums, name).select(
            F.lit(name).alias("dimension"), F.col(name).alias("value"), "wanted", "target", expected.alias("expected")
        ))
    return reduce(DataFrame.unionByName, found)


def _drawing(documents: DataFrame, id_column: str, share: float, power: float, seed: int) -> DataFrame:
    found = chances(documents, share, power).select(*DIMENSIONS, "probability")
    return documents.join(found, DIMENSIONS).withColumn("selected", share_of(id_column, seed=seed) < F.col("probability"))


def mix(docs: DataFrame, share: float = 0.8, power: float = 0.7, seed: int = 17, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The id, dimensions, ``tokens``, ``probability`` and ``selected`` of every document.

    About ``share`` of all tokens is drawn.  Whether a document is drawn depends
    on its id and the seed alone, so a repeated row is drawn with its first and a
    rerun draws the same.  ``columns`` names the text, source and language
    columns, as for ``described``.
    """
    documents = saved(described(docs, **columns).withColumn("row", F.struct(f"row.{id_col}")), "mix-counts")
    documents = saved(with_topics(documents, fit_topics(documents)).select(F.col(f"row.{id_col}").alias("id"), *DIMENSIONS, "tokens"), "mix-documents")
    return _drawing(documents, "id", share, power, seed).select(F.col("id").alias(id_col), *DIMENSIONS, "tokens", "probability", "selected")


def drawn(docs: DataFrame, share: float = 0.8, power: float = 0.7, seed: int = 17, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The documents that ``mix`` selects, all columns as they were."""
    documents = saved(described(docs, **columns), "mix-counts")
    return _drawing(with_topics(documents, fit_topics(documents)), f"row.{id_col}", share, power, seed).filter("selected").select("row.*")
