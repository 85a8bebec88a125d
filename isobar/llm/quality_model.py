"""A quality classifier made of rules that Spark evaluates as plain columns.

Shallow trees are grown over statistics of labelled texts, and every path in
them becomes a rule: a conjunction of limits on statistics.  A logistic model
with an L1 penalty weighs the rules and drops most of them; what is left is one
column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.tables import saved

STATISTICS = ["words", "chars_per_word", "symbols_per_word", "capitals_per_word", "marks_per_word", "distinct_share"]


@dataclass(frozen=True)
class Limit:
    statistic: str
    at_most: bool
    value: float

    def holds(self) -> Column:
        return F.col(self.statistic) <= self.value if self.at_most else F.col(self.statistic) > self.value


Rule = frozenset[Limit]


@dataclass
class RuleModel:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability, from 0 to 1, that a row of statistics is of good quality."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    return reduce(and_, (limit.holds() for limit in sorted(rule, key=str)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``STATISTICS`` of every document's whole text; all are 0 for NULL and texts without a word."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, "[ \t\n\r]+"), lambda word: word != "")
    counted = docs.select(
        F.col(id_col),
        F.length(text).alias("chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>@^~=+{}\[\]\\_]")).alias("symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(text, F.lit("[!?]")).alias("marks"),
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"),
    )
    per_word = lambda name: F.col(name) / F.greatest(F.col("words.all"), F.lit(1))
    return counted.select(
        F.col(id_col),
        F.col("words.all").cast("double").alias("words"),
        per_word("chars").alias("chars_per_word"),
        per_word("symbols").alias("symbols_per_word"),
        per_word("capitals").alias("capitals_per_word"),
        per_word("marks").alias("marks_per_word"),
        per_word("words.distinct").alias("distinct_share"),
    )


def tree_rules(description: str) -> set[Rule]:
    """The conjunction of conditions on the way to every node, from a tree model's own description."""
    rules, path = set(), []
    for indent, feature, sign, value in re.findall(r"(?m)^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description):
        if not path:
            outermost = len(indent)
        del path[len(indent) - outermost :]
        path.append(Limit(STATISTICS[int(feature)], sign == "<=", float(value)))
        rules.add(frozenset(path))
    return rules


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from rows of ``STATISTICS`` with a ``label`` of 0 or 1; all rows are used.

    With one label only, or none, the score is the same for every document.
    """
    counts = {row[0]: row[1] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({0: -3.0, 1: 3.0}.get(next(iter(counts), None), 0.0), {})
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled.withColumn("label", F.col("label").cast("double")))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="3").fit(rows)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=lambda rule: sorted(map(str, rule)))
    if not rules:
        share = counts.get(1, 0) / sum(counts.values())
        return RuleModel(6 * share - 3, {})
    marks = labelled.select(F.col("label").cast("double").alias("label"), F.array(*(holds(rule).cast("double") for rule in rules)).alias("marks"))
    marked = saved(marks, "rule-marks").select("label", array_to_vector("marks").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(marked)
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients) if abs(weight) > 1e-6}
    return RuleModel(float(lasso.intercept), weights)


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(id, score) of every document, learnt from the rows of ``labels``; a text's statistics are all that counts."""
    statistics = saved(text_statistics(docs, id_col, text_col), "text-statistics")
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("label"))
    model = fit(saved(statistics.join(known, id_col).select("label", *STATISTICS), "labelled-statistics"))
    return statistics.select(F.col(id_col), model.score().alias("score"))
