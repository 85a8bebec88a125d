import re
from collections import Counter

import numpy as np
from corpus import ODD_TEXTS, documents, sentences
from pyspark.sql import functions as F

from isobar.llm import boosting, quality_model, quality_rules
from isobar.llm.samples import remainder


def counted(text: str) -> tuple[int, ...]:
    """The first five statistics, counted plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_document_statistics(spark):
    texts = ODD_TEXTS + ["a b c d e a b c d e f", "x x x x x x", "one\none\n\n\ntwo # $\none", "ä ö | ü\r\n", *sentences(1, 5)]
    found = quality_rules.document_statistics(documents(spark, texts, n_words=texts)).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in found} == {i: counted(text or "") for i, text in enumerate(texts)}


def test_rules_on_odd_documents(spark):
    docs = documents(spark, ODD_TEXTS, score=ODD_TEXTS, kept=ODD_TEXTS)
    labels = spark.createDataFrame([(0, 1), (5, 0), (5, None), (99, 1)], "doc_id long, quality int")
    found = {row.doc_id: row for row in quality_rules.judge(docs, labels).collect()}
    assert {i for i, row in found.items() if not row.base_failed} == set()
    assert not any(row.kept for row in found.values()) and all(0 <= row.score <= 1 for row in found.values())
    assert quality_rules.judge(documents(spark, []), labels.limit(0)).count() == 0


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").filter("quality in (0, 1)")
    train, test = labels.filter(remainder("doc_id", 4) != 2), labels.filter(remainder("doc_id", 4) == 2).select("doc_id", "quality")
    scored = quality_model.score_documents(docs, train).join(test, "doc_id")
    right, total = scored.agg(F.count_if((F.col("score") >= 0.7) == (F.col("quality") == 1)), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total
    judged = quality_rules.judge(docs, train).filter("not base_failed").join(test, "doc_id")
    right, total = judged.agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_boosted_trees_are_monotonic_and_learn():
    draw = np.random.default_rng(1)
    rows = draw.random((2000, 3))
    labels = ((rows[:, 0] > rows[:, 1]) ^ (draw.random(2000) < 0.05)).astype(int)
    model = boosting.fit(rows, labels, [1, -1, 0])
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.9
    steps = np.linspace(-1, 2, 50)
    for at in draw.random((40, 3)):
        for feature, sign in ((0, 1), (1, -1)):
            line = np.repeat(at[None], len(steps), axis=0)
            line[:, feature] = steps
            assert (sign * np.diff(model.score(line)) >= -1e-12).all()


def test_rule_scores_of_odd_documents(spark):
    docs = documents(spark, ODD_TEXTS, words=ODD_TEXTS, label=ODD_TEXTS)
    for labels in ([], [(3, 1)], [(3, 1), (4, 0), (0, None), (5, 7)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        found = quality_model.score_documents(docs, known).collect()
        assert len(found) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in found)
    assert quality_model.score_documents(documents(spark, []), known).count() == 0


def test_rules_are_the_paths_of_a_tree():
    description = """  If (feature 0 <= 10.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 10.5)
   Predict: 1.0
"""
    limit, words, chars = quality_model.Limit, *quality_model.STATISTICS[:2]
    low = limit(words, True, 10.5)
    expected = [{low}, {low, limit(chars, True, 2.0)}, {low, limit(chars, False, 2.0)}, {limit(words, False, 10.5)}]
    assert quality_model.tree_rules(description) == set(map(frozenset, expected))
