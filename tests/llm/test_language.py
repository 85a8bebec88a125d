import numpy as np
import pytest
from corpus import ODD_TEXTS, documents
from pyspark.sql import functions as F

from isobar.llm import language
from isobar.llm.samples import remainder


@pytest.mark.parametrize("languages", [2, 4, 9, 40])
def test_codewords_differ_in_many_bits(languages):
    codes = language.codewords(languages)
    apart = [(codes[i] != codes[j]).sum() for i in range(languages) for j in range(i)]
    assert min(apart) >= min(2 ** (languages - 2), 4)
    assert all(len(set(bits)) == 2 for bits in codes.T)


def test_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit(docs.filter(remainder("doc_id", 5) != 0))
    found = language.identify(docs, model).join(docs.filter(remainder("doc_id", 5) == 0).select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 150 and right >= 0.98 * total


def test_a_wrong_bit_is_outvoted():
    codes = language.codewords(4)
    log_odds = np.zeros((language.BUCKETS, codes.shape[1]))
    log_odds[:] = codes[2]
    log_odds[:, 0] *= -1
    model = language.LanguageModel(list("abcd"), codes, log_odds, np.ones(codes.shape[1]))
    assert model.predict("some words")[0] == "c"
    undecided = language.LanguageModel(list("abcd"), codes, np.zeros_like(log_odds), np.ones(codes.shape[1]))
    assert undecided.predict("some words")[2]


def test_odd_texts_have_a_language_only_if_they_have_letters(spark):
    docs = documents(spark, ODD_TEXTS, lang=[None, "en"] * 4 + ["en"], language=ODD_TEXTS, lang_pred=ODD_TEXTS)
    model = language.fit(docs)
    found = {row.doc_id: row for row in language.identify(docs, model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (found[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found[i].score <= 1
    kept = language.in_known_language(docs, model)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, row in found.items() if row.lang_pred != "und" and not row.ambiguous}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None], lang=[None, None])
    assert {row.lang_pred for row in language.identify(docs, language.fit(docs)).collect()} == {"und"}
    empty = documents(spark, [], lang=[])
    assert language.identify(empty, language.fit(empty)).count() == 0
