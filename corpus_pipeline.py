"""From raw documents to token ids: five stages, each written before the next one reads it.

1. Documents without a clear language go.
2. Lines go that an earlier line of the corpus differs from by a word at most.
3. Of near-duplicate documents one stays.
4. Documents are drawn so that sources, languages and topics are evened out.
5. What is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import bpe, language, line_dedup, mixing, simhash
from isobar.llm.queries import vocabulary
from isobar.llm.tables import saved


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.in_known_language(docs, language.fit(docs))


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.drawn(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("language", known_languages),
    ("lines", new_lines),
    ("near-duplicates", distinct_documents),
    ("mix", target_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
