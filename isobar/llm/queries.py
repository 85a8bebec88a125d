"""The corpus operators over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import workspace
from isobar.llm import alignment, bpe, language, line_dedup, mixing, quality_model, quality_rules, sharding, simhash, token_files, token_totals
from isobar.llm.samples import remainder
from isobar.llm.tables import saved

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a quarter of the documents is held out from learning."""
    labels = _labels(spark, tables_dir).filter(remainder("doc_id", 4) != 2)
    return quality_model.score_documents(_documents(spark, tables_dir), labels).select(
        "doc_id",
        (remainder("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables_dir)
    model = language.fit(docs.filter(remainder("doc_id", 5) != 0))
    return language.identify(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """A vocabulary file from ``folder``, which the environment variable TOKENIZER_DIR names by default."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens and what they decode to, as a count and digests."""
    return bpe.encode_documents(_documents(spark, tables_dir), vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return quality_rules.judge(_documents(spark, tables_dir), _labels(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return sharding.assign_shards(_documents(spark, tables_dir), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being drawn into a mix of evened-out sources, languages and topics."""
    return mixing.mix(_documents(spark, tables_dir))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that an earlier line differs from by a word at most."""
    return line_dedup.without_repeated_lines(_documents(spark, tables_dir))


def corpus_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals after a load of all documents, a clean-up of their lines and the removal of exact copies.

    The second batch revises the counts of documents that repeat a line of their
    own, which goes.  The third takes back the counts of all documents that share
    a text and puts the earliest one's in again, so ids may be missing or
    repeated.  It is committed twice, as after a failure, and counts once.
    """
    docs = _documents(spark, tables_dir).select(
        "doc_id", "source", F.col("lang").alias("language"), F.lit(VOCABULARY).alias("tokenizer"),
        F.xxhash64("text", F.length("text")).alias("text_key"), "text",
    )
    count = lambda rows, name: saved(bpe.count_tokens(rows, vocabulary(), also=[*token_totals.KEYS, "text_key"]), name)
    loaded = count(docs, "token-counts")
    distinct_lines = F.array_join(F.array_distinct(F.split("text", "\n", -1)), "\n")
    cleaned = count(docs.withColumn("cleaned", distinct_lines).filter("cleaned <> text").withColumn("text", F.col("cleaned")), "revised-counts")
    revised = cleaned.select("text_key").distinct()
    current = loaded.join(revised, "text_key", "left_anti").unionByName(cleaned)
    earliest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *token_totals.KEYS, "tokens")).alias("earliest")
    shared = current.groupBy("text_key").agg(earliest, F.count("*").alias("copies")).filter("copies > 1")
    copies = current.join(shared, "text_key", "left_semi")
    store = workspace.new_output_dir(spark, "token-totals")
    token_totals.commit(spark, store, "load", inserted=loaded)
    token_totals.commit(spark, store, "repeated-lines", revised=(loaded.join(revised, "text_key", "left_semi"), cleaned))
    for _ in range(2):
        token_totals.commit(spark, store, "exact-copies", inserted=shared.select("earliest.*"), deleted=copies)
    return token_totals.totals(spark, store)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in a token dataset written from all of them, with a checksum of its ids."""
    return token_files.token_files(_documents(spark, tables_dir), vocabulary(BYTE_VOCABULARY)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual those links are in all of them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        model = file.read()
    aligned = alignment.align_documents(_documents(spark, tables_dir), vocabulary(BYTE_VOCABULARY), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.scored(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
