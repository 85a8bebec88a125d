"""Token totals by source, language and tokenizer version, kept up by signed changes.

A store holds one folder for each committed batch: the batch's changes, already
summed by source, language and version.  Inserted documents count plus, deleted
ones minus, and a revised count is the old one minus and the new one plus.  The
totals are the sum over all batches, so no batch ever rewrites another.

A batch is written aside and renamed into place under its own name.  Committing
the same batch again changes nothing, whether the first attempt ended well or
was cut off.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import workspace

KEYS = ["source", "language", "tokenizer"]
_SCHEMA = "source string, language string, tokenizer string, documents long, tokens long"


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """One row for each document of ``counts``: its keys, and ``sign`` times its count; NULL tokens count as none."""
    tokens = F.coalesce(F.col("tokens").cast("long"), F.lit(0))
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * tokens).alias("tokens"))


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(
    spark: SparkSession, store: str, batch: str, inserted: DataFrame | None = None,
    deleted: DataFrame | None = None, revised: tuple[DataFrame, DataFrame] | None = None,
) -> bool:
    """Apply one batch of per-document counts; False if it had been committed before.

    Every table has ``KEYS`` and ``tokens``.  ``revised`` is the documents'
    former counts and their new ones.  NULL keys are a value of their own.
    """
    target = f"{store}/batch={batch}"
    if workspace.exists(spark, target):
        return False
    parts = [(inserted, 1), (deleted, -1), *zip(revised or (), (-1, 1))]
    changes = reduce(DataFrame.unionByName, (signed(counts, sign) for counts, sign in parts if counts is not None))
    staged = workspace.new_output_dir(spark, "token-batch")
    summed(changes).filter("documents <> 0 or tokens <> 0").write.parquet(staged)
    workspace.make_folder(spark, store)
    workspace.rename(spark, staged, target)
    inside = f"{target}/{staged.rsplit('/', 1)[-1]}"
    if workspace.exists(spark, inside):  # another attempt was faster: a folder renamed to an existing one lands in it
        workspace.delete_tree(spark, inside)
        return False
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, language, tokenizer, documents, tokens) over all committed batches; combinations without any are left out."""
    if not workspace.exists(spark, store):
        return spark.createDataFrame([], _SCHEMA)
    changes = spark.read.schema(_SCHEMA).parquet(f"{store}/batch=*")
    return summed(changes).filter("documents <> 0 or tokens <> 0")
