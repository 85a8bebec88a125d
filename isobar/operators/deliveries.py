"""Files delivered more than once.

A file that is delivered again has its earlier name with ``.resent`` at the
end, once more for each further time.  All of them are versions of one file,
and the one with the most endings is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESENT = ".resent"


def current_versions(lines: DataFrame) -> DataFrame:
    """The rows of each file's current version, repeated rows included."""
    file = F.regexp_replace("source_file", r"(\.resent)+\z", "")
    versioned = lines.withColumns({"_file": file, "_version": F.length("source_file") - F.length(file)})
    current = versioned.groupBy("_file").agg(F.max("_version").alias("_version"))
    return versioned.join(current, ["_file", "_version"], "left_semi").select(*lines.columns)


def current_lines(lines: DataFrame) -> DataFrame:
    """The lines of each file's current version; identical rows count once."""
    return current_versions(lines).distinct()


def differences(lines: DataFrame) -> DataFrame:
    """Per delivery and line text, how much more or less often it occurs than in the file that was replaced.

    Lines are compared as whole text, wherever they stand.  Only files that
    were delivered again, or replaced, are shuffled.
    """
    is_delivery = F.col("source_file").endswith(RESENT)
    deliveries = lines.where(is_delivery).select("source_file").distinct()
    replaced = lines.withColumn("delivery", F.concat("source_file", F.lit(RESENT))).join(
        deliveries.withColumnRenamed("source_file", "delivery"), "delivery", "left_semi"
    )
    signed = lines.where(is_delivery).withColumn("delivery", F.col("source_file")).withColumn("sign", F.lit(1)).unionByName(
        replaced.withColumn("sign", F.lit(-1))
    )
    counted = signed.select("delivery", "sign", "line_offset", "value").distinct().groupBy("delivery", "value").agg(F.sum("sign").alias("more"))
    return counted.where("more <> 0").select(
        F.col("delivery").alias("source_file"),
        F.expr(f"left(delivery, length(delivery) - {len(RESENT)})").alias("replaced_file"),
        "value",
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
        F.abs("more").alias("line_count"),
    )
