"""Plan shape: the physical plans keep the properties the jobs rely on at scale."""

import os

from pyspark.sql import functions as F

from isobar.operators import metrics, ordering, records
from isobar.plans import temperature_index
from isobar.sources import tables


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_counter_summary_reads_the_lines_once(spark, data_dir):
    lines = tables.observation_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = executed(metrics.yearly_quality_summary(records.parse_observations(lines)))
    assert plan.count("FileScan parquet") == 1
    assert "partial_count" in plan and "partial_max" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_total_sort_range_key_has_a_tie_breaker(spark):
    df = spark.createDataFrame([(t % 7, f"line-{t}") for t in range(200)], "temperature int, value string")
    plan = ordering.sort_total_order(df, 4)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and "xxhash64" in plan


def test_probe_batch_prunes_index_buckets(spark, data_dir, out_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    valid = temperature_index.valid_lines(spark, tables_dir).select("temperature", "value")
    temperature_index.write_index(valid, out_dir, 8)
    probes = tables.temperature_probes(spark, tables_dir).where(F.col("probe_id") % 5 == 0)
    plan = executed(temperature_index.count_matches(spark, out_dir, probes))
    assert "dynamicpruningexpression(bucket" in plan
