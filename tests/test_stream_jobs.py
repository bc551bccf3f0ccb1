"""Streaming jobs on small invented landing files."""

import datetime as dt

from pyspark.sql import functions as F

from basketminer.sources.attempts import committed
from basketminer.streaming import basket_files
from basketminer.streaming.sinks import changelog_writer

# Invented events as (event, session, product, action, arrival minute), one list per landing file.
LANDED = [[(1, 7, 10, "add", 1), (1, 7, 10, "add", 0), (2, 7, 30, "Add ", 2), (3, 8, None, "add", 3)],
          [(1, 7, 10, "add", 9), (4, 7, 20, "add", 8), (5, 7, 10, "add", 8), (6, 9, 20, "view", 8)]]


def planned(df):
    return df._jdf.queryExecution().logical().toString()


def test_small_basket_files_share_a_micro_batch(spark, scratch):
    for k in range(4):
        spark.createDataFrame([("rye,tea,rye",), ("",)], "value string").coalesce(1).write.text(f"{scratch}/in/{k}")
    found = basket_files.stream_basket_file_itemsets(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert sorted((r.itemset, r.support_count) for r in found.collect()) == [(["rye"], 4), (["rye", "tea"], 4), (["tea"], 4)]
    assert len(committed(spark, f"{scratch}/out/file_itemset_counts/_commits")) == 1


def test_partitioned_log_has_one_file_per_value(spark, scratch):
    rows = spark.range(400, numPartitions=8).select((F.col("id") % 5).alias("day"), "id")
    changelog_writer(f"{scratch}/log", ["day"])(rows, 0)
    assert len(spark.read.parquet(f"{scratch}/log/batch_id=0").inputFiles()) == 5
