"""Runs that continue from saved tables give what one uninterrupted run gives."""

import datetime as dt
import os

import pytest

from basketminer.operators.mining import mine_levels
from basketminer.plans import basket_files, incremental
from basketminer.sources import attempts, sinks
from basketminer.sources.text import read_itemset_levels, read_unprintable
from basketminer.streaming.sinks import changelog_writer, count_merger, read_changelog
from tests.helpers import assert_matches_sql


def test_resumed_mining_keeps_unprintable_itemsets(spark, scratch):
    # Invented lines with a bracketed item, which level text cannot carry.
    rows = [("a.txt", k, "[promo],milk,rye,tea") for k in range(5)]
    spark.createDataFrame(rows, "source_file string, line_no long, line string").write.parquet(
        os.path.join(scratch, "basket_lines.parquet"))
    full = basket_files.mine_basket_files(spark, scratch, out_dir=scratch + "/out")
    resumed = basket_files.resume_mining(spark, scratch, scratch + "/out/level", scratch + "/out/resumed")
    rows = lambda df: sorted((r.k, r.itemset, r.support_count) for r in df.collect())
    assert len(rows(full)) == 15 and rows(resumed) == rows(full)
    assert spark.read.parquet(scratch + "/out/resumed_unprintable").count() == 4


def test_merge_inserts_receipts_that_the_table_lacks(spark):
    receipts = spark.createDataFrame([(1,), (2,), (3,)], "receipt_id long")
    day = dt.datetime(2026, 1, 1)
    lines = lambda *rows: spark.createDataFrame(list(rows), "receipt_id long, item string, loaded_at timestamp_ntz").selectExpr(
        "receipt_id", "item", "loaded_at")
    table = incremental.initial_basket_table(receipts.where("receipt_id = 1"), lines((1, "rye", day)))
    merged = incremental.merge_basket_batch(table, lines((1, "tea", day), (2, "tea", day), (9, "tea", day)), receipts)
    found = {r.receipt_id: (r["items"], r.source) for r in merged.collect()}
    assert found == {1: (["rye", "tea"], "merged"), 2: (["tea"], "new"), 3: ([], "empty")}


def test_mining_leaves_cached_baskets_cached(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b"],)], "items array<string>").persist()
    mine_levels(baskets, 1)
    assert baskets.storageLevel.useMemory
    baskets.unpersist()


def test_item_counts_can_be_started_again_after_a_failed_write(spark, sf0001, scratch, monkeypatch):
    write, through = incremental.write_table, dt.date(2030, 1, 1)

    def fail(df, path, **options):
        write(df.limit(1), path, **options)
        raise OSError("stopped while writing")

    monkeypatch.setattr(incremental, "write_table", fail)
    with pytest.raises(OSError):
        incremental.run_item_counts(spark, sf0001, scratch, through)
    monkeypatch.setattr(incremental, "write_table", write)
    found = incremental.run_item_counts(spark, sf0001, scratch, through)
    assert_matches_sql(found, sf0001, incremental.INCREMENTAL_ITEM_COUNTS_SQL, "item counts")


# Invented itemsets; the bracketed one can't be printed.
LEVELS = [(["milk"], 1, 5), (["[promo]"], 1, 4), (["milk", "rye"], 2, 3)]


def test_levels_can_be_written_again_after_a_failed_write(spark, scratch, monkeypatch):
    itemsets = spark.createDataFrame(LEVELS, "itemset array<string>, k int, support_count long")
    prefix, finish = f"{scratch}/level", sinks.commit

    def fail(*args):
        raise OSError("stopped while writing")

    monkeypatch.setattr(sinks, "commit", fail)
    with pytest.raises(OSError):
        sinks.write_itemset_levels(itemsets, prefix, 2)
    with pytest.raises(FileNotFoundError):
        read_itemset_levels(spark, prefix, (1, 2))
    monkeypatch.setattr(sinks, "commit", finish)
    sinks.write_itemset_levels(itemsets, prefix, 2)
    found = read_itemset_levels(spark, prefix, (1, 2)).unionByName(read_unprintable(spark, prefix))
    assert sorted(map(tuple, found.select("itemset", "k", "support_count").collect())) == sorted(LEVELS)
    with pytest.raises(FileExistsError):
        sinks.write_itemset_levels(itemsets, prefix, 2)


def test_readers_take_committed_attempts_only(spark, scratch):
    path, rows = f"{scratch}/counts", spark.range(3)
    rows.write.parquet(f"{path}/batch_id=0/attempt=stopped")
    assert read_changelog(spark, path, "id long").count() == 0
    merge = count_merger(f"{scratch}/merged", ["id"], "n")
    for batch in (0, 1, 1, 2):
        changelog_writer(path)(rows, batch)
        merge(rows.union(rows.limit(1)), batch)
    assert read_changelog(spark, path, "id long").count() == 9
    assert sorted(map(tuple, attempts.read_version(spark, f"{scratch}/merged")[1].collect())) == [(0, 6), (1, 3), (2, 3)]
    with pytest.raises(FileExistsError):
        attempts.write_once(rows, f"{scratch}/merged")


def test_upsert_goes_on_after_a_failed_write(spark, scratch):
    table = lambda *rows: spark.createDataFrame(list(rows), "key long, value string")
    basket_files.upsert_version(table((1, "a"), (2, "b")), scratch, ["key"])
    table((9, "half")).write.parquet(f"{scratch}/version=1/attempt=stopped")
    found = basket_files.upsert_version(table((2, "c"), (3, "d")), scratch, ["key"])
    assert sorted(map(tuple, found.collect())) == [(1, "a"), (2, "c"), (3, "d")]
