"""Exactly-once tables from streaming queries.

A streaming aggregate in update mode emits, per micro-batch, the rows whose
value changed. ``changelog_writer`` writes each micro-batch as a version of its own
that readers see once it is committed. A batch retried after a failure is written
again, unless it was committed before, so a restart neither loses nor doubles a batch
and nothing written earlier is ever deleted. ``latest_rows`` reads the table back as
the last emitted row of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketminer.sources.attempts import read_version, read_versions, write_version

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def changelog_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """Writes micro-batches as versions, each with one file for every value of ``partition_by``.

    Without bringing a value's rows together first, every task would write a file for each value it meets.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.repartition(*partition_by) if partition_by else batch
        write_version(rows, path, batch_id, partition_by, column="batch_id")
    return write


def read_changelog(spark: SparkSession, path: str, schema: str, where: Column | None = None) -> DataFrame:
    """The emitted rows with their ``batch_id``; empty when nothing was emitted.

    ``where`` on the columns that the log is partitioned by reads only those partitions.
    """
    return read_versions(spark, path, schema, where, column="batch_id")


def count_merger(path: str, key_cols: Sequence[str], count_col: str) -> Callable[[DataFrame, int], None]:
    """Adds each micro-batch's rows, one per occurrence of a key, to a table of counts.

    A version of the table holds all counts up to its micro-batch. A retried batch
    starts from the version before it, so it is never counted twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_col))
        before = read_version(batch.sparkSession, path, before=batch_id)
        if before is not None:
            counts = counts.unionByName(before[1]).groupBy(*key_cols).agg(F.sum(count_col).alias(count_col))
        write_version(counts, path, batch_id)
    return merge


def itemset_increments(baskets: DataFrame) -> DataFrame:
    """(itemset, k): the itemsets of up to two items by which baskets have grown.

    ``baskets`` has ``first`` (the basket is new, which gives an empty itemset), ``old`` and ``new``,
    the distinct items that it had before and those added. Pairs are generated row by
    row, so a wide basket's pairs are never held together.
    """
    none = F.slice("new", 1, 0)
    heads = baskets.select("old", F.concat(F.when(F.col("first"), F.array(F.lit(None))).otherwise(none), "new").alias("heads"))
    rest = F.slice("heads", F.col("pos") + 2, F.size("heads"))
    rows = heads.select("old", "heads", F.posexplode("heads").alias("pos", "a")).select("a", F.explode(
        F.when(F.col("a").isNull(), F.array(F.lit(None))).otherwise(F.concat(F.array(F.lit(None)), "old", rest))).alias("b"))
    itemset = (F.when(F.col("a").isNull(), F.array_compact(F.array("a"))).when(F.col("b").isNull(), F.array("a"))
               .otherwise(F.array(F.least("a", "b"), F.greatest("a", "b"))))
    return rows.select(itemset.alias("itemset")).select("itemset", F.size("itemset").alias("k"))


def latest_rows(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The row of each key from the latest micro-batch that emitted it."""
    others = [c for c in changes.columns if c not in key_cols and c != "batch_id"]
    latest = changes.groupBy(*key_cols).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return latest.select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in others])


def latest_groups(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """All rows of each key from the latest micro-batch that emitted that key (keys with several rows)."""
    newest = changes.groupBy(*key_cols).agg(F.max("batch_id").alias("batch_id"))
    return changes.join(newest, [*key_cols, "batch_id"]).drop("batch_id")


def run_until_caught_up(writer: DataStreamWriter, trigger: dict | None = None) -> None:
    """Starts the query and waits for it; by default it processes what has landed and stops.

    Pass ``trigger={"processingTime": "1 hour"}`` to keep it running instead. Unless the session
    has its own settings, state is kept in RocksDB, so it may outgrow the executors' memory, and in
    two parts per core: every part is committed in every micro-batch, however few rows it has.
    """
    spark = SparkSession.active()
    wanted = {STATE_STORE_CONF: ROCKSDB, "spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
    unset = {key: value for key, value in wanted.items() if spark.conf.get(key, None) is None}
    # A stream takes over the session's settings when it starts.
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for key in unset:
            spark.conf.unset(key)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
