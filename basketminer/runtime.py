"""Materializing intermediate results and deciding when a side may be broadcast.

Mining reads each level several times (by the next level's candidate checks and
by rule generation), so levels are cut from their lineage. With a checkpoint
directory configured for the session (``spark.checkpoint.dir``, a shared folder
on a cluster) the level is written there as a Parquet table and survives the
loss of executors. Without one it is persisted; lost blocks are then
recomputed from lineage.

Broadcasting is decided from a measured size, never assumed: while a table is
materialized its rows are counted and the bytes of its strings and arrays are
added up, and a side is broadcast only when that estimate is under the
session's budget.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Session setting that overrides the broadcast budget in bytes. Without it the
# budget is spark.sql.autoBroadcastJoinThreshold, the limit Spark itself uses.
BROADCAST_BUDGET_CONF = "spark.basketminer.broadcastBytes"
_FALLBACK_BUDGET = 10 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when none is set."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage where the session allows it."""
    return materialize_sized(df).df


def _table_folder(spark: SparkSession) -> str | None:
    base = checkpoint_dir(spark)
    if not base:
        return None
    return f"{base.rstrip('/')}/basketminer-tables/{uuid.uuid4().hex}"


def keep(df: DataFrame) -> DataFrame:
    """Keeps a table that is read several times; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def broadcast_budget(spark: SparkSession) -> int:
    raw = spark.conf.get(BROADCAST_BUDGET_CONF, None)
    if raw is None:
        raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_FALLBACK_BUDGET))
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def _row_bytes(df: DataFrame) -> Column:
    """A per-row size estimate: fixed overhead plus string and array payloads."""
    parts = [F.lit(16)]
    for field in df.schema.fields:
        name = field.dataType.typeName()
        c = F.col(field.name)
        if name == "string":
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif name == "array":
            elem = field.dataType.elementType.typeName()
            if elem == "string":
                payload = F.coalesce(F.octet_length(F.array_join(c, "")), F.lit(0))
                parts.append(payload + F.coalesce(F.size(c), F.lit(0)) * 12 + 16)
            else:
                parts.append(F.coalesce(F.size(c), F.lit(0)) * 8 + 16)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


@dataclass(frozen=True)
class Sized:
    """A materialized table with its measured row count and byte estimate."""

    df: DataFrame
    rows: int
    bytes: int

    def for_join(self) -> DataFrame:
        """The table, hinted for broadcast when its measured size allows it."""
        if self.bytes <= broadcast_budget(self.df.sparkSession):
            return F.broadcast(self.df)
        return self.df

    @property
    def empty(self) -> bool:
        return self.rows == 0


def materialize_sized(df: DataFrame) -> Sized:
    """Computes ``df`` once, cuts its lineage and measures it in the same job.

    With a checkpoint folder the result is written there as Parquet and read
    back; the row count and byte estimate are gathered while writing, through
    an observation, so measuring costs no extra pass. Without one it is
    persisted and counted.
    """
    spark = df.sparkSession
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("n"),
                          F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("b"))
    folder = _table_folder(spark)
    if folder:
        observed.write.parquet(folder)
        out = spark.read.parquet(folder)
    else:
        out = observed.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
    metrics = observation.get
    return Sized(out, int(metrics["n"]), int(metrics["b"]))


def join_side(df: DataFrame | Sized) -> DataFrame:
    """The build side of a join: a measured table may be broadcast, a plain one is left to the planner."""
    return df.for_join() if isinstance(df, Sized) else df


def frame(df: DataFrame | Sized) -> DataFrame:
    return df.df if isinstance(df, Sized) else df
