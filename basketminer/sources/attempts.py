"""Writes that can be repeated: a reader takes only what was committed.

Every attempt to write a version goes to a new folder,
``<path>/<column>=<version>/attempt=<id>``. Once it is complete, one row in
``<path>/_commits`` names it. What a stopped run leaves behind is in no such row, so
nobody reads it, and the same write can simply be started again. A version that was
committed stays as it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table, or None while nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if any(code in str(error) for code in _MISSING):
            return None
        raise


def new_attempt() -> str:
    return f"a{uuid.uuid4().hex}"


def commit(spark: SparkSession, commits: str, version: int, attempt: str) -> None:
    row = spark.createDataFrame([(version, attempt)], "version long, attempt string")
    row.coalesce(1).write.mode("append").parquet(commits)


def committed(spark: SparkSession, commits: str) -> dict[int, str]:
    """The one attempt of each version that counts, should two runs have committed it."""
    rows = read_if_written(spark, commits)
    # One short row per version: small whatever the data size.
    found = sorted(map(tuple, rows.select("version", "attempt").collect()), reverse=True) if rows is not None else []
    return dict(found)


def write_version(df: DataFrame, path: str, version: int, partition_by: Sequence[str] = (), column: str = "version") -> None:
    """Writes and commits a version, unless it was committed before."""
    spark = df.sparkSession
    if version not in committed(spark, f"{path}/_commits"):
        attempt = new_attempt()
        df.write.partitionBy(*partition_by).parquet(f"{path}/{column}={version}/attempt={attempt}")
        commit(spark, f"{path}/_commits", version, attempt)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Writes a table to a path that holds no complete one yet, and reads it back."""
    spark = df.sparkSession
    if committed(spark, f"{path}/_commits"):
        raise FileExistsError(f"{path} holds a table already")
    write_version(df, path, 0)
    return read_version(spark, path, 0)[1]


def read_version(spark: SparkSession, path: str, version: int | None = None, before: int | None = None) -> tuple[int, DataFrame] | None:
    """The given version, or the newest one (``before`` another), with its number; None if there is none."""
    found = committed(spark, f"{path}/_commits")
    if version is None:
        version = max((v for v in found if before is None or v < before), default=None)
    if version not in found:
        return None
    return version, spark.read.parquet(f"{path}/version={version}/attempt={found[version]}")


def read_versions(spark: SparkSession, path: str, schema: str, where: Column | None = None, column: str = "version") -> DataFrame:
    """The rows of all versions with their number; none before the first.

    ``where`` on the columns that the table is partitioned by reads only those partitions.
    """
    rows = read_if_written(spark, path)
    if rows is None:
        return spark.createDataFrame([], f"{schema}, {column} int")
    if where is not None:
        rows = rows.where(where)
    chosen = spark.createDataFrame(list(committed(spark, f"{path}/_commits").items()), f"{column} int, attempt string")
    return rows.join(F.broadcast(chosen), [column, "attempt"], "left_semi").drop("attempt")
