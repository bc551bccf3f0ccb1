"""Reading the Parquet tables of a data folder, and choosing where outputs go."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketminer.runtime import checkpoint_dir

# Session setting naming the folder under which jobs write their tables.
OUTPUT_DIR_CONF = "spark.basketminer.outputDir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def output_location(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for a job's written tables.

    An explicit ``out_dir`` wins; else the session's ``spark.basketminer.outputDir``;
    else a folder beside the checkpoints, which a cluster keeps on shared storage.
    Only a local session without either falls back to a new local temp folder.
    """
    if out_dir:
        return out_dir
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        cp = checkpoint_dir(spark)
        if cp:
            base = cp.rstrip("/") + "/basketminer-output"
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="basketminer-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
