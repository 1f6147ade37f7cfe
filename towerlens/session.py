"""Session helpers: runtime settings, checkpointing and export locations."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
EXPORT_CONF = "towerlens.export.dir"
# Rows that a task sorts or groups at a time where a job sets the number of its partitions.
ROWS_PER_TASK = 500_000


def tune(spark: SparkSession) -> SparkSession:
    """Runtime SQL settings the jobs are designed around.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed join partitions (a single bulk
    subscriber or a transit-hub cell can hold a large share of rows).
    """
    for key, value in {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so that later stages do not recompute it.

    With a shared checkpoint folder the rows are checkpointed there, which
    survives the loss of executors. Without one (single-machine use) the
    rows are persisted and Spark recomputes lost blocks from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist()


def tasks_for(rows: DataFrame) -> int:
    """Number of partitions that keeps each at about ``ROWS_PER_TASK`` of ``rows``, whatever their number, and all cores busy."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def export_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for the outputs of one run, so that no run reads or replaces what another has written.

    It lies under ``towerlens.export.dir`` if that is set, else under the
    shared checkpoint folder, else in the warehouse; all machines reach these.
    """
    return "/".join([_export_base(spark), f"run-{unique_suffix()}", *parts])


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The folder of a job's outputs for the tables in ``data_dir``: a rerun finds and replaces what the run before wrote.

    It lies where :func:`export_dir` puts its folders.
    """
    path = data_dir.rstrip("/")
    tables = f"{path.rsplit('/', 1)[-1]}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return "/".join([_export_base(spark), tables, *parts])


def _export_base(spark: SparkSession) -> str:
    base = spark.conf.get(EXPORT_CONF, None)
    if not base:
        shared = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        base = shared.rstrip("/") + "/towerlens-exports"
    return base.rstrip("/")


def data_version(df: DataFrame) -> tuple:
    """Marks the files behind a table read and the running application; another value means other data."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    seen = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return df.sparkSession.sparkContext.applicationId, *seen


def unique_suffix() -> str:
    return f"{os.getpid()}-{uuid.uuid4().hex[:12]}"
