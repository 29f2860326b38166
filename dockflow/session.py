"""Session helpers: shared work folders and a job session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and work tables.

    The folder comes from ``spark.checkpoint.dir``. On a cluster it must be
    set, because executors on other machines have to reach it. Only a local
    session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        _use_for_checkpoints(spark, configured)
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write work tables need a "
            "shared folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="dockflow-")
    spark.conf.set(CHECKPOINT_CONF, local)
    _use_for_checkpoints(spark, local)
    return local


def _use_for_checkpoints(spark: SparkSession, folder: str) -> None:
    """Point ``DataFrame.checkpoint`` at ``folder`` when the session exposes
    its context and has no checkpoint folder yet."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return it read back.

    Later steps then read files instead of recomputing their inputs, also
    after executors were lost. ``options`` go to the Parquet writer.
    """
    path = work_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app_name: str = "dockflow", master: str | None = None) -> SparkSession:
    """Session for standalone jobs: adaptive execution on, UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
