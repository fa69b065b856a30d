"""Session and storage helpers.

Jobs write their tables and hand-off files under one output root taken from
the session: ``urbanflow.output.dir`` when set, otherwise a folder inside the
cluster's shared checkpoint directory (``spark.checkpoint.dir``). Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "urbanflow.output.dir"


def build_session(master: str | None = None, app: str = "urbanflow", **conf) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC,
    wall-clock timestamps, legacy charsets for GBK side files). Without
    ``master`` the one that spark-submit names is used."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    # the session's own checkpoint folder has a new name each time, the one above it stays
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or (checkpoint_dir(spark) or "").rpartition("/")[0]
    if not ckpt:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder shared by the cluster) or "
            f"{OUTPUT_CONF} so jobs have somewhere to write"
        )
    return ckpt.rstrip("/") + "/urbanflow-output"


def output_path(spark: SparkSession, name: str) -> str:
    """Stable output folder of a job's table; reruns replace its contents."""
    return f"{output_root(spark)}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's hand-off files."""
    return f"{output_root(spark)}/_runs/{name}-{uuid.uuid4().hex[:12]}"
