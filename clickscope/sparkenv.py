"""Session helpers: building a local session for tools and tests, and finding
the shared folder where jobs cut lineage or keep their state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "clickscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on, no UI.

    On a cluster the master comes from ``spark-submit``; pass ``master`` only for
    local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep lineage cuts, state and committed-batch logs under it. It must be
    set by whoever runs the application (a shared filesystem on a cluster).
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        current = sc._jsc.sc().getCheckpointDir()
        d = current.get() if current.isDefined() else None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
