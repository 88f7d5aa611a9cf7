"""Spark session settings and the shared work folder.

Jobs that must survive executor loss or resume after a stop write their
intermediate state under the cluster's shared checkpoint folder, named by
`spark.checkpoint.dir`. The library reads that setting; only a local-mode
session without it gets a scratch folder (see `checkpoint_root`).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date arithmetic, AQE for runtime
# re-planning (partition coalescing, skew splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "snapledger",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(k, conf[k])
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, from the session's checkpoint setting.

    On a cluster the setting is required: a machine-local fallback would lose
    state with its executor, so an unset folder raises. Only a local-mode
    session (one machine, as in tests) without the setting gets a fresh
    scratch folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(or call SparkContext.setCheckpointDir) before running stateful jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def ensure_utc(spark: SparkSession) -> None:
    """Dates derived from timestamps (scrapeDate) are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
