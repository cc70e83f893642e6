"""Session settings and the shared working folder.

Jobs that store tables, models or stream progress put them under the shared
folder the cluster names in `spark.checkpoint.dir`.  The setting is read from
the session; a private temporary folder is used only for local-mode sessions
that leave it unset (tests, laptops).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}

# Settings every job of this library expects: zoneless, UTC day boundaries,
# adaptive execution for skew and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tenurelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and stream checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tenurelens-")
    sc.setCheckpointDir(path + "/rdd-checkpoints")
    _LOCAL_FALLBACK[key] = path
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])
