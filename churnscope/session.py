"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production job wants regardless of scale: adaptive execution
# re-plans joins and partition counts from runtime statistics, skew handling
# splits hot shuffle partitions, and timestamps stay free of a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "churnscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage; written tables and
    streaming progress live below it so that a lost executor never loses
    them.  Only a local session without the setting gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running churnscope jobs on a cluster")
        root = tempfile.mkdtemp(prefix="churnscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_folder(spark: SparkSession, name: str, *key: str) -> str:
    """The folder below the checkpoint root that every run of a job with the same key shares."""
    digest = hashlib.sha256("\n".join(key).encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark)}/churnscope/{name}/{digest}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/churnscope/{name}/{uuid.uuid4().hex}"
