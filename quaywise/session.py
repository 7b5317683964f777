"""Session helpers: a tuned SparkSession and the shared work folder.

Durable outputs (published tables, streaming checkpoints, lineage cuts) live
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; only a local session without it gets a
private scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "quaywise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    UTC session time keeps window labels stable; AQE coalesces small shuffles and
    splits skewed partitions at run time; the UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Root folder for durable job output, taken from the session.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). When none is
    set and the session is local, a private scratch folder is created and set as
    the checkpoint folder; a cluster session without the setting is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="quaywise-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """Path of a fresh folder under the shared work folder for one run of ``job``; writers create it."""
    root = shared_work_dir(spark)
    return f"{root}/{job}/{uuid.uuid4().hex}"


def new_table_name(base: str) -> str:
    """A table name no other run uses, so that a result returned earlier keeps its rows."""
    return f"{base}_{uuid.uuid4().hex[:12]}"
