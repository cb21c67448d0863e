"""Spark session settings and the shared checkpoint folder.

Jobs never invent a storage location: lineage cuts, streaming checkpoints and
scratch outputs live under the folder the cluster names in
``spark.checkpoint.dir``.  ``build_session`` is a convenience for local runs
and tests; on a cluster, pass the session you already have.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "ledgerline",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings these jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and its skew-join handling splits a hot key's partition.
    The UI is off: batch jobs need no web server.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing on a cluster, so that no job silently
    falls back to a machine-local folder there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session is one machine, so a fresh temporary folder is shared
        # by every task; a cluster must name its folder.
        root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every "
            "executor can reach"
        )
    if not context.getCheckpointDir():
        # Spark makes a new folder below the root each time this is set.
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
