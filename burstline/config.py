"""Session settings and the shared folders that jobs write to.

Jobs that publish tables or run streams need a folder every executor can
reach. It comes from the session: ``spark.burstline.outputDir`` if set,
otherwise a ``burstline`` folder under the checkpoint directory the cluster
names in ``spark.checkpoint.dir``. Only a local session with neither setting
gets a fresh private folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.burstline.outputDir"


# Settings for large runs (hundreds of executors, tens of TB). The shuffle starts wide and adaptive
# execution coalesces it to ~256 MB partitions; input splits match; skewed join partitions are split;
# stream state lives in RocksDB. Pass them as ``extra`` to build_session or set them at submit time.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "burstline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    UTC session zone, adaptive execution with skew-join splitting, Arrow for
    Python exchange, RocksDB for streaming state, checkpoint files removed once
    unreferenced, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master.startswith("local"):  # a cluster's own number stands
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a private folder only for local sessions."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="burstline-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables, stream sinks and stream checkpoints.

    Uses the configured shared checkpoint folder itself (not the per-context
    subfolder Spark creates under it), so reruns in new sessions find the
    same outputs and checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        checkpoint_dir(spark)
        root = shared.rstrip("/") + "/burstline"
    else:
        root = checkpoint_dir(spark).rstrip("/") + "/burstline"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder.

    The same job over the same input always lands in the same place, so a rerun
    replaces its own output (batch) or resumes from its own checkpoint
    (streaming) and never mixes inputs. The package version is part of the key,
    so a release that changes an output's shape or a stream's state starts from
    a clean folder instead of resuming incompatible state.
    """
    from burstline import __version__

    key = f"{source.rstrip('/')}|{__version__}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"
