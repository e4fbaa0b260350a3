"""Session settings the reports rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library expects; a cluster deployment sets sizes of its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan sizes for a run over ``input_bytes`` of extracts on ``total_cores`` cores.

    Shuffles start with enough partitions that each holds about
    ``partition_bytes`` of input (and at least two per core, so every core
    has work while a straggler finishes); adaptive execution then merges
    small partitions back to the advisory size and splits skewed ones. Scans
    read splits of the same size.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "coachledger", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster an unset folder is an error, never a machine-local fallback;
    only a local-mode session gets a fresh temporary folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/coachledger/{purpose}/{uuid.uuid4().hex}"
