"""Spark session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never replaced. Only a local-mode session that has no
such setting gets a fresh private folder, so tests and laptop runs work too.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from crashlens import __version__

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (runtime coalescing and skew-join splitting), Arrow transfer, and streaming
# state kept in RocksDB (off-heap, spills to local disk, checkpointed).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

OUTPUT_DIR_CONF = "crashlens.output.dir"


def sizing_conf(
    input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024
) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes``.

    Scans split files into ``target_partition_bytes`` pieces. The initial
    shuffle width gives every reducer about that much of the input. Adaptive
    execution then merges small shuffle partitions and splits skewed ones at run time.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(
    app_name: str = "crashlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the cluster names one. A local-mode
    session without it gets a new private folder, registered as its
    checkpoint directory. A cluster session without it is an error, because a
    machine-local folder would not be visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example on HDFS or "
            "object storage) so checkpoints and outputs survive executor loss"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``crashlens.output.dir`` or ``<shared root>/crashlens-<version>``.

    The version in the default folder keeps tables and streaming checkpoints
    written by a release with a different layout apart.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/crashlens-{__version__}"


def job_output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of one job; a rerun overwrites what is inside.

    With ``source`` (the input location), the folder also carries a short
    digest of it, so runs over different inputs never share outputs or
    streaming checkpoints.
    """
    folder = f"{output_root(spark)}/{job}"
    if source is not None:
        folder += "/" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return folder
