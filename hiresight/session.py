"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so written tables and
checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
# Shuffle partitions are left to the cluster: size them to roughly the
# shuffled bytes / 200 MB of the largest job and let AQE coalesce small ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hiresight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (``conf`` entries win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set through ``SparkContext.setCheckpointDir``.
    Raises when neither is set: jobs must not fall back to a machine-local
    folder, which other executors cannot read.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not done yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def job_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of a job under the shared folder (reruns replace it)."""
    return f"{shared_dir(spark)}/hiresight/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, e.g. a stream's checkpoint."""
    return f"{shared_dir(spark)}/hiresight/{job}/run-{uuid.uuid4().hex[:12]}"
