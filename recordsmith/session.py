"""Session settings and the shared folder for checkpoints and job state."""

from __future__ import annotations

import atexit
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and coalesces
# shuffle partitions from runtime sizes and splits skewed join partitions; the
# session time zone is pinned so month keys never depend on the host. Streaming
# state goes to RocksDB, which holds more keys than an executor's heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "recordsmith",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable parts of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job state.

    Read from `spark.checkpoint.dir`, or from the SparkContext checkpoint
    folder when one was set at runtime. Jobs never fall back to a local
    temporary folder: on a cluster that would not survive an executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def fresh_state_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a stateful job."""
    return f"{checkpoint_root(spark)}/recordsmith/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Compute `df` once; what follows reads its rows from the shared folder, also after an executor is lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under the checkpoint root for intermediate results, removed when the program ends."""
    from recordsmith.sources.files import remove_own
    folder = f"{checkpoint_root(spark)}/recordsmith/scratch/{uuid.uuid4().hex}"

    def remove() -> None:
        try:
            remove_own(spark, folder)
        except (Py4JError, OSError):
            pass  # the session has ended before the program; the folder stays

    atexit.register(remove)
    return folder
