"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster launcher may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens",
                  driver_memory: str = "12g") -> SparkSession:
    """A local session with the recommended settings, for command-line runs and tests.

    In local mode the driver JVM runs every task, so it gets the memory an
    executor would have.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the folder already given to the
    SparkContext). When neither is set, a session in local mode (where this
    machine runs every task) gets a fresh folder of its own; on a cluster a
    machine-local folder would not be shared by the executors, so there the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "shoplens", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute df once into a fresh Parquet folder under the shared checkpoint folder and read it back.

    The result no longer depends on df's lineage, so later jobs neither
    recompute it nor lose it with an executor.
    """
    path = new_work_path(df.sparkSession, "stage", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
