"""Session settings and the shared folder jobs write to.

Jobs cut lineage with reliable checkpoints and publish tables under the folder
the cluster names in ``spark.checkpoint.dir``. That setting is read from the
session. Only a local-mode session without one gets a fresh folder of its own,
since on a single machine a local folder is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rollbook", driver_memory: str = "8g"
) -> SparkSession:
    """A session configured the way the warehouse jobs expect. In local mode
    the driver's heap is the executors' heap too."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "rollbook checkpoints and publishes tables there"
        )
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/rollbook/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for ``repartition`` calls before a step
    that multiplies rows. Adaptive execution would merge the partitions by their size
    before that step and leave it to a few tasks; a number that was asked for stays."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read from there. Like a checkpoint this cuts
    the lineage and fixes the rows, but in a columnar, compressed form: later passes
    read only the columns that they need. The order of rows isn't kept."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
