"""Session and storage helpers.

Jobs that write tables (hit tables, quarantines, JSON output, staged
intermediate results, streaming checkpoints) put them under the shared folder
named by the session's ``spark.checkpoint.dir``.  On a cluster that folder is
on shared storage, so a lost executor or a restarted job can read what was
written.  Only a local session without the setting gets a local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "sitelens", extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join splitting, UTC, no UI.

    ``checkpoint_dir`` is the folder for written tables and checkpoints; on a
    cluster it must be shared storage.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (seen request ids, newest details per place) grows with the
        # logs; RocksDB keeps it on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, or the context's own
    checkpoint folder.  When neither is set, a local session gets a new local
    folder; a cluster session gets an error, since its executors share no
    local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sitelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a parquet table named ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a parquet table under the shared root and read back.

    Every later use reads the same rows, the plan starts anew at the table, and
    a lost executor repeats a scan instead of the work behind it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
