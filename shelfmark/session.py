"""Spark session helpers shared by the jobs.

Every job takes an existing ``SparkSession``; these helpers only fill in the
settings the jobs rely on (UTC session zone, adaptive execution) and resolve
the shared checkpoint folder that iterative jobs use to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfmark.sources import fs

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelfmark",
                  max_partition_bytes: str = "64m") -> SparkSession:
    """A session with the settings the catalogue jobs expect.

    On a cluster, pass the cluster's master and leave the checkpoint folder to
    the cluster configuration (``spark.checkpoint.dir``). Size
    ``shuffle_partitions`` to about the shuffled bytes over 200 MB (adaptive
    execution coalesces small ones). Splits default to 64 MB because the
    payload tables hold compressed XML that grows several times when parsed.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. Only when that is unset (a
    local run or a test) is a fresh folder created under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfmark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for written intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name


def lasting_path(spark: SparkSession, name: str) -> str:
    """A folder that later processes with the same configuration find again.

    Spark makes a new sub-folder of the checkpoint folder for each process, so
    this one stands beside those.
    """
    current = ensure_checkpoint_dir(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return fs.join(configured or current, name)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the same settings that tells column names apart by case, as ``Author`` and ``author``."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and other.conf.isModifiable(key):
            other.conf.set(key, value)
    other.conf.set("spark.sql.caseSensitive", "true")
    return other


class WrittenTables:
    """Intermediate tables, each written once as Parquet under a new folder of the shared checkpoint folder.

    Reading a written table cuts lineage and survives lost executors.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
        self.paths: list[str] = []
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = fs.join(self.folder, str(self.count))
        self.count += 1
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but_last(self) -> None:
        """Delete the tables written before the last one."""
        for path in self.paths[:-1]:
            fs.delete(self.spark, path)
        del self.paths[:-1]

    def drop_all(self) -> None:
        """Delete all tables, once nothing will read them again."""
        for path in self.paths:
            fs.delete(self.spark, path)
        self.paths.clear()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there."""
    return WrittenTables(df.sparkSession, name).write(df)
