"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tally",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session for command-line runs and tests.

    On a cluster, ``spark-submit`` supplies master and sizing; this only fills in
    what is missing for a single-machine run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. Only when nothing is configured (a run
    on one machine) is a private folder created and registered.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            configured = tempfile.mkdtemp(prefix="tally-checkpoints-")
        context.setCheckpointDir(configured)
    return (configured or context.getCheckpointDir()).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, for one run's output."""
    return f"{checkpoint_dir(spark)}/tally-out/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the DataFrame that reads it.

    It is read with the schema it was written with, so a table without rows reads as one.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(spark: SparkSession, df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used when one result feeds both a written output and the returned rows, so
    the plan is not run twice; a lost executor re-reads the checkpoint files
    instead of recomputing the plan.
    """
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


class Workspace:
    """Intermediate Parquet tables of one run, in the shared work folder.

    A saved table cuts the lineage of what is read from it, survives lost
    executors, and is compressed. ``drop`` deletes a table this run has saved
    and no longer needs.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_path(spark, name)
        self.saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table and return the DataFrame that reads it."""
        path = f"{self.root}/{name}-{len(self.saved)}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.saved.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``save`` returned."""
        path = next(path for saved, path in self.saved if saved is table)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
