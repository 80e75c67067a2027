"""Where jobs write: a shared work folder, versioned table folders and joint commits.

Parquet has no transaction log, so a statement that changes several tables writes every new
table version under one fresh folder and then writes a small manifest.  Readers only trust a
folder whose manifest exists, which gives an all-or-nothing switch for multi-table writes.
Lineage is cut with reliable checkpoints in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelson.sources.tables import table_path

MANIFEST = "_manifest"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local-mode session that lacks
    it gets a fresh private folder, so unit runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage visible to every executor"
            )
        configured = tempfile.mkdtemp(prefix="keelson-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/keelson-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so that later uses see one fixed result.

    Needed before a nondeterministic value (random keys, range-partition boundaries) feeds
    more than one output, and to keep iterative plans from growing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame, label: str) -> DataFrame:
    """Cut lineage by writing a result once and reading it back; for loops that build on their own results.

    A checkpoint keeps what the optimizer derived about its rows.  Over many rounds of joins with
    earlier results these facts multiply until planning takes longer than the work.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Store:
    """A folder of Parquet tables.  Each write goes to a new sub-folder; nothing is overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Where a table lies; the name jobs read tables by, so one job's output can feed the next."""
        return table_path(self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table back; with its schema, one without any row and file is empty, not an error."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def commit(self, names: list[str]) -> None:
        """Mark a set of tables written together as complete."""
        manifest = self.spark.createDataFrame([(n,) for n in names], "table_name string")
        manifest.coalesce(1).write.mode("errorifexists").json(self.path(MANIFEST))

    def committed(self) -> bool:
        try:
            self.spark.read.json(self.path(MANIFEST)).limit(1).count()
            return True
        except Exception:
            return False


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several new table versions under one folder and commit them together.

    Returns the written tables read back, so callers never recompute what was stored.
    """
    store = Store(spark, root)
    written = {name: store.write(df, name) for name, df in tables.items()}
    store.commit(list(tables))
    return written
