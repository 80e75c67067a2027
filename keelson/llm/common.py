"""What the corpus operators share: reading text tables and keeping results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.store import new_work_dir
from keelson.sources.tables import read_table

#: Word separators of every operator: space, tab, line feed, vertical tab, form feed, return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a result once, under the shared checkpoint folder, and read it back.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(id_column: str, folds: int):
    """The fold of a row: crc32 of its id as text, modulo the number of folds (null ids: 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def lookup(table: DataFrame, most_rows: int = 200_000, within: DataFrame | None = None) -> DataFrame:
    """A side to join with: sent to every executor if its counted rows are few, else shuffled.

    ``within`` is a stored table with at least as many rows, counted instead so that ``table`` is
    not computed twice.
    """
    counted = table if within is None else within
    return F.broadcast(table) if counted.limit(most_rows + 1).count() <= most_rows else table
