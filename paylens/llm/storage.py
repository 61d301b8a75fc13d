"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from paylens import workspace

# Deletes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables stored since each open ``intermediate_tables`` block began.
_blocks: list[list[str]] = []
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later jobs read the files instead of working the rows out again, a lost
    executor costs nothing that was finished, and Spark plans with the
    table's real size.  What was shuffled for it is no longer needed then and goes
    at once."""
    spark = df.sparkSession
    path = workspace.fresh_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if _blocks:
        _blocks[-1].append(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        workspace.remove_folder(table.sparkSession, _folders.pop(table))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables stored in the block when it ends, except the last.

    That one is the block's result; nothing else that outlives the block may read
    the others."""
    folders: list[str] = []
    _blocks.append(folders)
    try:
        yield
    finally:
        _blocks.pop()
    *done, result = folders
    if _blocks:
        _blocks[-1].append(result)
    for folder in done:
        workspace.remove_folder(spark, folder)
