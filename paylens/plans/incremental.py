"""Keeping the report current as payment files land.

Each run takes payment files not yet processed, computes the report rows of
their payments and appends them to the output table in a folder of its own.
Only afterwards does it append the run's file list to a ledger.  Readers see
the rows of runs present in the ledger, so a run stopped at any point leaves
nothing visible and its files stay pending; the next run processes them
again under a new run id.  Both tables are append-only and live side by side
under the output folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.operators import report
from paylens.workspace import path_exists

ROWS = "rows"
LEDGER = "ledger"


def committed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(run_id, source_file)`` of every committed run."""
    path = f"{out_dir}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "run_id string, source_file string")
    return spark.read.schema("source_file string, run_id string").parquet(path)


def pending_files(spark: SparkSession, payments: DataFrame, out_dir: str) -> DataFrame:
    """Landing files of ``payments`` that no committed run has processed."""
    seen = committed_files(spark, out_dir).select(S.SOURCE_FILE)
    return payments.select(S.SOURCE_FILE).distinct().join(seen, S.SOURCE_FILE, "left_anti")


def run_once(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    out_dir: str,
    year: int = report.DEFAULT_REPORT_YEAR,
    max_files: int | None = None,
    commit: bool = True,
) -> bool:
    """Process pending payment files (at most ``max_files``, smallest names
    first) and append their report rows.  Returns False when nothing was
    pending.  ``commit=False`` stops before the ledger write, as a run that
    dies there would."""
    pending = pending_files(spark, payments, out_dir)
    if max_files is not None:
        pending = pending.orderBy(S.SOURCE_FILE).limit(max_files)
    if pending.isEmpty():
        return False
    run_id = uuid.uuid4().hex
    batch = payments.join(pending, S.SOURCE_FILE, "left_semi")
    rows = report.report_pairs(orders, batch, year, payment_extra=(S.SOURCE_FILE,))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/{ROWS}/run_id={run_id}")
    if commit:
        pending.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out_dir}/{LEDGER}")
    return True


def committed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report rows of committed runs, each with its payment's landing file."""
    schema = (
        "order_id string, state string, payment_method string, order_total decimal(12,2), "
        "order_date timestamp, source_file string, run_id string"
    )
    path = f"{out_dir}/{ROWS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("run_id")
    rows = spark.read.schema(schema).option("basePath", path).parquet(path)
    # Part of a run's ledger may be all that was written before it stopped: its
    # other files are then done by a later run, and only those rows count.
    done = committed_files(spark, out_dir).select("run_id", S.SOURCE_FILE).distinct()
    return rows.join(done, ["run_id", S.SOURCE_FILE], "left_semi").select(*rows.columns).drop("run_id")


def run_until_current(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    out_dir: str,
    year: int = report.DEFAULT_REPORT_YEAR,
    max_files: int | None = None,
) -> DataFrame:
    """Run until no file is pending, then return the committed rows."""
    while run_once(spark, orders, payments, out_dir, year, max_files):
        pass
    return committed_rows(spark, out_dir)
