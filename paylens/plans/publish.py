"""Publishing the report to files.

The end-to-end job reads the two feeds from their landing folders with
declared schemas, builds the report and writes it as Snappy Parquet under
the published column names.  The sort is a range-partitioned global sort,
and Spark writes range partition i to part file i, so reading the part files
in name order gives the rows in report order without funnelling the report
through one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas as S
from paylens.operators import report
from paylens.sources import files

SNAPPY = {"compression": "snappy"}
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType(), True),
        T.StructField("UF", T.StringType(), True),
        T.StructField("forma_pagamento", T.StringType(), True),
        T.StructField("valor_total", S.MONEY, True),
        T.StructField("data_pedido", T.TimestampType(), True),
    ]
)


def run_report_job(
    spark: SparkSession,
    orders_dir: str,
    payments_dir: str,
    out_dir: str,
    mode: str = "overwrite",
    year: int = report.DEFAULT_REPORT_YEAR,
    orders_format: str = "csv",
    orders_options: Mapping[str, str] = files.ORDERS_CSV_OPTIONS,
    payments_format: str = "json",
    payments_options: Mapping[str, str] = files.PAYMENTS_JSON_OPTIONS,
    out_format: str = "parquet",
    out_options: Mapping[str, str] = SNAPPY,
) -> DataFrame:
    """Read the orders and payments folders, build the report for ``year``,
    publish it under the on-disk names in ``out_dir`` with save ``mode``, and
    return the published table.

    By default the orders are CSV files, the payments JSON Lines and the report
    Snappy Parquet.  Each may have any other Spark format; its options then
    replace those of the default one."""
    orders = files.read_declared(spark, orders_dir, orders_format, S.ORDERS_FEED_SCHEMA, orders_options)
    payments = files.read_declared(spark, payments_dir, payments_format, S.PAYMENTS_FEED_SCHEMA, payments_options)
    published = report.refused_legitimate_report(orders, payments, year).transform(report.publish_names)
    files.write_table(published, out_dir, out_format, mode, out_options)
    return files.read_declared(spark, out_dir, out_format, PUBLISHED_SCHEMA, out_options)


def write_twice(df: DataFrame, out_dir: str, fmt: str = "parquet", mode: str = "overwrite") -> bool:
    """Write ``df`` to ``out_dir`` twice with the same save mode.  Returns
    False when the second write was refused because the folder exists
    (``errorifexists``), True otherwise."""
    files.write_table(df, out_dir, fmt, mode)
    try:
        files.write_table(df, out_dir, fmt, mode)
    except AnalysisException as err:
        if mode in ("errorifexists", "error") and "already exists" in str(err).lower():
            return False
        raise
    return True


def publish_by_state(report_rows: DataFrame, out_dir: str) -> None:
    """Write the report as Parquet with one folder per state, replacing ``out_dir``:
    ``state=UF-<state>``, and ``state=none`` for NULL.  The prefix gives an
    empty state a folder of its own, and UF itself stays in the files.

    The rows are sorted by folder first, so Spark writes them as they come and does
    not sort again.  A state with a large share of the report is spread over
    several tasks, each writing its own part file of that folder; part files in
    name order keep the method and date order."""
    folder = F.coalesce(F.concat(F.lit("UF-"), "UF"), F.lit("none"))
    ordered = report_rows.transform(report.publish_names).withColumn("state", folder).orderBy(
        "state", F.col("forma_pagamento").asc_nulls_first(), F.col("data_pedido").asc_nulls_first(), "id_pedido"
    )
    ordered.write.mode("overwrite").option("compression", "snappy").partitionBy("state").parquet(out_dir)


def read_by_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a state-partitioned report back."""
    return (
        spark.read.schema(PUBLISHED_SCHEMA)
        .option("basePath", out_dir)
        .parquet(out_dir)
        .select(*PUBLISHED_SCHEMA.fieldNames())
    )
