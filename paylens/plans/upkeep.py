"""Upkeep of the stored feeds: bringing payments to a newer layout, and removing
the ids of customers who no longer order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import wall_clock_utc
from paylens.operators.skew import salted_join
from paylens.plans.landing import ORDERS_TABLE_SCHEMA
from paylens.workspace import fresh_folder, remove_folder

MIGRATED_SCHEMA = (
    "avaliacao_fraude struct<fraude:string,score:string>, codigo_resposta string, data_processamento string, "
    "forma_pagamento string, id_pedido string, status string, valor_pagamento string, source_file string"
)


def migrate_payments(payments: DataFrame, resent: DataFrame, out_dir: str) -> DataFrame:
    """Write the payments in the layout that has issuer response codes, and return them.

    A landing file that was sent again counts whole as in ``resent``; the others stay
    as they are, without a code unless ``payments`` has one.  So migrating the
    result again changes nothing.  ``out_dir`` must not be one of the inputs."""
    names = [field.split(" ", 1)[0] for field in MIGRATED_SCHEMA.replace("<fraude:string,score:string>", "").split(", ")]
    if S.RESPONSE_CODE not in payments.columns:
        payments = payments.withColumn(S.RESPONSE_CODE, F.lit(None).cast("string"))
    kept = salted_join(payments, resent.select(S.SOURCE_FILE).distinct(), S.SOURCE_FILE, "left_anti")
    kept.select(*names).unionByName(resent.select(*names)).write.mode("overwrite").parquet(out_dir)
    return payments.sparkSession.read.schema(MIGRATED_SCHEMA).parquet(out_dir)


def without_inactive_customers(orders: DataFrame, days: int = 365, as_of: dt.datetime | None = None) -> DataFrame:
    """``orders`` with NULL for the id of every customer whose last order was created
    more than ``days`` before ``as_of`` (default: the latest creation time).

    A customer without any creation time stays.  Nothing else changes, so neither
    does a report that doesn't name customers."""
    created = F.unix_seconds(wall_clock_utc(F.col(S.CREATED_AT)))
    until = orders.agg(F.max(created)).scalar() if as_of is None else F.unix_seconds(F.lit(as_of))
    last = orders.where(F.col(S.CUSTOMER_ID).isNotNull()).groupBy(S.CUSTOMER_ID).agg(F.max(created).alias("last"))
    inactive = last.where(F.col("last") < until - days * 86400).select(S.CUSTOMER_ID, F.lit(True).alias("inactive"))
    customer = F.when(F.col("inactive").isNull(), F.col(S.CUSTOMER_ID)).alias(S.CUSTOMER_ID)
    marked = salted_join(orders, inactive, S.CUSTOMER_ID, "left")
    return marked.select(*[customer if name == S.CUSTOMER_ID else name for name in orders.columns])


def anonymise_orders(spark: SparkSession, table_dir: str, days: int = 365, as_of: dt.datetime | None = None) -> DataFrame:
    """Remove inactive customers from the orders table in ``table_dir``, so that none
    of its files has their ids any more, and return it.

    The new table is first written in full to the shared folder.  If replacing the old
    one fails, it is still there, and only then."""
    orders = spark.read.schema(ORDERS_TABLE_SCHEMA).parquet(table_dir)
    copy = fresh_folder(spark, "orders-without-inactive")
    without_inactive_customers(orders, days, as_of).write.parquet(copy)
    spark.read.schema(ORDERS_TABLE_SCHEMA).parquet(copy).write.mode("overwrite").parquet(table_dir)
    remove_folder(spark, copy)
    return spark.read.schema(ORDERS_TABLE_SCHEMA).parquet(table_dir)
