"""Customer segments and unusual payment amounts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens import workspace
from paylens.operators.attempts import payment_facts
from paylens.operators.summaries import customer_order_summary

SEGMENT_FEATURES = [
    "log_orders",
    "log_value",
    "log_avg_value",
    "states",
    "attempts_per_order",
    "refusal_rate",
    "fraud_rate",
]


def customer_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer of current orders: ordering and payment behaviour."""
    summary = customer_order_summary(orders)
    owners = (
        orders.where(F.col(S.ORDER_ID).isNotNull() & F.col(S.CUSTOMER_ID).isNotNull())
        .groupBy(F.col(S.ORDER_ID).alias("order_id"))
        .agg(F.max(F.struct(S.SOURCE_FILE, S.CUSTOMER_ID)).alias("owner"))
        .select("order_id", F.col(f"owner.{S.CUSTOMER_ID}").alias("customer_id"))
    )
    per_order = (
        payment_facts(payments)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if("refused").alias("refused"),
            F.count_if(F.col("verdict")).alias("fraud"),
        )
    )
    behaviour = owners.join(per_order, "order_id").groupBy("customer_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("refused").alias("refused"), F.sum("fraud").alias("fraud")
    )
    joined = summary.join(behaviour, "customer_id", "left").fillna(0, subset=["attempts", "refused", "fraud"])
    value = F.coalesce(F.col("total_value").cast("double"), F.lit(0.0))
    return joined.select(
        "customer_id",
        "orders",
        "total_value",
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(value, F.lit(0.0))).alias("log_value"),
        F.log1p(F.greatest(value / F.col("orders"), F.lit(0.0))).alias("log_avg_value"),
        F.col("states").cast("double").alias("states"),
        (F.col("attempts") / F.col("orders")).alias("attempts_per_order"),
        F.when(F.col("attempts") > 0, F.col("refused") / F.col("attempts")).otherwise(0.0).alias("refusal_rate"),
        F.when(F.col("attempts") > 0, F.col("fraud") / F.col("attempts")).otherwise(0.0).alias("fraud_rate"),
    )


def customer_segments(orders: DataFrame, payments: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers clustered by k-means over standardised behaviour features;
    ``segment`` is the cluster index.  The segments are written to a table in
    the shared checkpoint folder and returned from there."""
    feats = customer_features(orders, payments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
            ]
        ).fit(feats)
        out_dir = workspace.fresh_folder(feats.sparkSession, "customer-segments")
        model.transform(feats).select(
            "customer_id", "segment", "orders", "total_value", "attempts_per_order", "refusal_rate", "fraud_rate"
        ).write.parquet(out_dir)
    finally:
        feats.unpersist()
    return feats.sparkSession.read.parquet(out_dir)


def payment_amount_outliers(payments: DataFrame, z: float = 4.0) -> DataFrame:
    """Payments whose amount lies more than ``z`` population standard
    deviations from the mean amount of their raw payment method.

    Per-method statistics are one row per method, joined back to the
    payments on the method (NULL matching NULL)."""
    raw = F.col(S.PAYMENT_AMOUNT)
    amounts = payments.where(F.regexp_like(raw, F.lit(r"^-?[0-9]+\.[0-9]{2}$"))).select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"),
        F.col(S.PAYMENT_METHOD).alias("payment_method"),
        raw.try_cast(S.MONEY).alias("amount"),
    )
    stats = amounts.groupBy(F.col("payment_method").alias("m")).agg(
        F.avg(F.col("amount").cast("double")).alias("mean"), F.stddev_pop(F.col("amount").cast("double")).alias("sd")
    )
    joined = amounts.join(stats, amounts["payment_method"].eqNullSafe(stats["m"]))
    zscore = (F.col("amount").cast("double") - F.col("mean")) / F.col("sd")
    far = F.abs(F.col("amount").cast("double") - F.col("mean")) > F.lit(z) * F.col("sd")
    return joined.where((F.col("sd") > 0) & far).select(
        "order_id", "payment_method", "amount", zscore.alias("zscore")
    )
