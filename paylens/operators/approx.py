"""Approximate and sampled answers.

Sketches answer questions whose exact form would need a full sort or a
shuffle of every distinct value: quantiles use Spark's Greenwald-Khanna
summaries, distinct counts use HyperLogLog++, and both merge per partition
before any data moves.  Heavy hitters are counted with a partial aggregate,
which is what the skew-aware jobs use to find hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import score_value, status_text, verdict_boolean


def approx_score_percentiles(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per verdict reading: scored rows and approximate 50th, 90th and 99th
    percentile of the fraud score (rank error about 1/``accuracy``)."""
    a = F.col(S.FRAUD_ASSESSMENT)
    scored = payments.select(
        verdict_boolean(a.getField(S.FRAUD_VERDICT)).alias("verdict"),
        score_value(a.getField(S.FRAUD_SCORE)).alias("score"),
    ).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return scored.groupBy("verdict").agg(F.count(F.lit(1)).alias("scored"), q.alias("q")).select(
        "verdict",
        "scored",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_customers_by_state(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw state: exact rows and an HyperLogLog++ estimate of distinct
    customers (relative standard deviation ``rsd``)."""
    return orders.groupBy(F.col(S.STATE).alias("state")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(S.CUSTOMER_ID, rsd).alias("customers")
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows of ``df``, with their
    count and share.  At most ``1 / min_share`` keys qualify, so the result
    is small enough to broadcast whatever the input size."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("attempts"))
    return counts.where(F.col("attempts") >= F.lit(min_share) * total).select(
        key, "attempts", (F.col("attempts") / total).alias("share")
    )


def approx_heavy_hitter_orders(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Order ids drawing at least ``min_share`` of all payment attempts."""
    return heavy_hitters(payments.select(F.col(S.PAYMENT_ORDER_ID).alias("order_id")), "order_id", min_share)


def sampled_refusal_estimate(payments: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Refusals per method group estimated from a Bernoulli sample that keeps
    each row with probability ``fraction``."""
    method = F.col(S.PAYMENT_METHOD)
    group = F.when(method.isin(S.KNOWN_METHODS), method).otherwise(F.lit("other"))
    sample = payments.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(group.alias("method_group")).agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count_if(F.coalesce(status_text(F.col(S.STATUS)) == "false", F.lit(False))) / F.lit(fraction)).alias(
            "estimated_refusals"
        ),
    )
