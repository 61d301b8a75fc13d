"""Joins that stay balanced when one key holds a large share of the rows.

One order id can hold a large share of all payment attempts.  A plain
shuffle join sends every row of that id to one task.  ``salted_join``
finds the hot keys of the big side first: keys holding at least
``min_share`` of its rows, so at most ``1 / min_share`` of them, a set small
enough to broadcast whatever the input size.  Rows of hot keys on the big
side are spread over ``fanout`` salt values by their position in the input
(so even a hot group made of identical copies splits evenly), and the small
side's rows of those keys are repeated once per salt value.  Other keys keep
salt 0 and join as usual.  Rows without a key match nothing and are spread too.
Where Spark expects to broadcast the small side, the join stays plain.  The result equals the plain join for inner, left
outer, left semi and left anti joins with the big side on the left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
HOT = "_hot"

DEFAULT_MIN_SHARE = 0.001
DEFAULT_FANOUT = 64


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df`` (at most
    ``1 / min_share`` keys).  Counting combines partial counts per task
    before the shuffle."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("n") >= F.lit(min_share) * total)).select(key)


def tasks_for(df: DataFrame, key: str, rows_per_task: int, buckets: int = 4096) -> tuple[int, bool]:
    """Into how many tasks to spread ``df`` by ``key``, so that each holds about
    ``rows_per_task`` rows, and whether single keys alone hold more than that.

    Rows are counted per bucket of keys, so the count stays small for any number
    of keys."""
    counts = df.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets))).agg(F.count(F.lit(1)).alias("n"))
    rows, largest = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    return max(1, math.ceil(rows / rows_per_task)), largest - rows / buckets > rows_per_task


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, from file sizes and the columns read."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark would broadcast ``df`` by its estimate and the session's
    threshold (a negative threshold disables broadcasting)."""
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(df) <= threshold


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    fanout: int = DEFAULT_FANOUT,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` spread over
    ``fanout`` tasks.  Streaming inputs join plainly."""
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"salted_join keeps the big side on the left; unsupported join type {how!r}")
    if big.isStreaming or small.isStreaming:
        return big.join(small, key, how)
    if fits_broadcast(small):
        # Spark need not shuffle the big side, so its hot keys cost nothing.
        return big.join(small, key, how)
    hot = F.broadcast(hot_keys(big, key, min_share).withColumn(HOT, F.lit(True)))
    big_salted = big.join(hot, key, "left").withColumn(
        SALT,
        F.when(F.col(HOT) | F.col(key).isNull(), F.pmod(F.monotonically_increasing_id(), F.lit(fanout))).otherwise(F.lit(0)).cast("int"),
    ).drop(HOT)
    replicas = F.when(F.col(HOT), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.join(hot, key, "left").withColumn(SALT, F.explode(replicas)).drop(HOT)
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)
