"""Payment attempts per order: outcomes, retries, recoveries and bursts.

An order has zero or more payment attempts, and one order id may hold a large
share of all attempts (bursts of card tests).  Per-order results are built
from aggregations, whose partial aggregates collapse a hot id before the
shuffle.  Where an answer depends on the order of attempts in time (attempt
numbers, the next attempt after a refusal) the work is split in two levels:
windows over (order id, UTC day) do the bulk, and a window over one row per
(order id, day) carries counts and times across days.  No task ever receives
all attempts of one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.operators.skew import salted_join
from paylens.functions import fraud_verdict, status_flag, utc_date, utc_hour, verdict_boolean, wall_clock_utc


def payment_facts(payments: DataFrame, *extra: str) -> DataFrame:
    """Per payment row: ``order_id``, ``payment_method``, ``processed_at``
    (UTC instant), ``status`` (three-valued), ``verdict`` (boolean reading or
    NULL) and the outcome flags ``approved``, ``refused`` and
    ``legit_refused``."""
    status = status_flag(F.col(S.STATUS))
    verdict = verdict_boolean(fraud_verdict(F.col(S.FRAUD_ASSESSMENT)))
    return payments.select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"),
        F.col(S.PAYMENT_METHOD).alias("payment_method"),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("processed_at"),
        status.alias("status"),
        verdict.alias("verdict"),
        F.coalesce(status, F.lit(False)).alias("approved"),
        F.coalesce(~status, F.lit(False)).alias("refused"),
        F.coalesce(~status & ~verdict, F.lit(False)).alias("legit_refused"),
        *[F.col(c) for c in extra],
    )


def _n(flag: str):
    return F.count_if(F.col(flag))


def payment_outcome_per_order(payments: DataFrame) -> DataFrame:
    """Per order id: attempts by outcome, fraud flags, first and last attempt
    time, and the status at the last attempt when all rows there agree."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull())
    per_time = facts.groupBy("order_id", "processed_at").agg(
        F.count(F.lit(1)).alias("n"),
        _n("approved").alias("approved"),
        _n("refused").alias("refused"),
        F.count_if(F.col("verdict")).alias("fraud_flagged"),
    )
    per_order = per_time.groupBy("order_id").agg(
        F.sum("n").alias("attempts"),
        F.sum("approved").alias("approved"),
        F.sum("refused").alias("refused"),
        F.sum("fraud_flagged").alias("fraud_flagged"),
        F.min("processed_at").alias("first_processed"),
        F.max(F.struct("processed_at", "n", "approved", "refused")).alias("last"),
    )
    last = F.col("last")
    last_status = (
        F.when(last["processed_at"].isNull(), F.lit(None).cast("boolean"))
        .when(last["approved"] == last["n"], F.lit(True))
        .when(last["refused"] == last["n"], F.lit(False))
    )
    return per_order.select(
        "order_id",
        "attempts",
        "approved",
        "refused",
        (F.col("attempts") - F.col("approved") - F.col("refused")).alias("unknown"),
        "fraud_flagged",
        "first_processed",
        last["processed_at"].alias("last_processed"),
        last_status.alias("last_status"),
    )


def recovered_orders(payments: DataFrame) -> DataFrame:
    """Orders whose first legitimately refused attempt was followed by an
    approved one, with the seconds it took to recover the sale."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    refused = facts.where("legit_refused").groupBy("order_id").agg(F.min("processed_at").alias("refused_at"))
    approved = facts.where("approved").groupBy("order_id", "processed_at").agg(F.count(F.lit(1)).alias("n"))
    later = salted_join(approved, refused, "order_id").where(F.col("processed_at") > F.col("refused_at"))
    return later.groupBy("order_id", "refused_at").agg(F.min("processed_at").alias("approved_at")).select(
        "order_id",
        "refused_at",
        "approved_at",
        (F.unix_seconds(F.col("approved_at")) - F.unix_seconds(F.col("refused_at"))).alias("seconds_to_recover"),
    )


def attempt_positions(facts: DataFrame) -> DataFrame:
    """One row per (order id, processing time) of payment facts with a set
    order id: ``attempt_no`` (1 + the order's rows at strictly earlier
    times; NULL for a NULL time) and ``attempts_total`` (all the order's
    rows)."""
    rows = facts.where(F.col("order_id").isNotNull()).select(
        "order_id", "processed_at", utc_date(F.col("processed_at")).alias("day")
    )
    per_time = rows.groupBy("order_id", "day", "processed_at").agg(F.count(F.lit(1)).alias("n"))
    in_day = Window.partitionBy("order_id", "day").orderBy("processed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("before_in_day", F.coalesce(F.sum("n").over(in_day), F.lit(0)))
    per_day = per_time.groupBy("order_id", "day").agg(F.sum("n").alias("day_n"))
    by_day = Window.partitionBy("order_id").orderBy(F.col("day").asc_nulls_first())
    per_day = per_day.select(
        F.col("order_id").alias("d_order"),
        F.col("day").alias("d_day"),
        F.coalesce(
            F.sum(F.when(F.col("day").isNotNull(), F.col("day_n"))).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("before_day"),
        F.sum("day_n").over(Window.partitionBy("order_id")).alias("attempts_total"),
    )
    joined = per_time.join(
        per_day, (per_time["order_id"] == per_day["d_order"]) & per_time["day"].eqNullSafe(per_day["d_day"])
    )
    return joined.select(
        "order_id",
        "processed_at",
        F.when(F.col("processed_at").isNotNull(), 1 + F.col("before_day") + F.col("before_in_day"))
        .cast("int")
        .alias("attempt_no"),
        "attempts_total",
    )


def payment_attempt_sequence(payments: DataFrame) -> DataFrame:
    """Every payment row with a set order id, numbered among its order's
    attempts: ``attempt_no`` is 1 + the number of the order's rows processed
    strictly earlier (equal times share a number, NULL time gives NULL) and
    ``attempts_total`` counts the order's rows."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull())
    rows = facts.select("order_id", "processed_at", "payment_method", "status")
    numbered = attempt_positions(facts).withColumnsRenamed({"order_id": "k_order", "processed_at": "k_time"})
    joined = rows.join(
        numbered,
        (rows["order_id"] == numbered["k_order"]) & rows["processed_at"].eqNullSafe(numbered["k_time"]),
    )
    return joined.select("order_id", "processed_at", "payment_method", "status", "attempt_no", "attempts_total")


def first_payment_per_order(payments: DataFrame) -> DataFrame:
    """Each order's earliest dated attempt; among attempts at that time the
    smallest method, then the smallest status text (NULL last)."""
    rows = payments.where(F.col(S.PAYMENT_ORDER_ID).isNotNull()).select(
        F.col(S.PAYMENT_ORDER_ID).alias("order_id"),
        wall_clock_utc(F.col(S.PROCESSED_AT)).alias("t"),
        F.col(S.PAYMENT_METHOD).alias("m"),
        F.col(S.STATUS).alias("s"),
    )
    first = (
        rows.where(F.col("t").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("t", F.col("m").isNull(), "m", F.col("s").isNull(), "s")).alias("first"))
    )
    return first.select(
        "order_id",
        F.col("first.t").alias("first_processed"),
        F.col("first.m").alias("first_method"),
        F.col("first.s").alias("first_status_text"),
        status_flag(F.col("first.s")).alias("first_status"),
    )


def next_times(times: DataFrame, key: str = "order_id", ts: str = "processed_at") -> DataFrame:
    """For distinct (key, ts) rows, the key's next greater time ``next_ts``
    (NULL for the last).  A lead over (key, UTC day) finds it within a day;
    the first time of the key's next busy day, taken from one row per
    (key, day), covers the last time of each day."""
    t = times.select(key, ts).distinct().withColumn("day", utc_date(F.col(ts)))
    t = t.withColumn("next_in_day", F.lead(ts).over(Window.partitionBy(key, "day").orderBy(ts)))
    days = t.groupBy(key, "day").agg(F.min(ts).alias("first_ts"))
    days = days.withColumn("next_day_first", F.lead("first_ts").over(Window.partitionBy(key).orderBy("day")))
    return t.join(days.select(key, "day", "next_day_first"), [key, "day"]).select(
        key, ts, F.coalesce("next_in_day", "next_day_first").alias("next_ts")
    )


def method_switch_after_refusal(payments: DataFrame) -> DataFrame:
    """Per (order, method A, method B): how many times a refused attempt with
    method A was followed, at the order's next attempt time, by an attempt
    with a different method B."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    nexts = next_times(facts).where(F.col("next_ts").isNotNull())
    from_counts = (
        facts.where(F.col("refused") & F.col("payment_method").isNotNull())
        .groupBy("order_id", "processed_at", F.col("payment_method").alias("from_method"))
        .agg(F.count(F.lit(1)).alias("fa"))
    )
    to_counts = (
        facts.where(F.col("payment_method").isNotNull())
        .groupBy("order_id", F.col("processed_at").alias("next_ts"), F.col("payment_method").alias("to_method"))
        .agg(F.count(F.lit(1)).alias("fb"))
    )
    pairs = from_counts.join(nexts, ["order_id", "processed_at"]).join(to_counts, ["order_id", "next_ts"])
    return (
        pairs.where(F.col("from_method") != F.col("to_method"))
        .groupBy("order_id", "from_method", "to_method")
        .agg(F.sum(F.col("fa") * F.col("fb")).alias("switches"))
    )


def card_testing_bursts(payments: DataFrame, min_refused: int = 5, window: str = "10 minutes") -> DataFrame:
    """(order, window) pairs with at least ``min_refused`` refused attempts in
    an epoch-aligned window, with the number of distinct methods used."""
    facts = payment_facts(payments).where(
        F.col("order_id").isNotNull() & F.col("processed_at").isNotNull() & F.col("refused")
    )
    per_method = facts.groupBy(
        "order_id", F.window("processed_at", window).alias("w"), "payment_method"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_method.groupBy("order_id", "w")
        .agg(F.sum("n").alias("refused_attempts"), F.count("payment_method").alias("distinct_methods"))
        .where(F.col("refused_attempts") >= min_refused)
        .select(
            "order_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "refused_attempts",
            "distinct_methods",
        )
    )


def hourly_refusal_profile(payments: DataFrame) -> DataFrame:
    """Attempts, known outcomes, refusals and refusal rate per UTC hour of day
    and raw payment method."""
    facts = payment_facts(payments).where(F.col("processed_at").isNotNull())
    return (
        facts.groupBy(utc_hour(F.col("processed_at")).alias("hour"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count("status").alias("known"),
            _n("refused").alias("refused"),
        )
        .withColumn("refusal_rate", F.when(F.col("known") > 0, F.col("refused") / F.col("known")))
    )


def daily_payment_status_counts(payments: DataFrame) -> DataFrame:
    """Attempts per UTC processing day (NULL day for undated rows) split by
    outcome, with legitimately refused attempts."""
    facts = payment_facts(payments)
    return (
        facts.groupBy(utc_date(F.col("processed_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _n("approved").alias("approved"),
            _n("refused").alias("refused"),
            F.count_if(F.col("status").isNull()).alias("unknown"),
            _n("legit_refused").alias("legit_refused"),
        )
    )


def payment_retry_funnel(payments: DataFrame) -> DataFrame:
    """Per order id with a refused dated attempt, what happened from its first
    refusal on: ``first_refused_at``; ``attempts_after`` (dated attempts
    strictly later); ``methods_tried`` (distinct non-NULL methods at or after
    the first refusal); ``last_processed`` and ``final_status`` (the status
    at the last attempt when all rows there agree, else NULL); and
    ``seconds_to_last``.

    Attempts are first reduced to one row per (order, time, method) and the
    first refusal per order, joined with a salted join; the per-order result
    is a second aggregation, so a hot order never meets one task whole."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    first = facts.where("refused").groupBy("order_id").agg(F.min("processed_at").alias("first_refused_at"))
    per_time = facts.groupBy("order_id", "processed_at", "payment_method").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("approved").alias("a"), F.count_if("refused").alias("r")
    )
    later = salted_join(per_time, first, "order_id").where(F.col("processed_at") >= F.col("first_refused_at"))
    per_moment = later.groupBy("order_id", "first_refused_at", "processed_at").agg(
        F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("r").alias("r")
    )
    methods = later.where(F.col("payment_method").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("payment_method").alias("methods_tried")
    )
    per_order = per_moment.groupBy("order_id", "first_refused_at").agg(
        F.sum(F.when(F.col("processed_at") > F.col("first_refused_at"), F.col("n")).otherwise(0)).alias(
            "attempts_after"
        ),
        F.max(F.struct("processed_at", "n", "a", "r")).alias("last"),
    )
    last = F.col("last")
    return per_order.join(methods, "order_id", "left").select(
        "order_id",
        "first_refused_at",
        F.col("attempts_after").cast("bigint").alias("attempts_after"),
        F.coalesce(F.col("methods_tried"), F.lit(0)).cast("bigint").alias("methods_tried"),
        last["processed_at"].alias("last_processed"),
        F.when(last["a"] == last["n"], F.lit(True)).when(last["r"] == last["n"], F.lit(False)).alias("final_status"),
        (F.unix_seconds(last["processed_at"]) - F.unix_seconds(F.col("first_refused_at"))).alias("seconds_to_last"),
    )


def method_recovery_rate(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per payment method of an order's first legitimate refusal (the smallest
    method among attempts at that time, NULL last): orders, orders approved
    strictly later, the recovery rate, and the median seconds to that
    approval (Greenwald-Khanna summary, rank error about 1/``accuracy``)."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    first = (
        facts.where("legit_refused")
        .groupBy("order_id")
        .agg(F.min(F.struct("processed_at", F.col("payment_method").isNull(), "payment_method")).alias("f"))
        .select("order_id", F.col("f.processed_at").alias("refused_at"), F.col("f.payment_method").alias("method"))
    )
    approved = facts.where("approved").groupBy("order_id", "processed_at").agg(F.count(F.lit(1)).alias("n"))
    later = salted_join(approved, first, "order_id").where(F.col("processed_at") > F.col("refused_at"))
    recovered = later.groupBy("order_id").agg(F.min("processed_at").alias("approved_at"))
    per_order = first.join(recovered, "order_id", "left").select(
        "method",
        (F.unix_seconds(F.col("approved_at")) - F.unix_seconds(F.col("refused_at"))).alias("seconds"),
    )
    return per_order.groupBy(F.col("method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("seconds").alias("recovered"),
        (F.count("seconds") / F.count(F.lit(1))).alias("recovery_rate"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("median_seconds_to_recover"),
    )


def attempt_gap_profile(payments: DataFrame) -> DataFrame:
    """Time between consecutive attempts of an order, per (method, next
    method) pair with NULL as a method of its own: pairs of a dated attempt
    and each attempt at the order's next time, with their mean, smallest and
    largest gap in seconds.  Attempts are counted per (order, time, method)
    before pairing, so pairs are products of counts, never row pairs."""
    facts = payment_facts(payments).where(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull())
    nexts = next_times(facts).where(F.col("next_ts").isNotNull())
    from_counts = facts.groupBy("order_id", "processed_at", F.col("payment_method").alias("from_method")).agg(
        F.count(F.lit(1)).alias("fa")
    )
    to_counts = facts.groupBy(
        "order_id", F.col("processed_at").alias("next_ts"), F.col("payment_method").alias("to_method")
    ).agg(F.count(F.lit(1)).alias("fb"))
    pairs = from_counts.join(nexts, ["order_id", "processed_at"]).join(to_counts, ["order_id", "next_ts"])
    weighted = pairs.select(
        "from_method",
        "to_method",
        (F.col("fa") * F.col("fb")).alias("w"),
        (F.unix_seconds(F.col("next_ts")) - F.unix_seconds(F.col("processed_at"))).alias("gap"),
    )
    return weighted.groupBy("from_method", "to_method").agg(
        F.sum("w").alias("pairs"),
        (F.sum(F.col("w") * F.col("gap")) / F.sum("w")).alias("avg_gap_seconds"),
        F.min("gap").alias("min_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
    )
