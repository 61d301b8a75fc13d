"""The full history of every order as dated versions.

Each landing day of an order id gives one row.  A version starts on the first
day and wherever the contents differ from the day before, and ends where the
next one starts, so the orders as they stood on any day can be read back.  The
window over an order's days holds one row per day, however many rows an id has.

The rows are spread by order id over as many tasks as their number asks for, and
sorted there once, so a task's memory doesn't grow with the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens.functions import landing_day, utc_month
from paylens.operators import report
from paylens.operators.skew import DEFAULT_FANOUT, SALT, tasks_for
from paylens.operators.versions import DATA_COLUMNS

# Order rows that one task sorts; about 40 MB.
ROWS_PER_TASK = 100_000


def _rows_by_day(orders: DataFrame) -> DataFrame:
    """The row that counts for each non-NULL order id and landing day, with all days
    of an id in one task.  Where an id has very many rows, those of each day are first
    reduced in parts, by their position in the input."""
    keyed = orders.where(F.col(S.ORDER_ID).isNotNull())
    tasks, hot = tasks_for(keyed, S.ORDER_ID, ROWS_PER_TASK)
    day = landing_day(F.col(S.SOURCE_FILE)).alias("day")
    rows = keyed.select(S.ORDER_ID, day, F.struct(S.SOURCE_FILE, F.struct(*DATA_COLUMNS).alias("contents")).alias("row"))
    latest = F.max("row").alias("row")
    if hot:
        parts = rows.withColumn(SALT, F.pmod(F.monotonically_increasing_id(), F.lit(DEFAULT_FANOUT)))
        rows = parts.repartition(tasks, S.ORDER_ID, "day", SALT).groupBy(S.ORDER_ID, "day", SALT).agg(latest).drop(SALT)
    return rows.repartition(tasks, S.ORDER_ID).groupBy(S.ORDER_ID, "day").agg(latest)


def order_version_history(orders: DataFrame) -> DataFrame:
    """The versions of every non-NULL order id: the seven feed columns, ``version``
    from 1, ``valid_from`` and ``valid_to`` (the day the next version starts, NULL
    for the last).

    Of a day's rows counts the one that ``current_orders`` would choose.  NULL
    equals NULL; contents that return after a change are a new version."""
    per_day = _rows_by_day(orders).select(S.ORDER_ID, "day", "row.contents")
    by_day = Window.partitionBy(S.ORDER_ID).orderBy("day")
    changed = F.row_number().over(by_day) == 1
    changed |= ~F.col("contents").eqNullSafe(F.lag("contents").over(by_day))
    starts = per_day.withColumn("changed", changed).where("changed")
    return starts.select(
        S.ORDER_ID,
        *[F.col(f"contents.{name}").alias(name) for name in DATA_COLUMNS],
        F.row_number().over(by_day).alias("version"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
    )


def orders_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The orders as they stood at the end of ``day``: the feed columns of the
    version that was valid then.  A report built on them is the one of that day."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return history.where(valid).select(*S.ORDER_FEED_COLUMNS)


def report_month_ends(orders: DataFrame, payments: DataFrame, year: int = report.DEFAULT_REPORT_YEAR) -> DataFrame:
    """The refused-but-legitimate report's figures per order month, as they stood at
    every month's end: report rows (``pairs``), ``orders`` and their ``value``.

    An order counts at a cut-off as the version that was valid then, a payment from
    the cut-off after it landed.  Payments are first counted per order and month, so
    very many attempts on one order meet its versions as one row.  Only then are the
    versions repeated for every cut-off, and summed up at once."""
    month_end = F.last_day(landing_day(F.col(S.SOURCE_FILE))).alias("cutoff")
    landed = orders.select(month_end).union(payments.select(month_end)).where("cutoff is not null").distinct()
    # One date for each month that the feeds cover.
    cutoffs = F.array(*[F.lit(row["cutoff"]) for row in landed.collect()]).cast("array<date>")

    versions = order_version_history(orders)
    dated = report.year_orders(versions, year, "valid_from", "valid_to")
    refused = (
        report.qualifying_payments(payments, S.SOURCE_FILE)
        .groupBy(S.C_ORDER_ID, month_end.alias("landed_by"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(S.C_ORDER_ID)
        .agg(F.min("landed_by").alias("first"), F.collect_list(F.struct("landed_by", "n")).alias("refused"))
    )
    valid = F.filter(
        cutoffs,
        lambda c: (c >= F.col("valid_from")) & (F.col("valid_to").isNull() | (c < F.col("valid_to"))) & (c >= F.col("first")),
    )
    standing = dated.join(refused, S.C_ORDER_ID).select(
        utc_month(F.col(S.C_ORDER_DATE)).alias("order_month"), S.C_ORDER_TOTAL, "refused", F.explode(valid).alias("cutoff")
    )
    by_then = F.filter("refused", lambda month: month["landed_by"] <= F.col("cutoff"))
    n = F.aggregate(by_then, F.lit(0).cast("bigint"), lambda total, month: total + month["n"])
    return standing.withColumn("n", n).groupBy("cutoff", "order_month").agg(
        F.sum("n").alias("pairs"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(S.C_ORDER_TOTAL).cast(S.MONEY_SUM).alias("value"),
    )
