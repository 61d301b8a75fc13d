"""Mixing sources so that each gives a chosen share of all tokens.

Which documents of a source are taken follows from a hash of their ids: those
below a threshold.  The threshold is found without sorting.  Sizes are summed
by source and range of hashes, the range in which a source's budget runs out
is found, and only that range is divided further.  A larger budget only
raises the threshold, so a larger mix holds every smaller one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import stored

MAX_REPEATS = 3
HASH_BITS = 60
LEVEL_BITS = 12


def token_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's target.

    The targets share the total size by weight.  None exceeds ``max_repeats``
    times its source's size; what that leaves over goes to the others by
    weight.  In the end every target is the smaller of its limit and weight
    times one common level.  Sources are tried as the last one below its
    limit, in the order in which they would reach it.

    The table has a row for each weight that somebody chose, so one task can
    put it in order."""
    limit = F.lit(max_repeats) * F.col("source_size").cast("double")
    ahead = Window.orderBy("reached_at", "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))
    )
    tried = sources.withColumn("limit", limit).withColumn("reached_at", F.col("limit") / F.col("weight"))
    tried = tried.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("reached_at"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return tried.withColumn("target", target).drop("limit", "reached_at", "level")


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its rows come nearest to its budget.

    ``rows`` has source, size and hash (0 to 2**60 - 1), ``budgets`` source and
    budget.  Each level divides the range where the budget runs out by 4096.
    It ends when these ranges hold a row each, or equal hashes, which can't be
    divided."""
    edge = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("range"))
    edge = edge.withColumns({"range_size": F.lit(0).cast("long"), "range_rows": F.lit(2).cast("long")})
    shift = HASH_BITS
    while shift:
        inside = rows.alias("r").join(
            edge.alias("e"),
            F.col("r.source").eqNullSafe(F.col("e.source")) & (F.shiftright("r.hash", shift) == F.col("e.range")),
        )
        shift -= LEVEL_BITS
        sums = inside.groupBy("e.source", "e.left", F.shiftright("r.hash", shift).alias("range")).agg(
            F.sum("r.size").alias("range_size"), F.count(F.lit(1)).alias("range_rows")
        )
        before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("left", F.col("left") - F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        # The last range that starts within the budget is where it runs out.
        last = F.max("range").over(Window.partitionBy("source"))
        edge = stored(sums.where("left >= 0").withColumn("last", last).where("range = last").drop("last"), "mix-ranges")
        if edge.agg(F.max("range_rows")).first()[0] in (None, 1):
            break
    takes_range = (F.col("left") * 2 > F.col("range_size")).cast("long")
    return edge.select("source", F.shiftleft(F.col("range") + takes_range, shift).alias("threshold"))


def mix(documents: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``documents`` (doc_id, source, size and more) with source_size, target
    and copies: how often the mix takes each document, 0 to ``max_repeats``.

    ``weights`` has a positive weight for each source; a null source is one of
    its own, and documents whose source has no weight are left out.  A source
    whose target is above its size is taken whole as often as it fits, and its
    documents below the threshold once more.  Rows with equal doc_id are taken
    alike.  The choice depends only on the ids, sizes and weights."""
    position = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)
    rows = stored(documents.select("source", F.col("size").cast("long"), position.alias("hash")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = F.col("s.source").eqNullSafe(F.col("w.source"))
    weighted = sizes.alias("s").join(weights.alias("w"), same).select("s.source", "source_size", "weight")
    whole = F.coalesce(F.least(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(max_repeats)), F.lit(0))
    targets = token_targets(weighted, max_repeats).withColumn("whole", whole.cast("int"))
    targets = stored(targets, "mix-targets")
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    thresholds = hash_thresholds(rows, budgets.where("budget > 0"))
    chosen = targets.alias("t").join(thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")), "left")
    found = {"mix_source": "t.source", "mix_size": "source_size", "mix_target": "target", "mix_whole": "whole"}
    found = [F.col(column).alias(name) for name, column in found.items()]
    chosen = stored(chosen.select(*found, F.col("threshold").alias("mix_threshold")), "mix-choice")
    extra = F.coalesce((F.col("position") < F.col("mix_threshold")).cast("int"), F.lit(0))
    # A whole document is one column here, so its names can't clash.
    whole_rows = documents.select(F.struct("*").alias("document"), "source", position.alias("position"))
    taken = whole_rows.join(chosen, F.col("source").eqNullSafe(F.col("mix_source")))
    return taken.select(
        *(F.col("document")[c].alias(c) for c in documents.columns if c not in ("source_size", "target", "copies")),
        F.col("mix_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_whole") + extra).alias("copies"),
    )
