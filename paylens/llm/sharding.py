"""Splitting rows into shards of equal bytes by ranges of a sort key.

The boundaries are found by counting, not by sampling.  Every pass sums the
exact bytes in ranges of the key and then divides only the ranges in which a
shard should end, until each boundary is near enough.  The rows then move
once, into sorted order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import stored

KEY_BITS = 64
PASS_BITS = 8
TOLERANCE = 0.001
ROW_BITS = 33


def byte_splitters(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The keys at which shards 1, 2, ... start, for ``rows`` of key and size.

    A boundary is settled when the bytes below it miss their share by at most
    ``tolerance`` of a shard, or when its range holds a single row or key.
    Each pass brings at most 256 sums a boundary to the driver, whatever the
    number of rows."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = dict.fromkeys(range(1, shards), 0)
    # Boundary -> the range it lies in (none yet) and the bytes below that range.
    unsettled: dict[int, tuple[int | None, int]] = dict.fromkeys(splitters, (None, 0)) if total else {}
    inside, parent, shift = rows, F.lit(None).cast("long"), KEY_BITS
    while unsettled:
        shift -= PASS_BITS
        counted = inside.groupBy(parent.alias("parent"), F.shiftright("key", shift).alias("range")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
        )
        sums: dict[int | None, list[tuple[int, int, int]]] = {}
        for row in sorted(counted.collect(), key=lambda r: r["range"]):
            sums.setdefault(row["parent"], []).append((row["range"], row["size"], row["rows"]))
        divided = {}
        for boundary, (within, below) in unsettled.items():
            share = total * boundary / shards
            for at, size, count in sums[within]:
                if below + size >= share:
                    break
                below += size
            missing, over = share - below, below + size - share
            splitters[boundary] = (at + (over < missing)) << shift
            if min(missing, over) > tolerance * total / shards and count > 1 and shift:
                divided[boundary] = (at, below)
        unsettled = divided
        parent = F.shiftright("key", shift)
        inside = rows.where(parent.isin(sorted({at for at, _ in unsettled.values()})))
    return [splitters[boundary] for boundary in sorted(splitters)]


def shard_number(key: Column, splitters: list[int], first: int = 0) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by halving."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    if splitters[middle] >= 2 ** (KEY_BITS - 1):
        return shard_number(key, splitters[:middle], first)
    below = shard_number(key, splitters[:middle], first)
    return F.when(key < splitters[middle], below).otherwise(
        shard_number(key, splitters[middle + 1 :], first + middle + 1)
    )


def shard_by_bytes(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` (key, size and more) with their shard, 0 to ``shards`` - 1, and
    slot, the place in the shard's key order, without gaps from 0.

    ``key`` is a long integer.  Rows of one key stay in one shard, so it should
    tell rows apart, as a hash of their ids does.  Null keys count as the
    smallest.  Shards can be empty when there are fewer rows than shards.  Columns
    of ``rows`` that are named shard or slot are replaced."""
    rows = rows.drop("shard", "slot")
    rows = rows.withColumn("key", F.coalesce("key", F.lit(-(2 ** (KEY_BITS - 1)))))
    # A whole row is one column here, so its names can't clash.
    whole = stored(rows.select(F.struct("*").alias("row")), "shard-rows")
    shard = shard_number(F.col("row.key"), byte_splitters(whole.select("row.key", "row.size"), shards, tolerance))
    placed = whole.withColumn("shard", shard.cast("int")).orderBy("shard", "row.key")
    # Consecutive within a task's part of the order; the part's number is in the upper bits.
    placed = stored(placed.withColumn("shard_place", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("shard_place", ROW_BITS)
    runs = placed.groupBy("shard", part.alias("shard_part")).agg(
        F.min("shard_place").alias("first_place"), F.count(F.lit(1)).alias("run_rows")
    )
    before = Window.partitionBy("shard").orderBy("shard_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("run_rows").over(before), F.lit(0)))
    # A row for each part of the order and one more for each shard at most.
    runs = F.broadcast(runs.drop("run_rows"))
    slot = F.col("shard_place") - F.col("first_place") + F.col("before")
    joined = placed.withColumn("shard_part", part).join(runs, ["shard", "shard_part"])
    return joined.select("row.*", "shard", slot.alias("slot"))
