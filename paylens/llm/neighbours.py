"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and turned by several learned rotations; the signs of the
results are their codes.  A block of vectors keeps its codes cut into 16-bit
parts, with an index for each part.  If two codes differ in at most r bits, one
of their m parts differs in at most r // m bits, so probing every part's index
that far finds all codes within the radius.  Their vectors are then compared
exactly.

How far to search follows from the nearest vectors seen first: the sample that
teaches the rotations also shows how many bits differ at which distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 10
SAMPLE_VECTORS = 4096
CODE_BITS = 256
PART_BITS = 16
TURNS = 10
SPREADS = 2.0
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096


@dataclass
class Codes:
    """Rotations, and the bits that differ as ``slope * distance + base``."""

    centre: np.ndarray
    rotations: np.ndarray
    slope: float = 0.0
    base: float = float(CODE_BITS)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The codes' 16-bit parts, a column each."""
        return np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1).view(np.uint16)


def differing_bits(parts: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(parts ^ code).sum(axis=1, dtype=np.int32)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def learn_codes(sample: np.ndarray, seed: int = 7) -> Codes:
    """Rotations that bring the sample's vectors near the corners of a cube,
    each from another start, until there are enough bits."""
    random, size = np.random.default_rng(seed), sample.shape[1]
    centre = sample.mean(axis=0)
    centred, rotations = sample - centre, []
    for _ in range(-(-CODE_BITS // size)):
        turned, _ = np.linalg.qr(random.normal(size=(size, size)))
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turned))
            turned = left @ right
        rotations.append(turned)
    codes = Codes(centre, np.hstack(rotations)[:, :CODE_BITS])
    parts = codes.parts(sample)
    near, bits = [], []
    for at in range(0, len(sample), max(1, len(sample) // 200)):
        far = distances(sample, sample[at])
        nearest = np.argsort(far, kind="stable")[1 : 5 * NEAREST]
        near.append(far[nearest])
        bits.append(differing_bits(parts[nearest], parts[at]))
    near, bits = np.concatenate(near), np.concatenate(bits)
    if np.ptp(near) > 1e-9 if len(near) else False:
        slope, base = np.polyfit(near, bits, 1)
        codes.slope, codes.base = slope, base + SPREADS * np.std(bits - slope * near - base)
    return codes


class PartIndexes:
    """A block of codes, findable by each of their parts."""

    def __init__(self, parts: np.ndarray):
        self.parts = parts
        self.indexes = []
        for column in parts.T:
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            self.indexes.append((values, order, np.diff(np.r_[starts, len(order)])))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The places of all codes that differ in at most ``radius`` bits."""
        found = np.zeros(len(self.parts), bool)
        for (values, order, lengths), part in zip(self.indexes, code):
            probed = np.bitwise_count(values ^ part) <= radius // len(code)
            found[order[np.repeat(probed, lengths)]] = True
        places = np.flatnonzero(found)
        return places[differing_bits(self.parts[places], code) <= radius]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, codes: Codes, nearest: int):
    """(query_id, vec_id, score) of each query's nearest vectors in a block."""
    indexes, results = PartIndexes(codes.parts(vectors)), []
    first_radius = 0
    for query_id, query, code in zip(query_ids, queries, codes.parts(queries)):
        others = len(ids) - np.count_nonzero(ids == query_id)
        radius = max(0, first_radius - PART_BITS)
        while True:
            places = indexes.within(code, radius)
            places = places[ids[places] != query_id]
            if len(places) >= min(nearest, others):
                break
            radius += PART_BITS // 2
        first_radius = radius
        far = distances(vectors[places], query)
        if len(far):
            edge = np.sort(far)[min(nearest, len(far)) - 1]
            wider = int(np.ceil(codes.slope * edge + codes.base))
            if wider > radius:
                places = indexes.within(code, min(wider, CODE_BITS))
                places = places[ids[places] != query_id]
                far = distances(vectors[places], query)
        best = np.lexsort((ids[places], far))[:nearest]
        results += [(query_id, ids[places[at]], far[at]) for at in best]
    return results


def usable(vector: Column) -> Column:
    """Whether a vector is there, complete, finite and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """Each query's nearest vectors: query_id, rank from 1, vec_id and score,
    the Euclidean distance; equal distances by vec_id.

    Both tables have vec_id and embedding.  A query isn't its own neighbour.
    Vectors that are null, zero, incomplete or not finite take no part, nor do
    those of another length than most (the shorter one in a tie), and repeated ids
    count once.  Blocks of queries meet blocks of vectors; what
    leaves a block is its nearest few.  The codes are learned from at most
    ``SAMPLE_VECTORS`` vectors, those whose ids have the smallest hashes."""

    def cleaned(rows: DataFrame) -> DataFrame:
        double = F.col("embedding").cast("array<double>").alias("embedding")
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]).select("vec_id", double)

    vectors, queries = cleaned(vectors), cleaned(queries)
    length = F.size("embedding")
    lengths = vectors.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = vectors.where(length == lengths["length"]), queries.where(length == lengths["length"])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()["embedding"]
    schema = "query_id long, vec_id long, score double"
    codes = learn_codes(np.stack(sample))
    blocks = -(-lengths["count"] // BLOCK_VECTORS)
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            found = search_block(
                block["vec_id"].to_numpy(), np.stack(block["embedding"]),
                asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), codes, nearest,
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), every)

    left = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = left.cogroup(right).applyInPandas(search, schema)
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
