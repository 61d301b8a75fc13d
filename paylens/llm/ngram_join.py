"""Joining near-duplicate texts by the Jaccard similarity of their shingles.

A text is the set of its runs of five words.  Its parity sketch deals the
shingles' hashes into cells and keeps the XOR of each cell.  A shingle that only
one of two texts has changes one cell, so the number of cells that differ is at
most that of such shingles.  Texts similar enough differ in few cells, and by
the pigeonhole principle two of them have an equal cell even among the few that
are compared: one more than can differ.  Sketches have a size for each band of
text sizes, and a text near the edge of a band gets a sketch for both.

Cells that many texts share, from boilerplate, are compared last, so a common
passage brings no texts together that differ elsewhere.  Whatever shares a cell
is checked with the whole sets.  Equal sets count as one text throughout.

Large groups aren't compared pair by pair.  First, every text is compared with
a few hubs in each of its cells.  Only texts that remain apart are then paired
with each other.  Either way, whole sets are compared only if the parity bits of
the sketches leave it open whether they are similar."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import discard, intermediate_tables, stored
from paylens.llm.words import utf8
from paylens.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
CELLS_PER_SHINGLE = 4
SMALL_TEXT = 64
WIDESPREAD_SHARE = 0.002
WIDESPREAD_TEXTS = 3
LONG_WORD = 64
BYTES_AT_ONCE = 300_000
RECENT_SHINGLES = 3_000_000
PAIRS_AT_ONCE = 500
HUBS = 4
CELLS_BEFORE = 8

# The band is kept in the lowest bits of a cell's hash.
BAND_BITS = 5

MIX = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTES = np.array([2 ** (8 * kept) - 1 for kept in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit integers over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, one text after the other, and where
    each text starts and ends among them.

    Words are read eight bytes at a time, all words at once; only very long ones are
    hashed one by one."""
    data = b" ".join([b"", *texts, b""]).lower()
    space = IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    eight_from = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * MIX
    for at in range(0, LONG_WORD, 8):
        longer = np.flatnonzero(lengths > at)
        kept = LOW_BYTES[np.minimum(lengths[longer] - at, 8)]
        hashes[longer] = mixed(hashes[longer] + (eight_from[starts[longer] + at] & kept))
    for word in np.flatnonzero(lengths > LONG_WORD):
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]])
    return hashes, np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, given by their hashes."""
    combined = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for at in range(width):
        combined = (combined + words[at : at + len(combined)]) * MIX
        combined ^= combined >> np.uint64(29)
    return combined


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles; a text with fewer
    words has one, and one without words none."""
    start = 0
    while start < len(texts):
        end, held = start, 0
        while end < len(texts) and held < BYTES_AT_ONCE:
            held += len(texts[end])
            end += 1
        words, bounds = word_hashes(texts[start:end])
        combined = runs(words, SHINGLE_WORDS)
        for first, last in pairwise(bounds.tolist()):
            if last - first < SHINGLE_WORDS:
                yield runs(words[first:last], last - first) if last > first else np.zeros(0, np.uint64)
                continue
            found = np.sort(combined[first : last - SHINGLE_WORDS + 1])
            yield found[firsts(found)]
        start = end


def firsts(values: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def frequent(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur at least ``least`` times, and how often they do."""
    values = np.sort(values)
    ends = values[least - 1 :]
    often = ends[ends == values[: len(ends)]]
    often = often[firsts(often)]
    return often, np.searchsorted(values, often, "right") - np.searchsorted(values, often)


def most_different(size: int) -> int:
    """The most shingles that only one of two texts has, when one has ``size``
    and the other is at most as much larger as the similarity allows."""
    largest = 100 * size // MIN_PERCENT
    return (100 - MIN_PERCENT) * (size + largest) // (100 + MIN_PERCENT)


def bands(size: int) -> range:
    """The bands that a text of ``size`` shingles and a similar one that is no
    larger may share, told by the smaller one's size."""
    return range((-(-MIN_PERCENT * size // 100)).bit_length() - 1, size.bit_length())


def parity_bits(found: np.ndarray, band: int) -> np.ndarray:
    """For each cell of the sketch whether it has an odd number of shingles."""
    bits = band + CELLS_PER_SHINGLE.bit_length() - 1
    bits = max(bits, SMALL_TEXT.bit_length() + 1)
    counts = np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits)
    return np.packbits(counts & 1).view(np.int64)


def compared_cells(found: np.ndarray, widespread: np.ndarray) -> np.ndarray:
    """Hashes of the sketch cells to compare, for each band that the text and a
    similar one may share.

    Of a text's filled cells at most ``most_different`` change, so any order in
    which both texts take one more than that has a common one.  Cells of
    widespread shingles come last, by the top bit."""
    size = len(found)
    common = np.zeros(size, bool)
    if len(widespread):
        common = widespread[np.minimum(np.searchsorted(widespread, found), len(widespread) - 1)] == found
    results = []
    for band in bands(size):
        if 2**band < SMALL_TEXT:
            # A cell for every shingle: in small texts chance could leave too few filled.
            cells, shared = found, common
        else:
            cell_bits = band + CELLS_PER_SHINGLE.bit_length() - 1
            cell = found >> np.uint64(64 - cell_bits)
            starts = np.flatnonzero(firsts(cell))
            cells = np.bitwise_xor.reduceat(found, starts) + cell[starts] * MIX
            shared = np.logical_and.reduceat(common, starts)
        ranked = mixed(cells + np.uint64(band)) >> np.uint64(1) | shared.astype(np.uint64) << np.uint64(63)
        compared = np.sort(ranked)[: most_different(size) + 1]
        results.append(compared >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
    return np.concatenate(results)


def row_key() -> Column:
    """Tells documents apart: an id may be missing or have several texts."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def text_sets(documents: DataFrame) -> DataFrame:
    """doc_id, row_key, n_shingles and set_id (null without shingles) of every
    row; and widespread, shingles that many texts of a batch have, with their number."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(utf8(batch.column("text"))))
            ids = [xxhash.xxh3_64_intdigest(found.tobytes()) if len(found) else None for found in sets]
            different = list(dict(zip(ids, sets)).values())
            least = max(WIDESPREAD_TEXTS, math.ceil(WIDESPREAD_SHARE * len(different)))
            values, counts = frequent(np.concatenate(different or [np.zeros(0, np.uint64)]), least)
            lists = [None] * len(sets)
            if sets:
                lists[0] = [{"shingle": v, "texts": n} for v, n in zip(values.view(np.int64).tolist(), counts.tolist())]
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("texts", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(ids, pa.uint64()).view(pa.int64()),
                    pa.array(lists, kind),
                ],
                ["doc_id", "row_key", "n_shingles", "set_id", "widespread"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", row_key(), "text").mapInArrow(
        describe, f"doc_id {kind}, row_key long, n_shingles long, set_id long, widespread array<struct<shingle:long,texts:long>>"
    )


def widespread_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles known to be in at least ``WIDESPREAD_SHARE`` of all texts.  Their
    number is at most a text's mean size divided by that share."""
    texts = sets.count()
    found = sets.select(F.explode("widespread").alias("w")).groupBy("w.shingle").agg(F.sum("w.texts").alias("texts"))
    often = found.where(F.col("texts") >= max(WIDESPREAD_TEXTS, WIDESPREAD_SHARE * texts)).select("shingle")
    return np.sort(np.asarray(often.toArrow().column("shingle"), np.int64).view(np.uint64))


def shared_cells(documents: DataFrame, widespread: np.ndarray) -> DataFrame:
    """(cell, set_id, band, size) for every compared cell that different sets have;
    size is the set's number of shingles."""
    known = documents.sparkSession.sparkContext.broadcast(widespread)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies within a task are sketched once.
        seen = set()
        for batch in batches:
            ids, sizes, cells = [], [], []
            for found in shingle_sets(utf8(batch.column("text"))):
                set_id = xxhash.xxh3_64_intdigest(found.tobytes())
                if len(found) and set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    sizes.append(len(found))
                    cells.append(compared_cells(found, known.value))
            offsets = np.cumsum([0, *map(len, cells)])
            values = np.concatenate(cells or [np.zeros(0, np.uint64)]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            columns = [pa.array(ids, pa.uint64()).view(pa.int64()), pa.array(sizes, pa.int32()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "size", "cells"])

    sketches = documents.select("text").mapInArrow(sketch, "set_id long, size int, cells array<long>")
    cells = sketches.select(F.explode("cells").alias("cell"), "set_id", "size")
    same = Window.partitionBy("cell")
    ends = cells.withColumn("least", F.min("set_id").over(same)).withColumn("most", F.max("set_id").over(same))
    band = F.col("cell").bitwiseAND(2**BAND_BITS - 1).alias("band")
    return ends.where("least != most").select("cell", "set_id", band, "size").distinct()


def parity_sketches(texts: DataFrame) -> DataFrame:
    """(set_id, band, size, bits) of every text in each of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for set_id, found in zip(batch.column("set_id").to_pylist(), shingle_sets(utf8(batch.column("text")))):
                rows += [(set_id, band, len(found), parity_bits(found, band)) for band in bands(len(found))]
            kinds = {"set_id": pa.int64(), "band": pa.int64(), "size": pa.int64(), "bits": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[at] for row in rows], kind) for at, kind in enumerate(kinds.values())], list(kinds)
            )

    return texts.mapInArrow(sketch, "set_id long, band long, size long, bits array<long>")


def sizes_fit(one: str, other: str) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * MIN_PERCENT


def maybe_similar() -> Column:
    """Whether the sketches of rows x and y leave it open that the texts are
    similar enough."""
    differing = F.aggregate(
        F.zip_with("x.bits", "y.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    sizes = F.col("x.size") + F.col("y.size")
    return sizes_fit("x.size", "y.size") & (differing * (100 + MIN_PERCENT) <= sizes * (100 - MIN_PERCENT))


def pairs_with_hubs(cells: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of every text and the hubs of its cells that may be similar.

    A cell's hubs are the first of its texts in ``HUBS`` different orders."""
    own = F.struct("set_id", "size").alias("own")
    orders = [F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), own))["own"] for turn in range(HUBS)]
    hubs = cells.groupBy("cell").agg(F.array_distinct(F.array(*orders)).alias("hubs"))
    met = cells.join(hubs, "cell").select("set_id", "size", "band", F.explode("hubs").alias("hub"))
    met = met.where((F.col("set_id") != F.col("hub.set_id")) & sizes_fit("size", "hub.size"))
    ends = F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")
    pairs = stored(met.select(*ends, "band").distinct(), "pairs-met")
    one = pairs.alias("p").join(sketches.alias("x"), (F.col("p.a") == F.col("x.set_id")) & (F.col("p.band") == F.col("x.band")))
    both = one.join(
        sketches.alias("y"),
        (F.col("p.b") == F.col("y.set_id")) & (F.col("p.band") == F.col("y.band")) & maybe_similar(),
    )
    return both.select("a", "b").distinct()


def pairs_apart(cells: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts in different ``groups`` that share a cell and may be
    similar.

    Similar texts share many cells.  A pair is left out at a cell if the texts
    share one of the few before it too, so it is always made at their first."""
    group = F.coalesce("component", "set_id").alias("group")
    apart = cells.join(groups, cells["set_id"] == groups["node"], "left").select("cell", "set_id", "band", group)
    several = apart.groupBy("cell").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    before = Window.partitionBy("set_id", "band").orderBy("cell").rowsBetween(-CELLS_BEFORE, -1)
    apart = apart.join(several.select("cell"), "cell").withColumn("before", F.collect_list("cell").over(before))
    apart = stored(apart.join(sketches, ["set_id", "band"]), "cells-apart")
    pairs = apart.alias("x").join(
        apart.alias("y"),
        (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.set_id") < F.col("y.set_id"))
        & (F.col("x.group") != F.col("y.group"))
        & maybe_similar()
        & ~F.arrays_overlap("x.before", "y.before"),
    )
    return pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b), set_ids, whose sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent, held = {}, 0
        for batch in batches:
            for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                if held > RECENT_SHINGLES:
                    recent, held = {}, 0
                # A text mostly has several pairs in a row.
                a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
                texts = dict(zip(a + b, utf8(part.column("one")) + utf8(part.column("other"))))
                new = {set_id: text for set_id, text in texts.items() if set_id not in recent}
                for set_id, found in zip(new, shingle_sets(list(new.values()))):
                    recent[set_id] = found
                    held += len(found)
                links = []
                for one, other in zip(map(recent.get, a), map(recent.get, b)):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    links.append(100 * common >= MIN_PERCENT * (len(one) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    one = texts.select(F.col("set_id").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("set_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of set_ids that connect all similar sets."""
    cells = stored(shared_cells(documents, widespread_shingles(sets)), "shared-cells")
    wanted = sets.join(cells.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    # Repeated rows share the key, so they meet in one task already.
    texts = documents.select(row_key(), "text").join(wanted, "row_key").dropDuplicates(["row_key"])
    texts = stored(texts.select("set_id", "text"), "compared-texts")

    sketches = stored(parity_sketches(texts), "parity-sketches")
    near_hubs = stored(similar(stored(pairs_with_hubs(cells, sketches), "hub-pairs"), texts), "links")
    groups = stored(connected_components(near_hubs), "groups")
    with intermediate_tables(documents.sparkSession):
        apart = stored(pairs_apart(cells.drop("size"), groups, sketches), "pairs-apart")
    discard(cells, sketches, groups)
    return near_hubs.union(stored(similar(apart, texts), "links"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``documents``
    (doc_id, text): the smallest doc_id that it is linked with, directly or by
    other documents.

    Case and white space don't matter.  Texts without words and null texts are
    linked with nothing."""
    sets = stored(text_sets(documents), "text-sets")
    with intermediate_tables(documents.sparkSession):
        groups = stored(connected_components(links(documents, sets)), "linked-groups")
    grouped = sets.join(groups, sets["set_id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "set_id"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
