"""Packing tokenised documents into windows of fixed length by best fit.

Documents longer than a window are cut into full windows and a rest.  All
pieces, longest first, then go to the open window in which they leave the
least space.  Pieces of one length are alike, so where they go follows from
how many there are of each length: at most one number per token of a window,
whatever the size of the corpus.  The driver works out the placements from these
numbers, and every task looks up its own pieces."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.byte_tokens import byte_tokens
from paylens.llm.storage import stored
from paylens.llm.words import utf8

WINDOW_TOKENS = 2048
END_ID = 1


class OpenWindows:
    """Runs of windows with equal space left, under a segment tree over that
    space.  A node of the tree counts the runs below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, space: int, first: int, number: int) -> None:
        if space and number:
            self.runs[space].append((first, number))
            self.change(space, 1)

    def take(self, space: int) -> tuple[int, int]:
        self.change(space, -1)
        return self.runs[space].pop()

    def tightest(self, length: int) -> int | None:
        """The least space of at least ``length`` that an open window has."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves


def placements(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best fit puts ``counts[length]`` pieces of each length.

    A row (length, nth, window, each, offset) says that the nth piece of its
    length (from 0) and those after it go to ``window`` and the ones after that,
    ``each`` to a window, side by side from ``offset`` on."""
    open_windows, opened, rows = OpenWindows(capacity), 0, []
    for length in sorted(counts, reverse=True):
        nth, left = 0, counts[length]
        while left:
            space = open_windows.tightest(length)
            if space is None:
                space, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            else:
                first, number = open_windows.take(space)
            # A window that took a piece is the tightest for the next, while it fits.
            each = space // length
            placed = min(left, each * number)
            filled, rest = divmod(placed, each)
            rows.append((length, nth, first, each, capacity - space))
            open_windows.add(space - each * length, first, filled)
            open_windows.add(space - rest * length, first + filled, int(rest > 0))
            used = filled + (rest > 0)
            open_windows.add(space, first + used, number - used)
            nth, left = nth + placed, left - placed
    return np.array(rows, np.int64).reshape(-1, 5)


def windowed_pieces(documents: DataFrame, tokenizer_file: str, window_tokens: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``window_tokens`` ids: doc_id, start, length, the CRC-32
    of the ids and the document's number of ids.

    A document's ids are those of its text (none for a null or empty one) and
    ``end_id``.  ``nth`` numbers the pieces of each length within their ``task``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = byte_tokens(definition.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(utf8(batch.column("text"))):
                data = tokens.ids(text.decode()).astype("<u4").tobytes() + end
                for at in range(0, len(data), 4 * window_tokens):
                    part = data[at : at + 4 * window_tokens]
                    length = len(part) // 4
                    rows.append(row)
                    pieces.append((at // 4, length, zlib.crc32(part), len(data) // 4, task, seen[length]))
                    seen[length] += 1
            columns = np.array(pieces, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"
    )


def pack_windows(documents: DataFrame, tokenizer_file: str, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Every document's pieces with their window (``sequence_id``) and their
    offset there, without gaps from 0.

    Repeated rows are packed as often as they come, other columns than doc_id and
    text don't matter, and an empty table gives an empty result."""
    pieces = stored(windowed_pieces(documents, tokenizer_file, window_tokens), "window-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    lengths = {row["length"]: row["pieces"] for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = placements(lengths, window_tokens)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    of_length, from_nth, first, each, offset = plan[order].T
    # One sorted key for (length, nth), with room for 2 ** 40 pieces.
    keys = (of_length << 40) + from_nth

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, (length.to_numpy() << 40) + nth.to_numpy(), "right") - 1
        windows, beside = np.divmod(nth.to_numpy() - from_nth[row], each[row])
        return pd.DataFrame({"sequence_id": first[row] + windows, "offset": offset[row] + beside * length.to_numpy()})

    tasks_before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(tasks_before), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
