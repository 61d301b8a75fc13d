"""Links between the tokens that two tokenizers make of the same text.

A token covers bytes, and as a matrix of tokens by bytes that holds a 1 for each
covered byte, the tokens A times the transposed tokens B give the number of bytes
that each pair has in common.  Where tokens of both sides end together, they cut the
text into groups; tokens by groups, multiplied in the same way, pair the tokens of
a group.  The matrices are kept in compressed rows, and a product goes through them
row by row.

The pairs of token ids that are linked are counted over the whole corpus, to tell a
token's usual partner from a chance one.  Documents are read in blocks of bounded size;
each block gets back the counts of its own pairs, so no task holds those of all."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.byte_tokens import ByteTokens
from paylens.llm.storage import stored
from paylens.llm.words import utf8

BLOCK_LINKS = 2_000_000
PORTION_BYTES = 1_000_000


class Rows(NamedTuple):
    """A matrix of zeros and ones: row i has its ones in
    ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def incidence(sizes: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of ``sizes`` bytes side by side."""
    starts = starts_of(sizes)
    return Rows(starts, np.arange(starts[-1]))


def transposed(matrix: Rows, width: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    return Rows(starts_of(np.bincount(matrix.columns, minlength=width)), rows[order])


def row_terms(left: Rows, right: Rows) -> np.ndarray:
    """How many terms add up to each row of the product.  That is the number of its
    entries too, if no two terms fall on the same one."""
    return np.diff(starts_of(np.diff(right.starts)[left.columns])[left.starts])


def product(left: Rows, right: Rows, step: int = PORTION_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The product's rows, columns and values, for about ``step`` terms at a time.

    Row i adds up the rows of ``right`` that row i of ``left`` has ones for."""
    fan = np.diff(right.starts)
    terms = starts_of(row_terms(left, right))
    at, end = 0, len(left.starts) - 1
    while at < end:
        to = min(end, max(at + 1, int(np.searchsorted(terms, terms[at] + step, "right")) - 1))
        ones = slice(left.starts[at], left.starts[to])
        middle = left.columns[ones]
        each = fan[middle]
        row = np.repeat(np.repeat(np.arange(at, to), np.diff(left.starts[at : to + 1])), each)
        place = np.arange(len(row)) + np.repeat(right.starts[middle] - starts_of(each)[:-1], each)
        keys = row << 32 | right.columns[place]
        keys.sort(kind="stable")
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys))
        at = to


def overlap_links(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens A and B of every pair with a common byte."""
    by_byte = transposed(incidence(sizes_b), int(sizes_b.sum()))
    parts = [part[:2] for part in product(incidence(sizes_a), by_byte)]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(a for a, _ in parts)]), np.concatenate([none, *(b for _, b in parts)])


def groups_of(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token's group, for both sides."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)


def by_group(groups_a: np.ndarray, groups_b: np.ndarray) -> tuple[Rows, Rows]:
    """Tokens A by groups and groups by tokens B; their product links the tokens of
    a group with each other."""
    left, right = (Rows(np.arange(len(groups) + 1), groups) for groups in (groups_a, groups_b))
    return left, transposed(right, int(groups_b.max(initial=-1)) + 1)


class TokenPair:
    """Two tokenizers: a byte-level vocabulary (A) and a SentencePiece model (B),
    which puts a space before the text.  A gets that space too."""

    def __init__(self, definition: str, model: bytes):
        self.a = ByteTokens(definition, plain=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(len(self.b))]
        self.tokens_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t))) for t in (self.a.tokens, self.tokens_b))
        names_a, names_b = (list(map(str, range(len(t)))) for t in (self.a.tokens, self.tokens_b))
        # Every id with each mark that can follow it.
        self.names = [name + mark for mark in ",|" for name in names_a] + [name + mark for mark in ",;" for name in names_b]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids on both sides; none for an empty text, or for one that B changes."""
        b = self.b.encode(text) if text else []
        if not b or b"".join(map(self.tokens_b.__getitem__, b)) != b" " + text.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.a.ids(" " + text).astype(np.int64), np.array(b, np.int64)

    def written(self, a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, in order."""
        count_a, count_b = len(self.a.tokens), len(self.tokens_b)
        last_a, last_b = (np.diff(groups, append=-1) != 0 for groups in (groups_a, groups_b))
        names = np.concatenate([a + last_a * count_a, 2 * count_a + b + last_b * count_b])
        order = np.argsort(np.concatenate([2 * groups_a, 2 * groups_b + 1]), kind="stable")
        return "".join(map(self.names.__getitem__, names[order].tolist()))[:-1]


@lru_cache(maxsize=1)
def token_pair(definition: str, model: bytes) -> TokenPair:
    """The tokenizers, kept between the tasks of a Python process."""
    return TokenPair(definition, model)


class Block:
    """Documents whose links are counted together."""

    def __init__(self, number: int):
        self.number, self.rows, self.texts, self.waiting, self.links = number, [], [], 0, 0
        self.documents, self.pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def add(self, tokens: TokenPair, doc_id: object, text: bytes) -> None:
        self.texts.append((doc_id, *tokens.ids(text.decode())))
        self.waiting += len(text)
        if self.waiting >= PORTION_BYTES:
            self.link(tokens)

    def link(self, tokens: TokenPair) -> None:
        """Links the tokens of the waiting texts.  The texts lie one after the
        other, so no link leads from one to the next."""
        none = np.zeros(0, np.int64)
        a, b = (np.concatenate([none, *(text[side] for text in self.texts)]) for side in (1, 2))
        sizes_a, sizes_b = tokens.sizes_a[a], tokens.sizes_b[b]
        at_a, at_b = overlap_links(sizes_a, sizes_b)
        groups_a, groups_b = groups_of(sizes_a, sizes_b)
        # A long group has very many links, so they are counted, not made.
        shared = row_terms(*by_group(groups_a, groups_b))
        ends_a, ends_b = (np.cumsum([0, *(len(text[side]) for text in self.texts)]) for side in (1, 2))
        links = np.searchsorted(at_a, ends_a)
        for n, (doc_id, of_a, of_b) in enumerate(self.texts):
            in_a, in_b = slice(*ends_a[n : n + 2]), slice(*ends_b[n : n + 2])
            groups = int(groups_a[in_a][-1] - groups_a[in_a][0] + 1) if len(of_a) else 0
            written = tokens.written(of_a, of_b, groups_a[in_a], groups_b[in_b]) if len(of_a) else ""
            found = int(links[n + 1] - links[n])
            self.rows.append((doc_id, len(of_a), len(of_b), groups, found, int(shared[in_a].sum()), written))
        first = len(self.rows) - len(self.texts)
        self.documents.append(np.repeat(np.arange(first, len(self.rows)), np.diff(links)))
        self.pairs.append(a[at_a] << 32 | b[at_b])
        self.links += len(at_a)
        self.texts, self.waiting = [], 0

    def finished(self, tokens: TokenPair, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The documents, each with the numbers of its pairs and how often it has
        them, then a row with the pairs and how many documents have them."""
        self.link(tokens)
        pairs, number = np.unique(np.concatenate(self.pairs), return_inverse=True)
        own, times = np.unique(np.concatenate(self.documents) << 32 | number, return_counts=True)
        bounds = np.searchsorted(own >> 32, np.arange(len(self.rows) + 1))
        own = (own & 0xFFFFFFFF).astype(np.int32)
        packed = [
            pa.compress(own[at:to].tobytes() + times[at:to].astype(np.int32).tobytes(), codec="zstd", asbytes=True)
            for at, to in zip(bounds[:-1], bounds[1:])
        ]
        for at in range(0, len(self.rows), 1000):
            columns = [*zip(*self.rows[at : at + 1000]), np.diff(bounds)[at : at + 1000], packed[at : at + 1000]]
            rows = len(columns[-1])
            values = [pa.array(column, field.type) for column, field in zip(columns, schema)]
            rest = [pa.array([self.number] * rows, pa.int64()), *(pa.nulls(rows, field.type) for field in list(schema)[-2:])]
            yield pa.RecordBatch.from_arrays([*values, *rest], schema=schema)
        last = [self.number, pairs, np.bincount(own, minlength=len(pairs))]
        empty = [pa.nulls(1, field.type) for field in list(schema)[:-3]]
        yield pa.RecordBatch.from_arrays(
            [*empty, *(pa.array([value], field.type) for value, field in zip(last, list(schema)[-3:]))], schema=schema
        )


COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_group_links long"
LINKED = f"{COUNTS}, groups string, n_pairs long, pairs binary, block long, block_pairs array<long>, block_documents array<long>"


def linked_blocks(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """A row for each document (doc_id, text), with its groups of tokens written
    out, and one for each block of documents, with the id pairs linked there."""
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = documents.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pair(*files.value)
        block, schema = Block(TaskContext.get().partitionId() << 24), None
        for batch in batches:
            longs = pa.list_(pa.int64())
            schema = schema or pa.schema(
                [
                    batch.schema.field("doc_id"),
                    *((name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links", "n_group_links")),
                    *(("groups", pa.string()), ("n_pairs", pa.int64()), ("pairs", pa.binary())),
                    *(("block", pa.int64()), ("block_pairs", longs), ("block_documents", longs)),
                ]
            )
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                block.add(tokens, doc_id, text)
                if block.links >= BLOCK_LINKS:
                    yield from block.finished(tokens, schema)
                    block = Block(block.number + 1)
        if schema:
            yield from block.finished(tokens, schema)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, {LINKED}")


def link_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its numbers of tokens A and B, of
    groups, of links between overlapping tokens (n_links) and between tokens of
    a group (n_group_links), and the SHA-256 of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.

    A pair of ids counts once for each document that links it.  n_best is the number of
    links whose pair has the highest count of all pairs with its id of A, and
    count_sum adds up the counts over all links.  A null or empty text, and one that the
    SentencePiece model changes, has no tokens; its figures are 0 and its
    digest is empty.  Repeated rows count as often as they come."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rows = linked_blocks(documents, byte_file, piece_file).withColumn("groups_sha256", digest).drop("groups")
    rows = stored(rows, "token-links")
    of_blocks = rows.where("block_pairs is not null").select(
        F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("block_pairs", "block_documents")).alias("number", "pair")
    )
    of_blocks = of_blocks.select("of_block", "number", F.col("pair.block_pairs").alias("pair"), F.col("pair.block_documents").alias("n"))
    counts = stored(of_blocks.groupBy("pair").agg(F.sum("n").alias("documents")), "pair-counts")
    id_a = F.shiftright("pair", 32)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("highest"))
    judged = counts.withColumn("id_a", id_a).join(highest, "id_a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    values = of_blocks.drop("n").join(judged, "pair").select("of_block", "number", "documents", "best")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", "groups_sha256"]

    def add_up(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("number")
        documents, best = values["documents"].to_numpy(), values["best"].to_numpy()
        sums = np.zeros((2, len(block)), np.int64)
        for n, (size, packed) in enumerate(zip(block["n_pairs"], block["pairs"])):
            pairs, times = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.int32).reshape(2, -1)
            sums[:, n] = times[best[pairs]].sum(), (times * documents[pairs]).sum()
        return block[names].assign(n_best=sums[0], count_sum=sums[1])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = rows.where("block_pairs is null").select("block", *names, "n_pairs", "pairs")
    return texts.groupBy("block").cogroup(values.groupBy("of_block")).applyInPandas(
        add_up, f"doc_id {kind}, {COUNTS}, groups_sha256 string, n_best long, count_sum long"
    )
