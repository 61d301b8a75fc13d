"""Packing tokenised documents into training sequences of fixed length.

Documents are turned into token ids, and only those longer than a sequence
are cut.  The pieces are dealt by hash into groups of bounded size, and each
group is packed by itself: a best-fit start, then a local search that
exchanges pieces between sequences that are not full until some of them are
empty.  Each group can end with one sequence more than a packing of all
pieces together would need, one in several thousand."""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from paylens.llm.storage import stored
from paylens.llm.words import utf8

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 8192
NEIGHBOURS = 16
TRIALS = 60
CACHED_WORDS = 400_000


# Byte-level vocabularies write each byte as a printable character: printable
# Latin-1 ones as they are, the others in turn from 256 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PLAIN)}


class WordIds(dict):
    """Token ids of lower-case words, as little-endian 32-bit integers.

    The tokenizer ignores case and never joins tokens across white space, so a
    text's ids are those of its words in turn.  Words are kept for reuse: when
    ``CACHED_WORDS`` are, those of them not used again give way to new ones."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}

    def ids(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            # Nothing to normalise or to split: straight to the merges.
            ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(b".,!?")
        if letters != word and letters[-1:].isalpha():
            # Letters and punctuation are always tokens of their own.
            return self[letters] + self[word[len(letters) :]]
        packed = self.older.get(word) or self.ids(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def of_text(self, text: bytes) -> bytes:
        # The tokenizer's special tokens, such as <|endoftext|>, are told by case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The word ids of a tokenizer, kept between the tasks of a Python process."""
    return WordIds(definition)


def tokenized_pieces(
    documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids: doc_id, piece, start, length
    and the CRC-32 of the ids.

    A document's ids are those of its text (none for a null or empty one) and
    ``end_id``.  The tokenizer's definition is read here and sent to the
    tasks, so executors need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition.value)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(utf8(batch.column("text"))):
                data = ids.of_text(text) + end
                for piece, at in enumerate(range(0, len(data), 4 * sequence_tokens)):
                    part = data[at : at + 4 * sequence_tokens]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(columns[0].astype(np.int32)),
                    *map(pa.array, columns[1:]),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves
    the least space.  Bit n of ``spaces`` says that a bin has n tokens left."""
    bins: list[list[int]] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[item]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            to = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, to = capacity, len(bins)
            bins.append([])
        bins[to].append(item)
        if space > size:
            with_space[space - size].append(to)
            spaces |= 1 << (space - size)
    return bins


def best_exchange(giving: list[int], taking: list[int], space: int, lengths: list[int]) -> tuple[int, list[int], list[int]]:
    """The exchange that carries most tokens, at most ``space``, from one bin
    to another: their number and the items that change sides each way.

    It moves one item, or swaps one for one, two for one or one for two.
    Items of equal length are alike, so each length is tried once (twice
    where a pair may hold it twice)."""

    def offers(items: list[int]) -> dict[int, list[int]]:
        by_length: dict[int, list[int]] = {}
        for item in items:
            by_length.setdefault(lengths[item], []).append(item)
        singles = [item for alike in by_length.values() for item in alike[:2]]
        sums = {lengths[a] + lengths[b]: [a, b] for i, a in enumerate(singles) for b in singles[:i]}
        return sums | {lengths[a]: [a] for a in singles}

    given, taken = offers(giving), {0: []} | offers(taking)
    back = np.array(sorted(taken))
    best: tuple[int, list[int], list[int]] = (0, [], [])
    for total, items in given.items():
        # The least that must come back for the rest to fit.
        at = int(np.searchsorted(back, total - space))
        while at < len(back) and total - back[at] > best[0]:
            returned = taken[int(back[at])]
            if len(items) + len(returned) < 4:
                best = (total - int(back[at]), items, returned)
                break
            at += 1
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, neighbours: int = NEIGHBOURS) -> list[list[int]]:
    """Local search: the least filled bin gives tokens to bins at least as
    full, which raises the sum of squared fills, until it is empty or none of
    its ``neighbours`` next fuller bins can gain from it.  The search ends after
    ``TRIALS`` compared pairs a bin at the latest; every state is a valid packing."""
    fills = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((f, n) for n, f in enumerate(fills) if f < capacity)
    settled, trials = 0, TRIALS * len(bins)
    while settled < len(order) - 1 and trials > 0:
        fill, source = order[settled]
        for at in range(settled + 1, min(len(order), settled + 1 + neighbours)):
            target_fill, target = order[at]
            trials -= 1
            moved, given, returned = best_exchange(bins[source], bins[target], capacity - target_fill, lengths)
            if moved:
                bins[source] = [i for i in bins[source] if i not in given] + returned
                bins[target] = [i for i in bins[target] if i not in returned] + given
                del order[at], order[settled]
                changed = [(f, n) for f, n in ((fill - moved, source), (target_fill + moved, target)) if 0 < f < capacity]
                # The change may help bins that were given up before.
                settled = max(0, settled - neighbours)
                order = order[:settled] + sorted(order[settled:] + changed)
                break
        else:
            settled += 1
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Item numbers by sequence, in as few sequences as the search finds."""
    return empty_bins(best_fit(lengths, capacity), lengths, capacity)


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with the sequence each goes
    to and its offset there, without gaps from 0.

    Repeated rows are packed as often as they come.  An empty table gives an
    empty result.  Columns of ``pieces`` that are named sequence_id or offset are
    replaced."""
    pieces = stored(pieces.drop("sequence_id", "offset"), "token-pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack_group(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset = np.zeros((2, len(lengths)), np.int64)
        for number, items in enumerate(pack_lengths(lengths, sequence_tokens)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0] << 32) + number, at
                at += lengths[item]
        return group.assign(sequence_id=sequence, offset=offset)

    group_number = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.groupBy(group_number).applyInPandas(pack_group, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their places in the packed sequences."""
    return pack(tokenized_pieces(documents, tokenizer_file, sequence_tokens), sequence_tokens)
