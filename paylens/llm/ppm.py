"""Scoring texts by prediction by partial matching.

The model is a trie of byte contexts.  It predicts each byte from up to five
bytes before it; where these were never followed by the byte, it escapes to a
shorter context and rules out the bytes that the longer one knows.  Contexts
run on over the spaces between words, so the order of the words counts.

The documents are read once, in blocks with a bounded number of words and of
grams, which are bytes with their contexts.  A document becomes its token
numbers.  The counts of words and grams are added up over all blocks, Spark works
out every needed prediction, and each block gets back those of its own grams.
No task ever holds the whole trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import discard, intermediate_tables, stored
from paylens.llm.words import utf8

CONTEXT_BYTES = 5
BLOCK_WORDS = 400_000
BLOCK_TOKENS = 8_000_000
BLOCK_GRAMS = 6_000_000
PIECE_BYTES = 2_000_000
END = b"\n"
# What the first byte of a text has before it.
START = END * (CONTEXT_BYTES - 1) + b" "
SMOOTHING = 0.1

DOCUMENT_FIELDS = "doc_id {kind}, held_out boolean, n_tokens long, tokens binary"
BLOCK_FIELDS = "block long, vocabulary string, counts array<long>, grams array<long>, gram_counts array<long>"


class Numbers(dict):
    """Numbers words in the order in which they come; the end has 0."""

    def __init__(self) -> None:
        self[END] = 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def byte_grams(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Every byte of the texts with the five before it, as one integer each, in
    order and some at a time.  A text is its words with a space after each, and
    an end.

    The integer's lowest byte is the byte itself; above are its context and a 1."""
    joined = b"".join(START + text for text in texts)
    for at in range(0, len(joined) - CONTEXT_BYTES, PIECE_BYTES):
        piece = np.frombuffer(joined[at : at + PIECE_BYTES + CONTEXT_BYTES], np.uint8).astype(np.int64)
        grams = np.full(len(piece) - CONTEXT_BYTES, 1 << 8 * (CONTEXT_BYTES + 1))
        for back in range(CONTEXT_BYTES + 1):
            grams |= piece[CONTEXT_BYTES - back : len(piece) - back] << 8 * back
        # Whatever follows an end belongs to the start of the next text.
        yield grams[grams >> 8 & 255 != END[0]]


class GramCounts:
    """The different grams of a block's texts, and how often those that aren't
    held out have them."""

    def __init__(self) -> None:
        self.waiting: dict[bool, list[bytes]] = {False: [], True: []}
        self.sizes = {False: 0, True: 0}
        self.grams, self.counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.held = 0

    def add(self, text: bytes, held_out: bool) -> None:
        self.waiting[held_out].append(text)
        self.sizes[held_out] += len(text)
        if self.sizes[held_out] >= PIECE_BYTES:
            self.count(held_out)

    def count(self, held_out: bool) -> None:
        for grams in byte_grams(self.waiting[held_out]):
            different, counts = np.unique(grams, return_counts=True)
            self.grams.append(different)
            self.counts.append(counts * (not held_out))
            self.held += len(different)
        self.waiting[held_out], self.sizes[held_out] = [], 0
        if self.held >= BLOCK_GRAMS:
            self.merge()

    def merge(self) -> None:
        different, place = np.unique(np.concatenate(self.grams), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate(self.counts), minlength=len(different))
        self.grams, self.counts, self.held = [different], [counts.astype(np.int64)], len(different)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.count(False)
        self.count(True)
        self.merge()
        return self.grams[0], self.counts[0]


def read_blocks(documents: DataFrame) -> DataFrame:
    """A row for each document (doc_id, held_out, text) with its token numbers,
    and one for each block with its vocabulary and the counts in documents that
    aren't held out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 24
        block, numbers, learned, total, seen = first, Numbers(), [np.zeros(0, np.int32)], 0, GramCounts()
        schema = None

        def finished() -> pa.RecordBatch:
            words = list(numbers)
            counts = np.bincount(np.concatenate(learned), minlength=len(words))
            grams, gram_counts = seen.total()
            row = {
                "block": block,
                "vocabulary": b" ".join(words).decode(),
                "counts": counts,
                "grams": grams,
                "gram_counts": gram_counts,
            }
            return pa.RecordBatch.from_arrays(
                [pa.array([row.get(field.name)], field.type) for field in schema], schema=schema
            )

        for batch in batches:
            if schema is None:
                own = [pa.field("doc_id", batch.schema.field("doc_id").type), pa.field("held_out", pa.bool_())]
                own += [pa.field("n_tokens", pa.int64()), pa.field("tokens", pa.binary()), pa.field("block", pa.int64())]
                longs = pa.list_(pa.int64())
                own += [pa.field("vocabulary", pa.string())] + [pa.field(n, longs) for n in ("counts", "grams", "gram_counts")]
                schema = pa.schema(own)
            held_out = batch.column("held_out").to_pylist()
            begun, blocks, sizes, tokens, ended = 0, [], [], [], []
            for text, held in zip(utf8(batch.column("text")), held_out):
                words = text.lower().split()
                found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                found = np.append(found, np.int32(0))
                if not held:
                    learned.append(found)
                seen.add(b" ".join([*words, END]), bool(held))
                blocks.append(block)
                sizes.append(len(found))
                tokens.append(pa.compress(found.tobytes(), codec="zstd", asbytes=True))
                total += len(found)
                if len(numbers) >= BLOCK_WORDS or total >= BLOCK_TOKENS or seen.held >= BLOCK_GRAMS:
                    ended.append(finished())
                    block, numbers, learned, total, seen = block + 1, Numbers(), [np.zeros(0, np.int32)], 0, GramCounts()
            none = [pa.nulls(len(sizes), field.type) for field in schema][5:]
            columns = [pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary()), pa.array(blocks, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns, *none], schema=schema)
            yield from ended
        if total:
            yield finished()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "held_out", "text").mapInArrow(
        read, f"{DOCUMENT_FIELDS.format(kind=kind)}, {BLOCK_FIELDS}"
    )


def predictions(chain: list[np.ndarray]) -> np.ndarray:
    """The probability of every byte after a context.

    ``chain`` has the counts of the bytes seen after the context, after the same
    without its first byte, and so on.  A context gives half an occurrence of
    each byte that it knows to the escape."""
    chances, left, open_bytes = np.zeros(256), 1.0, np.ones(256, bool)
    for counts in chain:
        counts = counts * open_bytes
        total, seen = counts.sum(), counts > 0
        if total:
            chances[seen] = left * (counts[seen] - 0.5) / total
            left *= 0.5 * seen.sum() / total
            open_bytes &= ~seen
    if open_bytes.any():
        chances[open_bytes] = left / open_bytes.sum()
    return chances


def gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, score): log10 of the byte's probability, for every row of (gram,
    n), where n is how often it was seen.

    Contexts that end alike meet in one task, shorter ones first, so that it
    needs to remember no more than a context and its endings.  Those of up to
    two bytes, 65,793 at most, go to every task."""
    endings = grams.select("gram", "n", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT_BYTES))).alias("kept"))
    marker = F.expr("shiftleft(1L, 8 * kept)")
    context = F.shiftright("gram", 8).bitwiseAND(marker - 1).bitwiseOR(marker)
    seen = endings.select(context.alias("context"), "kept", F.col("gram").bitwiseAND(255).cast("int").alias("byte"), "n")
    counted = seen.groupBy("context", "kept", "byte").agg(F.sum("n").alias("n"))
    nodes = counted.groupBy("context", "kept").agg(F.collect_list("byte").alias("bytes"), F.collect_list("n").alias("counts"))
    # The context read backwards, so that endings sort before what they end.
    backwards = sum(
        (F.shiftleft(F.shiftright("context", 8 * at).bitwiseAND(255), 8 * (CONTEXT_BYTES - 1 - at)) * (F.col("kept") > at).cast("long"))
        for at in range(CONTEXT_BYTES)
    )
    nodes = stored(nodes.withColumn("backwards", backwards), "byte-contexts")

    def dense(places: list[int], counts: list[int]) -> np.ndarray:
        array = np.zeros(256)
        array[places] = counts
        return array

    short = {row["context"]: (row["bytes"], row["counts"]) for row in nodes.where("kept < 3").collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[int, np.ndarray]] = dict.fromkeys(range(3), (0, np.zeros(256)))
        for batch in batches:
            scored, scores = [], []
            for row in batch.to_pylist():
                context, kept, places = row["context"], row["kept"], row["bytes"]
                known[kept] = (context, dense(places, row["counts"]))
                if kept < CONTEXT_BYTES:
                    continue
                chain = []
                for size in range(kept, -1, -1):
                    ending = context & ((1 << 8 * size) - 1) | 1 << 8 * size
                    if known[size][0] != ending:
                        known[size] = (ending, dense(*short[ending]))
                    chain.append(known[size][1])
                    # Shorter contexts matter only to bytes that this one doesn't know.
                    if chain[-1][places].all():
                        break
                scored += [context << 8 | byte for byte in places]
                scores.append(np.log10(predictions(chain)[places]))
            values = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([pa.array(scored, pa.int64()), pa.array(values)], ["gram", "score"])

    last_three = F.shiftright("backwards", 8 * (CONTEXT_BYTES - 3))
    deep = nodes.where("kept >= 3").repartition(last_three).sortWithinPartitions("backwards", "kept")
    return deep.select("context", "kept", "bytes", "counts").mapInArrow(walk, "gram long, score double")


def score_documents(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text, held_out): doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words in lower case and an end.  The model and the counts
    learn from the rows that aren't held out.  base_score is the log10
    probability under the tokens' smoothed frequencies, score under the byte
    model.  A null text counts as an empty one; with nothing to learn from, all
    bytes are equally likely."""
    rows = stored(read_blocks(documents), "text-blocks", compression="zstd")
    blocks, texts = rows.where("vocabulary is not null"), rows.where("vocabulary is null")
    words = blocks.select("block", F.posexplode(F.arrays_zip(F.split("vocabulary", " ").alias("word"), F.col("counts").alias("n"))))
    words = words.select("block", F.col("pos").alias("place"), "col.word", "col.n")
    totals = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    trained, different = totals.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    grams = blocks.select("block", F.explode(F.arrays_zip(F.col("grams").alias("gram"), F.col("gram_counts").alias("n"))))
    grams = grams.select("block", "col.gram", "col.n")
    with intermediate_tables(documents.sparkSession):
        scores = stored(gram_scores(grams.groupBy("gram").agg(F.sum("n").alias("n"))), "byte-scores")

    of_words = words.drop("n").join(totals, "word").select("block", "place", F.col("n").cast("double").alias("value"), F.lit(True).alias("is_word"))
    of_grams = grams.join(scores, "gram").select("block", F.col("gram").alias("place"), F.col("score").alias("value"), F.lit(False).alias("is_word"))

    def score(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        told = block["vocabulary"].notna()
        words = block.loc[told, "vocabulary"].iloc[0].encode().split(b" ")
        values = values.sort_values("place")
        counts = values.loc[values["is_word"], "value"].to_numpy()
        of_grams = values[~values["is_word"]]
        grams, scores = pa.array(of_grams["place"].to_numpy()), of_grams["value"].to_numpy()
        base = np.log10((counts + SMOOTHING) / (trained + SMOOTHING * (different + 1)))
        found, sums, waiting, held = [], [np.zeros(0)], [], 0

        def add_up() -> np.ndarray:
            each = [scores[pc.index_in(pa.array(of), grams).to_numpy()] for of in byte_grams(waiting)]
            return np.add.reduceat(np.concatenate(each), np.cumsum([0, *map(len, waiting[:-1])]))

        for row in block[~told].itertuples():
            size = int(row.n_tokens)
            tokens = np.frombuffer(pa.decompress(row.tokens, 4 * size, codec="zstd", asbytes=True), np.int32)
            known = np.count_nonzero(counts[tokens])
            found.append((row.doc_id, row.held_out, size, known, trained, base[tokens].sum()))
            waiting.append(b" ".join(map(words.__getitem__, tokens.tolist())))
            held += len(waiting[-1])
            if held >= PIECE_BYTES:
                sums.append(add_up())
                waiting, held = [], 0
        if waiting:
            sums.append(add_up())
        scored = pd.DataFrame(found, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"])
        return scored.assign(score=np.concatenate(sums))

    kind = documents.schema["doc_id"].dataType.simpleString()
    block = texts.select("block", "doc_id", "held_out", "n_tokens", "tokens", "vocabulary").union(
        blocks.select("block", "doc_id", "held_out", "n_tokens", "tokens", "vocabulary")
    )
    # Written first, so that the joins' shuffle files are gone when the blocks are shuffled.
    values = stored(of_words.union(of_grams).withColumnRenamed("block", "of_block"), "block-values", compression="zstd")
    discard(totals, scores)
    return block.groupBy("block").cogroup(values.groupBy("of_block")).applyInPandas(
        score,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
