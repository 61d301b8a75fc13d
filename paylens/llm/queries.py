"""The operators applied to a folder of Parquet tables: (spark, tables_dir) to
one digest row per document, piece or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm import (
    clustering,
    identifiers,
    line_rules,
    line_runs,
    mixing,
    neighbours,
    ngram_join,
    packing,
    ppm,
    sharding,
    token_links,
    toxicity,
    windows,
)
from paylens.llm.words import word_count

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
TOXICITY_CHAIN = ["quality", "toxic"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn for the sources by name, a null one last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name) % len(SOURCE_WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS[-1:] + SOURCE_WEIGHTS[:-1])), turn + 1)
    return documents.select("source").distinct().withColumn("weight", weight)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    documents = table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, source_weights(documents))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id").alias("key"),
    )
    return sharding.shard_by_bytes(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line figures of every document, and whether it is kept."""
    return line_rules.clean_lines(table(spark, tables_dir, "documents")).drop("clean_text")


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    cleaned = line_runs.remove_repeated_runs(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of each labelled category, and whether it
    is toxic."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    models = toxicity.train_chain(documents, labels, TOXICITY_CHAIN)
    scored = toxicity.score(documents.select("doc_id", "text"), models, TOXICITY_CHAIN).drop("text")
    return scored.withColumn("toxic", F.col("toxic_probability") >= toxicity.THRESHOLD)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, by its smallest id."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    embeddings = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = identifiers.find_identifiers(table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, identifiers.KINDS))

    def written(spans: str) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(each, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(identifiers.KINDS[:4])]
    digest = F.sha2(written("known").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, written("spans").alias("spans"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document's text under a byte model that learns
    from nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return ppm.score_documents(table(spark, tables_dir, "documents").withColumn("held_out", held_out))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, out of 16."""
    return clustering.cluster_vectors(table(spark, tables_dir, "embeddings"))


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_links.link_tokens(table(spark, tables_dir, "documents"), *files)


def windowed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2048 tokens."""
    return windows.pack_windows(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
