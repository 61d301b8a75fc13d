"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, documents,
tables_dir) and returns the documents that the next one works on; the last
returns the packed pieces.  ``run`` writes every stage's result to the shared
folder and reads it back, so a stage never repeats the work before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import line_runs, mixing, ngram_join, packing, queries, toxicity
from paylens.llm.storage import intermediate_tables, stored
from paylens.llm.words import word_count


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the classifier chain finds toxic."""
    labels, chain = queries.table(spark, tables_dir, "labels"), queries.TOXICITY_CHAIN
    models = toxicity.train_chain(documents, labels, chain)
    rows = documents.select("doc_id", "text", F.struct("*").alias("document"))
    scored = toxicity.score(rows, models, chain)
    return scored.where(F.col("toxic_probability") < toxicity.THRESHOLD).select("document.*")


def without_repeated_runs(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Removes later copies of passages, and documents that were nothing else."""
    cleaned = line_runs.remove_repeated_runs(documents)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    return cleaned.where(~emptied | F.col("text").isNull()).select(*documents.columns)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group.

    Ids may be missing or repeated, so a document is told by its id and text."""
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = ngram_join.near_duplicates(documents.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = documents.select(key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def mixed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as its source's weight asks for."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    taken = mixing.mix(rows, queries.source_weights(documents)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def packed(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(documents, queries.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_runs),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents in a folder of tables."""
    documents = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        with intermediate_tables(spark):
            documents = stored(stage(spark, documents, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
