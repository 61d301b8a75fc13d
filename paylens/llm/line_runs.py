"""Removing runs of lines that stand in an earlier text already.

Lines become line IDs, and prefix doubling ranks the suffixes of every
document's line sequence: ranks for one line give ranks for two, those for
four, and so on.  Suffixes with a common prefix of some length form an interval
in suffix order, so equal ranks show every repeated run.  Only lines that occur
more than once are ranked at all.

A run counts from ``min_words`` words on.  It is enough to look at the shortest
windows of lines that reach this size, from each line forward and from each
line backward: together they cover every longer run to its ends.  So ranks are
needed for at most ``min_words`` lines, however long the longest run is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import intermediate_tables, stored
from paylens.llm.words import word_count

MIN_WORDS = 50


def text_key() -> Column:
    """Tells documents apart.  Repeated rows share it and are treated alike."""
    return F.xxhash64("doc_id", "text")


def numbered_lines(documents: DataFrame) -> DataFrame:
    """Lines that have a word: doc_id, text_key, place (from 0, among these),
    line (from 0, among all), words and two hashes of the text."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda text, line: F.struct(
            line.alias("line"),
            word_count(text).alias("words"),
            F.xxhash64(text).alias("hash"),
            F.crc32(text.cast("binary")).alias("check"),
        ),
    )
    texts = documents.select("doc_id", text_key().alias("text_key"), lines.alias("lines"))
    with_words = texts.select("doc_id", "text_key", F.posexplode(F.filter("lines", lambda x: x["words"] > 0)))
    return with_words.select("doc_id", "text_key", F.col("pos").alias("place"), "col.*")


def repeated_ranks(rows: DataFrame, by: list[str], rank: str) -> DataFrame:
    """Values of the ``by`` columns found in more than one row, with ranks that
    rise in their order."""
    found = rows.dropna(subset=by).groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(found.drop("n").orderBy(*by).withColumn(rank, F.monotonically_increasing_id()), "line-ranks")


def shortest_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Windows (doc_id, text_key, place, length) of successive ``lines`` that
    reach ``min_words`` words and would not with a line less at one end."""
    run = Window.partitionBy("text_key", "run")
    up_to_here = run.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = lines.withColumn("after", F.sum("words").over(up_to_here)).withColumn("before", F.col("after") - F.col("words"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_start = F.min("place").over(run.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    run_end = F.when(F.max("after").over(whole) - F.col("before") >= min_words, F.max("place").over(whole) + 1)
    last_end = F.max("place").over(run.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words))
    run_start = F.when(F.col("after") >= min_words, F.min("place").over(whole))
    ends = summed.select(
        "doc_id",
        "text_key",
        "place",
        F.coalesce(next_start, run_end).alias("end"),
        F.coalesce(last_end + 1, run_start).alias("start"),
    )
    forward = F.struct(F.col("place").alias("start"), F.col("end"))
    backward = F.struct(F.col("start"), (F.col("place") + 1).alias("end"))
    both = ends.select("doc_id", "text_key", F.explode(F.array(forward, backward)).alias("w"))
    length = F.col("w.end") - F.col("w.start")
    return both.select("doc_id", "text_key", F.col("w.start").alias("place"), length.alias("length")).dropna().distinct()


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with later copies of runs: text_key and removed, the
    numbers of their lines."""
    lines = stored(numbered_lines(documents).dropDuplicates(["text_key", "place"]), "text-lines")
    ranked = lines.join(repeated_ranks(lines, ["hash", "check"], "rank0"), ["hash", "check"]).drop("hash", "check")
    in_text = Window.partitionBy("text_key").orderBy("place")
    ranked = stored(ranked.withColumn("run", F.col("place") - F.row_number().over(in_text)), "ranked-lines")
    windows = stored(shortest_windows(ranked, min_words), "line-windows")
    longest = windows.agg(F.max("length")).first()[0] or 1

    ranks = ["rank0"]
    while 2 ** len(ranks) <= longest:
        step, last = 2 ** (len(ranks) - 1), ranks[-1]
        ahead = F.lead(last, step).over(Window.partitionBy("text_key", "run").orderBy("place"))
        ranked = ranked.withColumn("ahead", ahead)
        ranks.append(f"rank{len(ranks)}")
        doubled = repeated_ranks(ranked, [last, "ahead"], ranks[-1])
        ranked = stored(ranked.join(doubled, [last, "ahead"], "left").drop("ahead"), "ranked-lines")

    # A window is told by the ranks of the largest power of two of lines at its start and its end.
    level = F.length(F.bin("length")) - 1
    rank = F.element_at(F.array(*ranks), F.col("level") + 1)
    at = ranked.select("text_key", "place", *ranks)
    told = windows.withColumn("level", level).join(at, ["text_key", "place"]).withColumn("head", rank).drop(*ranks)
    tail_place = F.col("place") + F.col("length") - F.pow(F.lit(2), F.col("level"))
    told = told.withColumn("start", F.col("place")).withColumn("place", tail_place.cast("int"))
    told = told.join(at, ["text_key", "place"]).withColumn("tail", rank).dropna(subset=["head", "tail"])
    told = stored(told.select("doc_id", "text_key", "start", "length", "head", "tail"), "told-windows")

    same = ["length", "head", "tail"]
    position = F.struct("doc_id", "text_key", "start")
    first = told.groupBy(*same).agg(F.min(position).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = told.join(first, same).where(position != F.col("first"))
    # A copy may begin before the first one ends, whose lines stay.
    first_end = F.when(F.col("text_key") == F.col("first.text_key"), F.col("first.start") + F.col("length"))
    begin, end = F.greatest("start", first_end), F.col("start") + F.col("length")
    places = later.where(begin < end).select("text_key", F.explode(F.sequence(begin, end - 1)).alias("place")).distinct()
    numbers = places.join(ranked.select("text_key", "place", "line"), ["text_key", "place"])
    return numbers.groupBy("text_key").agg(F.collect_set("line").alias("removed"))


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` (doc_id, text and more) without later copies of runs of
    lines with at least ``min_words`` words, and removed_lines, their number.

    The first copy, by doc_id and line, stays.  Runs may lie in one document or
    in several; blank lines between their lines don't matter.  A text that is
    a copy throughout becomes empty.  Null and empty texts stay as they are."""
    with intermediate_tables(documents.sparkSession):
        removed = stored(repeated_lines(documents, min_words), "removed-lines")
    # A whole row is one column here, so its names can't clash.
    rows = documents.select(text_key().alias("text_key"), F.struct("*").alias("document"))
    joined = rows.join(removed.hint("merge"), "text_key", "left")
    text = F.col("document.text")
    kept = F.filter(F.split(text, "\n"), lambda _, line: ~F.array_contains("removed", line))
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(F.array_join(kept, "\n"))
    lines = F.coalesce(F.size("removed"), F.lit(0))
    others = [c for c in documents.columns if c != "removed_lines"]
    return joined.select(*(cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in others), lines.alias("removed_lines"))
