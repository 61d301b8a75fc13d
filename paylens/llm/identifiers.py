"""Personal data and secrets in texts, by format and by context.

E-mail and IP addresses, card and phone numbers are told by their format.
Others are found by bootstrapping.  A value with a label before it, such as
``user id: x81-77`` or ``token = "9f3a..."``, links a lexical pattern (the label)
with an instance (the value).  Plain words before a value with a digit, as in
``passport number AB1234567``, are labels too if they mostly stand before such
values.  Values whose format is beyond doubt are seeds.  Labels gain trust by the
instances that follow them, instances by their labels, in turns; values that
follow trusted labels are identifiers too."""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import discard, stored

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A label, such as "id" or "api_key", a sign, perhaps a quote, and the value after it.
LABEL = r"(?<![^\W_])([^\W\d_]{2,20}(?:[_-][^\W\d_]{2,20})? ?(?:[:=#]|=>) ?[\"']?)"
# Three to nine short groups, as in phone and account numbers (the longest IBAN has nine), or one run of characters.
GROUPS = r"(?=[+(]?[A-Z]*[0-9])[+(]?[A-Z0-9]{2,5}\)?(?:[ -][A-Z0-9]{2,5}){2,8}(?<=[0-9])(?![\w@+/-]|\.\w)"
VALUE = rf"({GROUPS}|[A-Za-z0-9][\w.@+/-]{{4,}})"
LABELLED = re.compile(LABEL + VALUE)
LABEL_BEFORE = re.compile(LABEL + r"\Z")
WITH_DIGIT = re.compile(r"(?<!\S)(?=[+(]?[A-Za-z]{0,5}-?[0-9])" + VALUE)
WORDS_BEFORE = re.compile(r"(?<!\S)(?:([^\W\d_]{2,20})\s+)?([^\W\d_]{2,20})\s+\Z")
LONGEST_LABEL = 48
# Formats that ordinary words and numbers don't have: access keys and long hexadecimal strings.
SEED = re.compile(
    r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{16,})(?![A-Za-z0-9])"
)

MIN_CONFIDENCE = 0.6
PRIOR_INSTANCES = 2.0
# Fewer different values can't make a label trusted.
MIN_VALUES = 3
MIN_SHARE = 0.5
# 4 MB.
FILTER_BITS = 1 << 25


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, from one @ to the next: none is read twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all data told by its format."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def labels_before(text: str, start: int) -> list[str]:
    """What may announce the value at ``start``, in lower case: a label with a
    sign, or else the last two words and the last one."""
    first = max(0, start - LONGEST_LABEL)
    if match := LABEL_BEFORE.search(text, first, start):
        return [match[1].lower()]
    if match := WORDS_BEFORE.search(text, first, start):
        words = [word.lower() for word in match.groups() if word]
        return [" ".join(words[at:]) for at in range(len(words))]
    return []


def labelled(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Values with each of their labels, and seeds without: the label or none,
    the value, whether it is a seed, and its span.  Formatted data are seeds."""
    starts, ends = [start for start, _, _ in known], list(accumulate((end for _, _, end in known), max))
    seeds = {match.start(): match.end() for match in SEED.finditer(text)} | {start: end for start, _, end in known}
    spans = {start: (end, True, labels_before(text, start) or [None]) for start, end in seeds.items()}

    def add(start: int, value: str, labels: list[str]) -> None:
        end = start + len(value.rstrip(".-"))
        before = bisect_left(starts, end)
        if start not in spans and not (before and ends[before - 1] > start):
            spans[start] = (end, False, labels)

    for match in LABELLED.finditer(text):
        add(match.start(2), match[2], [match[1].lower()])
    for match in WITH_DIGIT.finditer(text):
        add(match.start(), match[1], labels_before(text, match.start()))
    return [
        {"label": label, "value": text[start:end], "seed": seed, "start": start, "end": end}
        for start, (end, seed, labels) in spans.items()
        for label in labels
    ]


def scan(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, spans told by format as (start, kind, end), and values
    with a label.  A null text counts as an empty one."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    value = pa.struct(
        [("label", pa.string()), ("value", pa.string()), ("seed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for text in batch.column("text").to_pylist():
                known = formatted(text or "")
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in known])
                values.append(labelled(text or "", known))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))],
                ["doc_id", "known", "labelled"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        read,
        f"doc_id {kind}, known array<struct<start:int,kind:int,end:int>>, "
        "labelled array<struct<label:string,value:string,seed:boolean,start:int,end:int>>",
    )


def trusted_labels(values: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Labels that mostly stand before identifiers, from (label, value, seed).

    A label's confidence is the share of its different values that are known to
    be identifiers, with a few unknown ones added.  Seeds are known, and so is
    every value with a digit after a label trusted already.  The turns end when
    they bring no new label."""
    links = stored(values.groupBy("label", "value").agg(F.max("seed").alias("known")), "label-links")
    before = 0
    while True:
        known = F.count_if("known") / (F.count(F.lit(1)) + PRIOR_INSTANCES)
        labels = links.groupBy("label").agg(known.alias("confidence")).where(F.col("confidence") >= min_confidence)
        labels = stored(labels, "trusted-labels")
        count = labels.count()
        if count == before:
            discard(links)
            return labels
        before = count
        found = links.join(labels, "label", "left_semi").where(F.col("value").rlike("[0-9]")).select("value").distinct()
        told = links.join(found.withColumn("found", F.lit(True)), "value", "left")
        wider = stored(told.select("label", "value", (F.col("known") | F.col("found").isNotNull()).alias("known")), "label-links")
        discard(links, labels)
        links = wider


def label_filter(labels: DataFrame) -> bytes:
    """A bit for the checksum of every label.  It has ``FILTER_BITS`` bits however
    many labels there are; a few other words share their bits."""
    place = F.crc32(F.col("label").cast("binary")) % FILTER_BITS
    # Spark's bitmaps have 32,768 bits each.
    parts = labels.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    bits = bytearray(FILTER_BITS // 8)
    for row in parts.collect():
        bits[4096 * row["part"] : 4096 * (row["part"] + 1)] = row["bits"]
    return bytes(bits)


def without_common_words(values: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``values`` (label, value, seed) whose label has a sign, or is of
    words that mostly stand before a value with a digit in ``documents``."""
    signed = F.col("label").rlike("[:=#]")
    counts = values.where(~signed).groupBy("label").agg(F.count_distinct("value").alias("different"), F.count(F.lit(1)).alias("followed"))
    counts = stored(counts.where(F.col("different") >= MIN_VALUES), "word-labels")
    bits = documents.sparkSession.sparkContext.broadcast(label_filter(counts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = bits.value

        def listed(label: str) -> int:
            place = crc32(label.encode()) % FILTER_BITS
            return wanted[place >> 3] >> (place & 7) & 1

        for batch in batches:
            places = Counter()
            for text in batch.column("text").to_pylist():
                words = (text or "").lower().split()
                single = set(filter(listed, set(words)))
                places.update(filter(single.__contains__, words))
                # The last word of a label of two is a label too.
                pairs = Counter(compress(zip(words, words[1:]), map(single.__contains__, words[1:])))
                for pair, times in pairs.items():
                    if listed(label := " ".join(pair)):
                        places[label] += times
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(places), pa.string()), pa.array(list(places.values()), pa.int64())], ["label", "places"]
            )

    places = documents.select("text").mapInArrow(count, "label string, places long").groupBy("label").agg(F.sum("places").alias("places"))
    telling = counts.join(places, "label").where(F.col("followed") >= MIN_SHARE * F.col("places"))
    return values.where(signed).union(values.where(~signed).join(telling.select("label"), "label", "left_semi"))


def find_identifiers(documents: DataFrame) -> DataFrame:
    """doc_id, known (spans told by format) and spans (these and the values
    after trusted labels), as arrays of (start, kind, end) in order, for every
    row of ``documents`` (doc_id, text).  Positions count characters."""
    rows = stored(scan(documents).withColumn("row", F.monotonically_increasing_id()), "identifiers")
    values = rows.select("row", F.explode("labelled").alias("v")).select("row", "v.*")
    links = without_common_words(values.select("label", "value", "seed").dropna(), documents)
    labels = trusted_labels(links).withColumn("trusted", F.lit(True))
    identifiers = values.join(labels, "label", "left").where(
        F.col("seed") | (F.col("trusted") & F.col("value").rlike("[0-9]"))
    )
    span = F.struct("start", F.lit(KINDS.index("secret")).alias("kind"), "end")
    found = identifiers.groupBy("row").agg(F.collect_set(span).alias("found"))
    # What has a format of its own keeps that kind alone.
    new = F.filter("found", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    spans = F.array_sort(F.concat("known", F.coalesce(new, F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return rows.join(found, "row", "left").select("doc_id", "known", spans.alias("spans"))
