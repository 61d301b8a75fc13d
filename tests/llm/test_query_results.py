"""The digests of whole tables against figures worked out in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from conftest import data_dir
from paylens.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def documents(spark, tables_dir) -> list:
    return queries.table(spark, tables_dir, "documents").select("doc_id", "text", "source").collect()


def word_figures(text: str) -> tuple[int, ...]:
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {at + n for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for n in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_line_rule_figures(spark, tables_dir, documents):
    expected = Counter()
    for row in documents:
        figures = word_figures(row.text or "")
        expected[row.doc_id, *figures, figures[0] < 50 or 100 * figures[-1] > 50 * figures[0]] += 1
    found = queries.clean_documents(spark, tables_dir).collect()
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(row[c] for c in columns) for row in found) == expected
    assert any(row.kept for row in found) and not any(row.kept and row.base_failed for row in found)


def formatted_data(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda found: 12 <= len(digits(found)) <= 19 and luhn(digits(found))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (rule, holds) in enumerate(rules) for m in re.finditer(rule, text) if holds(m[0]))


def test_identifiers_told_by_format(spark, tables_dir, documents):
    kinds, expected, written = ("email", "ip", "card", "phone"), Counter(), {}
    for row in documents:
        spans = formatted_data(row.text or "")
        each = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans]
        digest = hashlib.sha256(",".join(each).encode()).hexdigest()
        expected[row.doc_id, *(sum(kind == n for _, kind, _ in spans) for n in range(4)), digest] += 1
        written[row.doc_id] = set(each)
    found = queries.document_identifiers(spark, tables_dir).collect()
    columns = ["doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256"]
    assert Counter(tuple(row[c] for c in columns) for row in found) == expected
    assert all(written[row.doc_id] <= set(row.spans.split(",")) for row in found)


def test_shards_hold_every_document_once(spark, tables_dir, documents):
    texts = [(row.doc_id, (row.text or "").encode()) for row in documents]
    found = queries.sharded_documents(spark, tables_dir).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in texts)
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(of) == list(range(len(of))) for of in slots.values()) and set(sizes) <= set(range(40))
    # Each boundary may miss its place by half a document.
    assert max(sizes.values()) <= sum(sizes.values()) / 40 + max(r.size for r in found)


def test_mix_shares_all_words_by_weight(spark, tables_dir, documents):
    sizes = Counter({row.source: 0 for row in documents})
    for row in documents:
        sizes[row.source] += len(WORD.findall(row.text or ""))
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[at % 3] for at, source in enumerate(sources)}
    targets, left, free = {}, sum(sizes.values()), set(sources)
    while full := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]}:
        targets |= {s: 3 * sizes[s] for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}

    of_id, taken, largest = {row.doc_id: row.source for row in documents}, Counter(), Counter()
    found = queries.mixed_sources(spark, tables_dir).collect()
    assert len(found) == len(documents)
    for row in found:
        source = of_id[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source]) and row.taken <= 3 * row.size
        taken[source] += row.taken
        largest[source] = max(largest[source], row.size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sources)
