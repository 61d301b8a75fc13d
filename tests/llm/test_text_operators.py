"""The text operators against brute force, round trips and held-out labels, on
small made-up documents with nulls, empty and long texts, copies and repeated
rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paylens.llm import (
    identifiers, line_rules, line_runs, mixing, neighbours, ngram_join, packing, ppm, queries, sharding, toxicity,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, size long, target string"


def prose(seed: int, words: int) -> str:
    choice = random.Random(seed)
    return " ".join("".join(choice.choices("abcdeinorst", k=choice.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by id; 3 and 4 are near copies of 2, 5 is an exact one."""
    long = prose(1, 300).split()
    near = [*long[:100], "changed", *long[101:]]
    rows = {1: prose(0, 80), 2: " ".join(long), 3: " ".join(near), 4: " ".join(near[:-3]), 5: " ".join(long).upper()}
    return rows | {6: None, 7: "", 8: " \n ", 9: "two words", 10: "TWO\twords", 11: prose(2, 9000), 12: "É ǆ 東京! it's <|endoftext|>"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, len((t or "").split()), "extra") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packed_pieces_restore_the_token_ids(documents, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack_documents(documents, TOKENIZER).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    places = {}
    for row in found:
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == 4096 * row.piece and len(piece) == row.length
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece)) == row.ids_crc32
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(r.length for r in found) == sum(map(len, ids.values())) + len(ids[1])
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096


def test_exchanges_empty_bins_that_best_fit_leaves():
    # Best fit needs three bins of ten for these lengths, an exchange shows that two do.
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(packing.best_fit(lengths, 10)) == 3
    assert sorted(sum(lengths[i] for i in b) for b in packing.pack_lengths(lengths, 10)) == [10, 10]


def test_near_duplicates_equal_all_pairs(spark, documents, texts):
    rows = {i: (t or "").lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[at : at + 5]) for at in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_shingles_of_many_texts_at_once_equal_sets_of_words(monkeypatch):
    # Made-up texts: words that differ only past 8 or 64 bytes, or by a zero byte at the
    # end, and texts that start or end with white space or have none.
    monkeypatch.setattr(ngram_join, "BYTES_AT_ONCE", 500)
    long = "x" * 70
    texts = ["", " \n", "a", "A ", "a\0", "b a", "a b", "abcdefgh", "abcdefghi", "abcdefghj", long + "y", long + "Z", long + "z"]
    texts += [f"{prose(i, i)}\t" for i in range(40)] + ["a b c d e " * 9, " a b c d e", "é É", "É É"]
    words = [text.encode().lower().split() for text in texts]
    expected = [{tuple(w[at : at + 5]) for at in range(max(1, len(w) - 4))} if w else set() for w in words]
    found = [found.tolist() for found in ngram_join.shingle_sets([text.encode() for text in texts])]
    assert [len(hashes) for hashes in found] == [len(runs) for runs in expected]
    assert all(hashes == sorted(set(hashes)) for hashes in found)
    for one, runs in zip(found, expected):
        assert [len(set(one) & set(other)) for other in found] == [len(runs & others) for others in expected]


def changed(text: str, *places: int) -> str:
    return " ".join("changed" if at in places else word for at, word in enumerate(text.split()))


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Made-up texts: 20 and 21 are alike only by way of the one without an id,
    # and all other texts share one id.
    linking = prose(20, 100)
    rows = [(None, linking), (20, changed(linking, 10, 30)), (21, changed(linking, 60, 80))]
    for i in range(12):
        rows += [(1, prose(30 + i, 100)), (30 + i, changed(prose(30 + i, 100), 50))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert groups == {1: 1, 20: 20, 21: 20} | {30 + i: 1 for i in range(12)}


def test_pipeline_keeps_different_texts_with_missing_or_repeated_ids(spark):
    # Made-up texts; the last three are copies of others.
    kept = [(None, prose(50, 40)), (None, prose(51, 40)), (1, prose(52, 40)), (1, prose(53, 40)), (2, None)]
    copies = [(None, prose(52, 40)), (3, prose(53, 40)), (1, prose(52, 40))]
    documents = spark.createDataFrame(kept + copies, "doc_id long, text string")
    found = corpus_pipeline.without_near_duplicates(spark, documents, "").collect()
    assert Counter(map(tuple, found)) == Counter(kept)


def test_score_is_a_probability_and_base_counts_tokens(documents, texts):
    held_out = documents.withColumn("held_out", F.col("doc_id") % 3 == 0)
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    counts = Counter(w for i in [*texts, 1] if i % 3 for w in tokens[i])
    total = sum(counts.values())
    for row in ppm.score_documents(held_out).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    counts = [ppm.np.bincount([97, 97, 98], minlength=256), ppm.np.bincount([97, 99, 99], minlength=256)]
    assert ppm.predictions(counts).sum() == pytest.approx(1)


def test_score_depends_on_word_order(spark):
    # Made-up sentences; the same words in another order are held out too.
    rows = [(i, "the old cat sat on a red mat", False) for i in range(5)]
    rows += [(10, "The old cat  sat on a red mat", True), (11, "mat a sat old red on the cat", True), (12, None, True)]
    found = ppm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    scores = {r.doc_id: r.score for r in found.collect()}

    followed = {}
    for _, text, held_out in rows:
        spelled = ppm.START + b" ".join([*(text or "").encode().lower().split(), b"\n"])
        for at in range(5, len(spelled)):
            for size in range(6):
                followed.setdefault(spelled[at - size : at], Counter())[spelled[at]] += not held_out
    for i, text, _ in rows:
        spelled, score = ppm.START + b" ".join([*(text or "").encode().lower().split(), b"\n"]), 0
        for at in range(5, len(spelled)):
            chain = [[followed[spelled[at - size : at]][byte] for byte in range(256)] for size in range(5, -1, -1)]
            score += math.log10(ppm.predictions(list(map(ppm.np.array, chain)))[spelled[at]])
        assert scores[i] == pytest.approx(score)
    assert scores[10] == pytest.approx(scores[0]) and scores[11] < 5 * scores[10]


def test_later_copies_of_long_runs_go(spark):
    passage = [prose(n, 20) for n in range(5)]
    rows = [
        (1, "\n".join(["first", *passage, "end"])),
        (2, "\n".join(["second", passage[0], "", *passage[1:], "short"])),
        (3, "\n".join([passage[1], "short", passage[2]])),
        (4, None),
        (5, ""),
        (6, "\n".join(passage)),
    ]
    found = line_runs.remove_repeated_runs(spark.createDataFrame([*rows, rows[2]], "doc_id long, text string")).collect()
    kept = {r.doc_id: (r.text, r.removed_lines) for r in found}
    assert len(found) == 7 and kept.pop(2) == ("second\n\nshort", 5) and kept.pop(6) == ("", 5)
    assert kept == {i: (t, 0) for i, t in rows if i not in (2, 6)}


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 7 % 3}" if i % 11 else None, i % 90) for i in range(4000)]
    weights = spark.createDataFrame([("s0", 1), ("s1", 9), ("s2", 2), (None, 1)], "source string, weight int")
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), weights).collect()
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2, 3}
    by_source = {}
    for r in found:
        by_source.setdefault((r.source, r.source_size, r.target), []).append(r.size * r.copies)
    assert sum(target for _, _, target in by_source) == pytest.approx(sum(size for _, _, size in rows))
    for (_, size, target), taken in by_source.items():
        assert target <= 3 * size and abs(sum(taken) - target) <= 90


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("key"), (F.col("id") % 50 + 16).alias("size"), F.lit("x").alias("slot"))
    found = sharding.shard_by_bytes(rows, 7).collect()
    sizes, slots, keys = Counter(), {}, {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        keys.setdefault(r.shard, []).append(r.key)
    assert len(found) == 5000 and max(sizes.values()) - min(sizes.values()) <= 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(keys[n]) < min(keys[n + 1]) for n in range(6))


def test_line_rules_keep_prose_and_drop_navigation():
    good = (prose(3, 30) + ".\n") * 1 + prose(4, 40) + "."
    menu = "Home | News | Sport | Login | Help | About | Jobs | Press | Terms | More"
    text, figures = line_rules.clean_text(f"{good}\n{menu}\n{menu}".encode())
    assert text.decode() == good
    assert (figures["n_lost_words"], figures["n_dup_lines"], figures["n_symbols"]) == (38, 1, 18)
    assert line_rules.repeated_words(b"a b c d a b c".split()) == 6


def test_identifiers_by_format_and_by_label(spark):
    # Personal data and keys made up for the test.
    labelled = [(i, f"see token={i:x}9af3{i:04x}bb17c0de{i:04x} now") for i in range(30, 40)]
    rows = [(1, "a.b@c.example.org, 10.0.0.256 or 10.0.0.25"), (2, "4111 1111 1111 1111 and +1 (212) 555-0100"), (3, "token=pin-4711 x"), (4, None)]
    found = identifiers.find_identifiers(spark.createDataFrame(rows + labelled, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(identifiers.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found}
    assert spans[1] == [("email", 0, 17), ("ip", 33, 42)]
    assert spans[2] == [("card", 0, 19), ("phone", 24, 41)]
    assert spans[3] == [("secret", 6, 14)] and spans[4] == []


def test_identifiers_after_learned_labels_and_words(spark):
    # Numbers and documents made up for the test.
    rows = [(i, f"phone: +1 212 555 01{i}, passport number {i}9af3bb17c0de{i}aa and the +1 212 555 02{i} of the day and the night and the week") for i in range(10, 30)]
    wanted = {
        1: ("phone: 212-555-0100 today", "212-555-0100"),
        2: ("phone: (212) 555-0100", "(212) 555-0100"),
        3: ("phone: DE89 3704 0044 0532 0130 00 ok", "DE89 3704 0044 0532 0130 00"),
        4: ("my passport number AB1234567.", "AB1234567"),
        5: ("and the 1990s of the day", None),
    }
    rows += [(i, text) for i, (text, _) in wanted.items()]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found}
    for i, (text, value) in wanted.items():
        assert [text[start:end] for start, end in spans[i]] == ([value] if value else [])


def test_labels_learned_from_other_labels_values(spark):
    # Keys and numbers made up for the test: each label shares values with the one before it.
    keys = [f"{i:x}9af3{i:04x}bb17c0de{i:04x}" for i in range(30, 90)]
    shared = {"alpha": (0, 30), "beta": (0, 45), "gamma": (30, 52), "delta": (45, 54), "other": (60, 80)}
    texts = [f"alpha={key} x" for key in keys]
    texts += [f"{label}=pin-{number} x" for label, (first, end) in shared.items() for number in range(first, end)]
    rows = list(enumerate(texts))
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found}
    for i, text in rows:
        assert spans[i] == ([] if text.startswith("other") else [text[text.index("=") + 1 : -2]])


def test_nearest_neighbours_equal_brute_force(spark):
    random_ = neighbours.np.random.default_rng(5)
    vectors = random_.normal(size=(600, 16)).round(2)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    single, hits = vectors.astype("float32").astype(float), 0
    for query in range(0, 600, 50):
        far = neighbours.distances(single, single[query])
        far[query] = math.inf
        right = neighbours.np.lexsort((range(600), far))[:10].tolist()
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        hits += len({vec_id for _, vec_id, _ in own} & set(right))
    assert hits >= 0.9 * 120 and len(found) == 120


def test_toxicity_chain_on_held_out_documents(spark):
    # Made-up insults with changing endings mark the toxic texts.
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        rows.append((i, prose(i, 60) + (f" grumblor{i % 13} snarkule{i % 7}" if toxic else ""), int(i % 3 > 0), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None, 1)], "doc_id long, text string, quality int, toxic int")
    chain = ["quality", "toxic"]
    models = toxicity.train_chain(table, table.where("doc_id < 600").select("doc_id", *chain), chain)
    found = toxicity.score(table.where("doc_id >= 600"), models, chain).collect()
    right = sum((r.toxic_probability >= 0.5) == (r.toxic == 1) for r in found if r.text)
    assert len(found) == 301 and right >= 0.97 * 300


def test_empty_tables(empty):
    assert packing.pack_documents(empty, TOKENIZER).count() == 0
    assert ngram_join.near_duplicates(empty).count() == 0
    assert ppm.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0
    assert line_runs.remove_repeated_runs(empty).count() == 0
    assert mixing.mix(empty, empty.select("source", F.lit(1).alias("weight"))).count() == 0
    assert sharding.shard_by_bytes(empty.select(F.col("doc_id").alias("key"), "size"), 4).count() == 0
    assert line_rules.clean_lines(empty).count() == 0
    assert identifiers.find_identifiers(empty).count() == 0
    labels = empty.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.score(empty, toxicity.train_chain(empty, labels, ["toxic"]), ["toxic"]).count() == 0


def test_overlapping_copies_leave_the_first_one(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(1, "\n".join([line] * 10), "a", [0]), (2, "\n".join(["head", *[line] * 5, "", "tail"]), None, None), (3, None, "b", [1])]
    table = spark.createDataFrame(rows, "doc_id long, text string, text_key string, removed array<int>")
    found = {row.doc_id: row for row in line_runs.remove_repeated_runs(table).collect()}
    assert found[1].text == "\n".join([line] * 5) and found[1].removed_lines == 5
    assert found[2].text == "head\n\ntail" and found[3].text is None
    assert [(found[i].text_key, found[i].removed) for i in found] == [(row[2], row[3]) for i in found for row in rows if row[0] == i]


def test_identifier_counts_equal_their_spans(spark, tiny_dir):
    found = queries.document_identifiers(spark, tiny_dir).collect()
    known = [f"{kind}:" for kind in ("email", "ip", "card", "phone")]
    totals = [0] * 4
    for row in found:
        counts = [row.n_email, row.n_ip, row.n_card, row.n_phone]
        spans = row.spans.split(",")
        # The method only adds spans, so there are at least as many of each kind.
        assert all(n <= sum(span.startswith(kind) for span in spans) for n, kind in zip(counts, known))
        totals = [total + n for total, n in zip(totals, counts)]
    assert min(totals) > 0


def test_columns_named_like_inner_ones_pass_through(spark):
    names = ["mix_source", "mix_size", "position", "document", "first_place", "run_rows", "shard_part", "row", "packing_group"]
    rows = [(i, i, "a", 10, 10, *(f"{name} {i}" for name in names)) for i in range(20)]
    table = spark.createDataFrame(rows, f"doc_id long, key long, source string, size long, length long, {' string, '.join(names)} string")
    clashing = table.withColumns({"piece": F.lit(0), "offset": F.lit("old"), "target": F.lit("old"), "slot": F.lit("old")})
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    for result in (mixing.mix(clashing, weights), sharding.shard_by_bytes(clashing, 3), packing.pack(clashing)):
        found = result.collect()
        assert sorted(tuple(row[c] for c in table.columns) for row in found) == rows
    assert sorted(row.offset for row in found) == list(range(0, 200, 10))


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(15)] + [(100 + i, [1.0, 2.0, float(i)]) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 100)"), nearest=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, n, n, float(n)) for n in (1, 2, 3)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_long_values_are_found_whole(spark):
    # Tokens made up for the test.
    rows = [(i, f"token={i:x}9af3{i:04x}bb17c0de{i:04x} now") for i in range(30, 40)]
    rows += [(1, f"token={'Zx9-' * 59}Zx9k now"), (2, f"see {'0a1b' * 60} now")]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found}
    assert spans[1] == [(6, 246)] and spans[2] == [(4, 244)]
