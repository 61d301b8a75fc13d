"""Clustering, token links and window packing against plain Python, on small
made-up tables with nulls, odd texts, ties and repeated rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paylens.llm import clustering, queries, token_links, windows

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Columns that share a name with those of the results.
SCHEMA = "doc_id long, text string, length int, task string, block int, place string"


def prose(seed: int, words: int) -> str:
    choice = random.Random(seed)
    return " ".join("".join(choice.choices("abcdeinorst", k=choice.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rows = [None, "", " ", "word", "word", "  two  spaces ", "naïve 東京 🙂 x<|endoftext|>y", "½ ﬁne\tTabs\r\n", prose(0, 40)]
    rows += [prose(seed, 30 * seed) for seed in range(1, 25)] + [prose(30, 9000), " " * 300_000 + "end", "<s>▁</s><0x41>"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, 1, "a", 2, "b") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-1], rows[8]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# --- packing ------------------------------------------------------------------


def test_windows_hold_every_token_once(documents, texts):
    tokenizer = Tokenizer.from_file(BYTES)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    found = windows.pack_windows(documents, BYTES).collect()
    places, pieces = defaultdict(list), Counter()
    for row in found:
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert len(piece) == row.length and row.doc_tokens == len(ids[row.doc_id])
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == row.ids_crc32
        places[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id, row.start] += 1
    copies = Counter([*texts, len(texts) - 1, 8])
    assert pieces == {(i, at): copies[i] for i in texts for at in range(0, len(ids[i]), 2048)}
    for window in places.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) == -(-sum(row.length for row in found) // 2048)


@pytest.mark.parametrize("seed", range(30))
def test_placements_equal_best_fit_of_single_pieces(seed):
    choice = random.Random(seed)
    capacity = choice.choice([7, 10, 64, 100])
    lengths = [choice.randint(1, capacity) for _ in range(choice.randint(0, 400))]
    spaces: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [space for space in spaces if space >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append((min(fitting) if fitting else capacity) - length)
    counts, fills = Counter(lengths), defaultdict(list)
    plan = windows.placements(counts, capacity).tolist()
    for length in counts:
        starts = [row for row in plan if row[0] == length]
        for row, following in zip(starts, [*starts[1:], [length, counts[length]]]):
            for nth in range(following[1] - row[1]):
                fills[row[2] + nth // row[3]].append((row[4] + nth % row[3] * length, length))
    for window in fills.values():
        assert [at for at, _ in sorted(window)] == [0, *np.cumsum([size for _, size in sorted(window)])[:-1]]
    assert sorted(capacity - sum(size for _, size in window) for window in fills.values()) == sorted(spaces)


# --- links between tokenizers ------------------------------------------------------


def links_one_by_one(texts):
    """The figures of every text, from the byte ranges of its tokens."""
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    character = {c: i for i, c in enumerate(sorted(a.get_vocab(), key=a.get_vocab().get)[:256])}
    order = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {c: ([*order, *(n for n in range(256) if n not in order)])[i] for c, i in character.items()}
    found = {}
    for i, text in texts.items():
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [bytes(byte[c] for c in a.id_to_token(t)) for t in ids[0]]
        other = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]]
        if text and b"".join(other) != b" " + text.encode():
            ids, parts, other = [[], []], [], []
        ends = [np.cumsum(list(map(len, side)), dtype=int).tolist() for side in (parts, other)]
        links, at = [], 0
        for x, end in enumerate(ends[0]):
            while at < len(other) and ends[1][at] <= end - len(parts[x]):
                at += 1
            y = at
            while y < len(other) and ends[1][y] - len(other[y]) < end:
                links.append((ids[0][x], ids[1][y]))
                y += 1
        cuts, written, before = sorted(set(ends[0]) & set(ends[1])), [], 0
        sides = [dict(zip(side, range(len(side)))) for side in ends]
        starts = [0, 0]
        for cut in cuts:
            group = [own[start : side[cut] + 1] for own, start, side in zip(ids, starts, sides)]
            starts = [side[cut] + 1 for side in sides]
            written.append("|".join(",".join(map(str, own)) for own in group))
            before += len(group[0]) * len(group[1])
        found[i] = (len(ids[0]), len(ids[1]), len(cuts), links, before, ";".join(written))
    return found


def test_token_links_equal_byte_ranges(documents, texts):
    expected = links_one_by_one(texts)
    copies = Counter([*texts, len(texts) - 1, 8])
    counts = Counter()
    for i, n in copies.items():
        for pair in set(expected[i][3]):
            counts[pair] += n
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    found = token_links.link_tokens(documents, BYTES, PIECES).collect()
    assert Counter(row.doc_id for row in found) == copies
    for row in found:
        n_a, n_b, groups, links, shared, written = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_group_links) == (n_a, n_b, groups, len(links), shared)
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert row.n_best == sum(counts[link] == highest[link[0]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    # The model reads the mark that it writes for a space as a space.
    assert expected[6][0] and not expected[len(texts) - 1][0]


def test_blocks_and_portions_do_not_change_the_links(documents, monkeypatch):
    whole = sorted(token_links.link_tokens(documents, BYTES, PIECES).collect())
    tokens = token_links.TokenPair(open(BYTES, encoding="utf-8").read(), open(PIECES, "rb").read())
    block = token_links.Block(0)
    for row in documents.collect():
        block.add(tokens, row.doc_id, (row.text or "").encode())
        block.link(tokens)
    assert sorted(row[:6] for row in block.rows) == sorted(tuple(row)[:6] for row in whole)


def test_products_equal_dense_ones():
    choice = np.random.default_rng(0)
    for _ in range(20):
        rows, middle, columns = choice.integers(1, 9, 3)
        left, right = choice.integers(0, 2, (rows, middle)), choice.integers(0, 2, (middle, columns))
        sparse = [token_links.Rows(token_links.starts_of(m.sum(1)), np.nonzero(m)[1]) for m in (left, right)]
        dense = np.zeros((rows, columns), int)
        for row, column, value in token_links.product(*sparse, step=3):
            dense[row, column] = value
        assert (dense == left @ right).all()


# --- clustering -----------------------------------------------------------------


def clustered_one_by_one(vectors, clusters, rounds):
    rows = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [rows[i] for i in first]

    def closest(row):
        return min((sum((x - y) ** 2 for x, y in zip(row, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for row in rows.values():
            members[closest(row)[1]].append(row)
        centroids = [[sum(x) // len(x) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    return {i: closest(row) for i, row in rows.items()}, centroids


def test_clusters_equal_those_of_all_distances(spark):
    choice = np.random.default_rng(3)
    vectors = {i: (choice.normal(i % 5, 0.3, 64) * choice.choice([0.1, 1, 3])).tolist() for i in range(400)}
    vectors |= {400 + i: vectors[i] for i in range(30)} | {900: [0.0] * 64, 901: [0.0] * 64}
    odd = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [1.0] * 63 + [None]), (1004, [math.nan] * 64), (1005, [math.inf] * 64)]
    rows = [(i, v, 7, 8) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, distance long").repartition(4)
    expected, centroids = clustered_one_by_one(vectors, 16, 3)
    found = clustering.cluster_vectors(table).collect()
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == expected and len(found) == len(expected)
    totals = Counter()
    for distance, cluster in expected.values():
        totals[cluster] += distance
    for row in found:
        assert (row.cluster_inertia, row.inertia) == (totals[row.cluster], sum(totals.values()))
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_search_returns_the_smallest_of_equal_centroids():
    centroids = np.array([[4, 0], [0, 4], [0, 4], [4, 4], [-3, -3]])
    found, distances = clustering.nearest(np.array([[0, 0], [2, 2], [0, 5], [-9, 9]]), centroids)
    assert found.tolist() == [0, 0, 1, 1] and distances.tolist() == [16, 8, 1, 106]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [-1e300] * 64), (3, [-0.1] * 64)], schema)
    assert sorted((r.vec_id, r.distance, r.inertia) for r in clustering.cluster_vectors(few).collect()) == [(1, 0, 0), (3, 0, 0)]
    assert clustering.cluster_vectors(few.limit(0)).collect() == []


# --- whole tables -------------------------------------------------------------------


def test_empty_tables_give_empty_results(empty):
    assert windows.pack_windows(empty, BYTES).collect() == []
    assert token_links.link_tokens(empty, BYTES, PIECES).collect() == []


def test_queries_cover_every_row(spark, tiny_dir):
    documents = spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert queries.linked_tokens(spark, tiny_dir).count() == documents
    assert queries.windowed_documents(spark, tiny_dir).where("start = 0").count() == documents
    assert queries.clustered_embeddings(spark, tiny_dir).count() == spark.read.parquet(f"{tiny_dir}/embeddings.parquet").count()
