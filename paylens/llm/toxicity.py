"""Toxicity by a chain of linear classifiers.

The chain predicts one category after the other.  Each model sees the words of
a text and the probabilities of the earlier categories.  What later models are
trained with comes from models that have not seen the document, so they learn
how far earlier predictions can be trusted on new texts.

Insults are mostly told by their stem, whatever their ending, so a word stands
for its first 4, 5 and 6 letters."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paylens.llm.words import utf8

STEM_LENGTHS = (4, 5, 6)
HASH_BITS = 22
FOLDS = 3
MAX_TRAINING_DOCUMENTS = 6_000
SELECTED_STEMS = 600
STEPS = 300
PENALTY = 1e-3
THRESHOLD = 0.5
CACHED_WORDS = 500_000


def stems(word: bytes) -> list[int]:
    """Hashes of a word's stems, longest last; short words have but one."""
    return [zlib.crc32(stem) >> (32 - HASH_BITS) for stem in dict.fromkeys(word[:n] for n in STEM_LENGTHS)]


@dataclass
class LinearModel:
    """The log-odds of a category: ``bias``, ``stems`` weights for every
    different word, and one weight for each earlier probability."""

    bias: float
    stems: dict[int, float]
    earlier: np.ndarray

    def probability(self, by_words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + by_words + earlier @ self.earlier, -30, 30)))


@dataclass
class StemCounts:
    """Which stems (``stem``) rows (``row``) have, in how many words (``count``).

    ``stem`` counts the stems that occur; ``hashes`` has their hashes, in order."""

    hashes: np.ndarray
    rows: int
    row: np.ndarray
    stem: np.ndarray
    count: np.ndarray

    def where(self, chosen: np.ndarray) -> StemCounts:
        """The chosen rows, numbered anew."""
        inside, number = chosen[self.row], np.cumsum(chosen) - 1
        return StemCounts(self.hashes, int(chosen.sum()), number[self.row[inside]], self.stem[inside], self.count[inside])

    def weighed(self, weights: dict[int, float]) -> np.ndarray:
        """The sum of a row's stem weights, for every row."""
        of_stem = np.zeros(len(self.hashes))
        of_stem[np.searchsorted(self.hashes, list(weights))] = list(weights.values())
        return np.bincount(self.row, weights=self.count * of_stem[self.stem], minlength=self.rows)


def fit(known: StemCounts, label: np.ndarray, earlier: np.ndarray) -> LinearModel:
    """Logistic regression on the stems that tell the classes apart best."""
    with_stem = np.bincount(known.stem, minlength=len(known.hashes))
    positive = np.bincount(known.stem, weights=label[known.row], minlength=len(known.hashes))
    expected = with_stem * label.mean()
    strength = (positive - expected) ** 2 / np.maximum(expected * (1 - with_stem / (known.rows + 1)), 1e-9)
    chosen = np.argsort(-np.where(with_stem > 2, strength, 0), kind="stable")[:SELECTED_STEMS]
    column = np.full(len(known.hashes), -1)
    column[chosen] = np.arange(len(chosen))
    used = column[known.stem] >= 0
    x = np.zeros((known.rows, len(chosen) + earlier.shape[1]))
    x[known.row[used], column[known.stem[used]]] = known.count[used]
    x[:, len(chosen) :] = earlier
    scale = np.maximum(np.sqrt((x**2).mean(axis=0)), 1e-2)
    x /= scale
    # Nesterov's gradient steps, as long as the steepest direction allows.
    direction = np.ones(x.shape[1])
    for _ in range(20):
        direction = x.T @ (x @ direction)
        direction /= np.linalg.norm(direction) or 1
    step = 1 / (0.25 * (np.linalg.norm(x @ direction) ** 2 / len(x) + 1) + PENALTY)
    rate = np.clip(label.mean(), 1e-4, 1 - 1e-4)
    weights, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    bias = ahead_bias = float(np.log(rate / (1 - rate)))
    for number in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - label
        new = ahead - step * (x.T @ error / len(x) + PENALTY * ahead)
        new_bias = ahead_bias - step * error.mean()
        momentum = number / (number + 3)
        ahead, ahead_bias = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    weights /= scale
    return LinearModel(bias, dict(zip(known.hashes[chosen].tolist(), weights.tolist())), weights[len(chosen) :])


def fit_chain(known: StemCounts, labels: np.ndarray) -> list[LinearModel]:
    """A model for each column of ``labels``, in turn."""
    models, earlier = [], np.zeros((known.rows, 0))
    for category in range(labels.shape[1]):
        label = labels[:, category]
        models.append(fit(known, label, earlier))
        unseen = np.zeros(known.rows)
        if category + 1 < labels.shape[1]:
            for fold in range(min(FOLDS, known.rows)):
                held = np.arange(known.rows) % FOLDS == fold
                if not held.all():
                    model = fit(known.where(~held), label[~held], earlier[~held])
                    unseen[held] = model.probability(known.where(held).weighed(model.stems), earlier[held])
        earlier = np.column_stack([earlier, unseen])
    return models


def train_chain(
    documents: DataFrame, labels: DataFrame, categories: list[str], max_documents: int = MAX_TRAINING_DOCUMENTS
) -> list[LinearModel]:
    """A model for each category, in order.

    ``labels`` has doc_id and a 0/1 column for each category; rows with a null
    don't count.  At most ``max_documents`` labelled documents are used, those
    whose ids have the smallest hashes; they are all that reaches the driver."""
    chosen = labels.select("doc_id", *categories).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def to_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int32())
        for batch in batches:
            found = [[s for w in set(text.lower().split()) for s in stems(w)] for text in utf8(batch.column("text"))]
            counted = [np.unique(np.array(of, np.int32), return_counts=True) for of in found]
            columns = [pa.array([of[part] for of in counted], kind) for part in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in categories), *columns], [*categories, "stems", "counts"]
            )

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(*categories, "text")
    schema = ", ".join(f"{c} {labels.schema[c].dataType.simpleString()}" for c in categories)
    sample = texts.mapInArrow(to_stems, f"{schema}, stems array<int>, counts array<int>").toArrow().combine_chunks()
    if not len(sample):
        return [LinearModel(-30.0, {}, np.zeros(n)) for n in range(len(categories))]
    lists = sample.column("stems")
    row = np.repeat(np.arange(len(sample), dtype=np.int32), np.asarray(pc.list_value_length(lists)))
    stem, count = (np.asarray(pc.list_flatten(sample.column(c))) for c in ("stems", "counts"))
    known = np.column_stack([np.asarray(sample.column(c), float) for c in categories])
    occurs = np.zeros(2**HASH_BITS, bool)
    occurs[stem] = True
    number = np.cumsum(occurs, dtype=np.int32) - 1
    return fit_chain(StemCounts(np.flatnonzero(occurs), len(sample), row, number[stem], count), known)


class WordWeights(dict):
    """The weight of a word: the sum over its stems."""

    def __init__(self, stem_weights: dict[int, float]):
        self.stem_weights = stem_weights

    def __missing__(self, word: bytes) -> float:
        weight = sum(self.stem_weights.get(stem, 0.0) for stem in stems(word))
        if len(self) < CACHED_WORDS:
            self[word] = weight
        return weight


def score(documents: DataFrame, models: list[LinearModel], categories: list[str]) -> DataFrame:
    """``documents`` (doc_id, text and more) with the probability of each
    category, as <category>_probability.  A null text counts as an empty one."""
    names = [f"{category}_probability" for category in categories]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [WordWeights(model.stems) for model in models]
        for batch in batches:
            by_words = np.array(
                [
                    [sum(map(of.__getitem__, words)) for of in weights]
                    for words in (set(text.lower().split()) for text in utf8(batch.column("text")))
                ]
            ).reshape(-1, len(models))
            earlier = np.zeros((len(by_words), 0))
            for model, column in zip(models, by_words.T):
                earlier = np.column_stack([earlier, model.probability(column, earlier)])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, earlier.T)], [*batch.schema.names, *names])

    rows = documents.drop(*names)
    return rows.mapInArrow(judge, StructType([*rows.schema, *(StructField(name, DoubleType()) for name in names)]))
