"""Predict toxicity with a chain of linear classifiers.

Categories are predicted one after another; each model also sees the
probabilities of the categories before it. For training these come from models
that did not see the row (out-of-fold predictions), so that later models learn
how far earlier ones can be trusted.

Models are fitted on a bounded sample of labelled documents; the documents
themselves are read and scored where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.decontamination import words
from ledgerlink.llm.frames import give_back

SAMPLE_ROWS, FEATURES, FOLDS = 8_000, 512, 5


def features(text: bytes) -> set[int]:
    """Hashes of what a text holds: its words, their beginnings, and how repetitive and how full of signs it is."""
    own = words(text)
    distinct = set(own)
    held = distinct | {b"<" + w[:n] for w in distinct if len(w) > 4 for n in (4, 5)}
    held.add(b" repeats %d" % (10 * len(distinct) // max(1, len(own))))
    held.add(b" signs %d" % (20 * (len(text) - sum(map(len, own))) // max(1, len(text))))
    return {*map(hash_feature, held)}


def hash_feature(feature: bytes) -> int:
    return xxhash.xxh32_intdigest(feature)


class Rows:
    """Binary features of documents, as column numbers row after row, and dense columns beside them."""

    def __init__(self, columns: list[np.ndarray], width: int, dense: np.ndarray):
        self.sizes = np.array([len(c) for c in columns], np.int64)
        self.flat = np.concatenate([np.empty(0, np.int64), *columns]).astype(np.int64)
        self.row = np.repeat(np.arange(len(columns)), self.sizes)
        self.width, self.dense = width, dense

    def scores(self, weight: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.row, weight[self.flat], minlength=len(self.sizes))
        return sparse + self.dense @ weight[self.width:]

    def gradient(self, slope: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(self.flat, slope[self.row], minlength=self.width), slope @ self.dense])


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: Rows, label: np.ndarray, use: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on the rows with ``use`` 1, by gradient steps scaled per weight (Adam)."""
    weight = np.zeros(rows.width + rows.dense.shape[1])
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        slope = use * (probability(rows.scores(weight)) - label) / max(1, use.sum())
        gradient = rows.gradient(slope) + penalty * weight
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weight -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weight


class Chain:
    """Classifiers for the columns of ``labels``, in order, over the features that tell the classes apart best."""

    def __init__(self, held: list[np.ndarray], labels: np.ndarray, size: int = FEATURES, folds: int = FOLDS):
        every = np.concatenate([np.empty(0, np.int64), *held])
        known, column = np.unique(every, return_inverse=True)
        count = np.bincount(column, minlength=len(known))
        row = np.repeat(np.arange(len(held)), [len(h) for h in held])
        chosen: set[int] = set()
        for label in labels.T:
            share = label.mean() if len(label) else 0
            apart = np.abs(np.bincount(column, label[row], minlength=len(known)) - share * count)
            apart = apart / np.sqrt(count * max(share * (1 - share), 1e-9) + 1)
            chosen.update(np.argsort(-apart, kind="stable")[:size // labels.shape[1]].tolist())
        self.column = {int(known[c]): k for k, c in enumerate(sorted(chosen))}
        held = [self.columns(own) for own in held]
        fold, before, self.weights = np.arange(len(held)) % folds, np.ones((len(held), 1)), []
        for k, label in enumerate(labels.T):
            rows = Rows(held, len(self.column), before)
            self.weights.append(fit(rows, label, np.ones(len(label))))
            if k + 1 == labels.shape[1]:
                break  # no later model asks for the last one's predictions
            apart = np.zeros(len(held))
            for f in range(folds):
                apart[fold == f] = probability(rows.scores(fit(rows, label, fold != f)))[fold == f]
            before = np.column_stack([before, apart])

    def columns(self, own) -> np.ndarray:
        """The columns of those of a text's features that the models know; the rest needn't be kept."""
        return np.array(sorted(c for h in own if (c := self.column.get(int(h))) is not None), np.int64)

    def predict(self, held: list[np.ndarray]) -> np.ndarray:
        """The probability of each category, a column each, for the ``columns`` of some texts."""
        before = np.ones((len(held), 1))
        rows = Rows(held, len(self.column), before)
        for weight in self.weights:
            rows.dense = before
            before = np.column_stack([before, probability(rows.scores(weight))])
        return before[:, 1:]


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
          text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit a chain on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Labels are 0 or 1; rows with a null label, or without a document, are left out.
    Without any rows, every probability is one half. The models use the
    ``FEATURES`` features that tell the classes apart best; the choice is made over the whole sample.
    """
    sample = (labels.select(F.col(id_col).alias("labelled"), *[F.col(c).cast("double").alias(f"label_{k}")
                                                                for k, c in enumerate(categories)]).na.drop()
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))

    @F.arrow_udf("array<long>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(features(t.as_py() or b"")) for t in texts.cast(pa.binary())], pa.list_(pa.int64()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(sample), F.col("id") == F.col("labelled"))
            .select("labelled", *[f"label_{k}" for k in range(len(categories))], held("text").alias("held"))
            .toArrow().sort_by("labelled"))
    values = np.column_stack([rows.column(f"label_{k}").to_numpy() for k in range(len(categories))])
    return Chain([np.array(h.as_py(), np.int64) for h in rows.column("held")], values)


def predict(docs: DataFrame, chain: Chain, categories: Sequence[str], text_col: str = "text",
            name: str = "predicted") -> DataFrame:
    """``docs`` with a struct column ``name`` of each category's probability; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf(f"struct<{','.join(f'`{c}`:double' for c in categories)}>")
    def of(texts: pa.Array) -> pa.Array:
        chain = sent.value
        found = chain.predict([chain.columns(features(t.as_py() or b"")) for t in texts.cast(pa.binary())])
        give_back()
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], list(categories))

    text: Column = F.col(text_col)
    return docs.withColumn(name, of(text))
