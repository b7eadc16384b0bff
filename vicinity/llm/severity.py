"""Toxicity grades by cumulative-link (ordinal logistic) regression on word presence.

The chance that a text's grade is above ``k`` is ``sigmoid(w . x - t_k)``: all
thresholds share the weights ``w``, so grades stay ordered. Features are the
distinct words and word beginnings of the whole text. Those of all training
rows are weighed, for and against toxicity; a penalty on the sum of absolute
weights leaves at zero those that add nothing. The expected severity is the
mean of the grades by their chances.

A null, empty or wordless text has grade 0 and severity 0. Every row is graded
by its own text, so repeated rows get equal grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.llm.batches import add_columns, keep_rows
from vicinity.llm.words import word_and_head_hashes

MAX_LABELS = 4_000
HEADS = (4, 5, 6)
#: Chance makes words look telling by an amount that shrinks with the square root of the number of texts.
PENALTY = 0.1
FINAL_SHARE = 0.1


def distinct_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text index, hash of a word or word beginning), each once, ordered by text."""
    words, ends = word_and_head_hashes(texts, HEADS)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0) * words.shape[1])
    words = words.ravel()
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.ones(len(words), dtype=bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    return owner[first], words[first]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """Feature hashes in ascending order, their weights, the grades above 0 and the threshold below each of them."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the chance of each grade above 0 or a higher one."""
        words, ends = word_and_head_hashes(texts, HEADS)
        columns, words = words.shape[1], words.ravel()
        scores = np.zeros(len(texts))
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
            hit = np.flatnonzero(self.vocabulary[at] == words)
            owner = np.searchsorted(ends, hit // columns, side="right")
            pairs = np.unique(owner * len(self.vocabulary) + at[hit])
            np.add.at(scores, pairs // len(self.vocabulary), self.weights[pairs % len(self.vocabulary)])
        out = _sigmoid(scores[:, None] - self.thresholds)
        out[np.diff(ends, prepend=0) == 0] = 0.0
        return out


def training_rows(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """``(doc_id, flag, words)`` of at most ``max_labels`` labelled documents, the
    same ones on every run. ``labels`` has ``doc_id`` and the grade ``flag``; the highest one counts."""
    chosen = (
        labels.select("doc_id", F.col("flag").cast("int").alias("flag"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("flag").alias("flag"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    # At most max_labels rows of two numbers, so the broadcast is bounded.
    joined = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "flag", "text")

    def to_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, words = distinct_features(batch.column("text").to_pylist())
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], names=["doc_id", "flag", "words"])

    return joined.mapInArrow(to_words, "doc_id bigint, flag int, words array<bigint>")


def _fit_active(present: np.ndarray, above: np.ndarray, weights: np.ndarray, thresholds: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for a dense table of features, by accelerated proximal gradient steps."""
    n, levels = above.shape
    rate = 4 * n / (levels * (np.linalg.eigvalsh(present.T @ present)[-1] + n))
    theta = ahead = np.concatenate((weights, thresholds))
    size, pace = len(weights), 1.0
    for _ in range(steps):
        error = _sigmoid((present @ ahead[:size])[:, None] - ahead[size:]) - above
        moved = ahead - rate * np.concatenate((present.T @ error.sum(axis=1), -error.sum(axis=0))) / n
        moved[:size] = np.sign(moved[:size]) * np.maximum(np.abs(moved[:size]) - rate * penalty, 0)
        if (ahead - moved) @ (moved - theta) > 0:  # momentum leads uphill
            pace = 1.0
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved + (pace - 1) / faster * (moved - theta)
        theta, pace = moved, faster
    return theta[:size], theta[size:]


def fit_ordinal(
    owner: np.ndarray, feature: np.ndarray, above: np.ndarray, n_features: int, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model.

    ``(owner, feature)`` lists the features present in each row; ``above`` says
    per row and threshold whether the grade is above it. Features whose weight
    would lower the loss by more than its penalty join the fit until there are none.
    Those that have a weight by then are fitted again with ``FINAL_SHARE`` of the penalty, since
    what tells them from chance makes their weights too small.
    """
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(n_features), np.log(1 / share - 1)
    active = np.zeros(n_features, dtype=bool)
    penalty = PENALTY / np.sqrt(len(above))

    def refit(penalty: float, steps: int) -> np.ndarray:
        column = np.cumsum(active) - 1
        used = active[feature]
        present = np.zeros((len(above), int(active.sum())))
        present[owner[used], column[feature[used]]] = 1
        weights[active], levels = _fit_active(present, above, weights[active], thresholds, penalty, steps)
        return levels

    while True:
        scores = np.bincount(owner, weights=weights[feature], minlength=len(above))
        error = (_sigmoid(scores[:, None] - thresholds) - above).sum(axis=1)
        slope = np.abs(np.bincount(feature, weights=error[owner], minlength=n_features)) / len(above)
        slope[active] = 0
        joining = np.flatnonzero(slope > 1.05 * penalty)
        if not len(joining):
            break
        # The strongest go first, since they often leave nothing to the others.
        active[joining[slope[joining] >= slope.max() / 2]] = True
        thresholds = refit(penalty, steps)
    active = weights != 0
    if active.any():
        thresholds = refit(FINAL_SHARE * penalty, 3 * steps)
    return weights, np.maximum.accumulate(thresholds)


def fit(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> SeverityModel:
    """Fit on a bounded sample of labelled rows, with one threshold for each grade above 0 among them.

    Texts with the same features count once, by their highest grade, so that a
    much copied text does not pass for evidence. Without labels above 0, every
    text gets a severity near 0.
    """
    rows = training_rows(documents, labels, max_labels).groupBy("words").agg(F.max("flag").alias("flag"), F.min("doc_id").alias("first"))
    table = rows.orderBy("first").select("flag", "words").toArrow().combine_chunks()
    flags = table.column("flag").to_numpy()
    grades = np.unique(flags[flags > 0])
    if not len(grades):
        return SeverityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.array([1]), np.array([20.0]))
    lists = table.column("words")
    owner = np.repeat(np.arange(len(flags)), pc.list_value_length(lists).to_numpy())
    vocabulary, feature = np.unique(pc.list_flatten(lists).to_numpy().view(np.uint64), return_inverse=True)
    weights, thresholds = fit_ordinal(owner, feature, (flags[:, None] >= grades).astype(float), len(vocabulary))
    return SeverityModel(vocabulary[weights != 0], weights[weights != 0], grades, thresholds)


def score(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``expected_severity`` (0 to the highest grade),
    ``severity`` (the most likely grade) and ``toxic`` (a grade above 0 is more likely than not)."""

    def compute(texts: list[str | None]) -> dict[str, object]:
        above = model.chances(texts)
        exact = -np.diff(np.column_stack((np.ones(len(texts)), above, np.zeros(len(texts)))), axis=1)
        return {
            "expected_severity": above @ np.diff(model.grades, prepend=0),
            "severity": np.append(0, model.grades)[exact.argmax(axis=1)].astype(np.int32),
            "toxic": above[:, 0] >= 0.5,
        }

    return add_columns(documents, text, "expected_severity double, severity int, toxic boolean", compute)


def without_toxic(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents that are more likely than not of grade 0, columns unchanged."""
    return keep_rows(documents, text, lambda texts: model.chances(texts)[:, 0] < 0.5)
