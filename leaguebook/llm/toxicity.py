"""Severity of toxic language by cumulative-link regression on the words of a text.

With weights w and ascending thresholds t, a text with features x is above
grade k with probability 1 / (1 + exp(t_k - w.x)). All thresholds share the
weights, so every grade's examples teach which words matter. The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leaguebook.llm.words import text_slices, word_hashes

WIDTH = 1 << 18


@dataclass
class SeverityModel:
    """Weights of hashed words and thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade for each sum of word weights."""
        return _sigmoid(scores[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed word of every distinct word in every text, in row order."""
    hashes, bounds = word_hashes(texts, plain=True)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))
    both = np.unique(rows * WIDTH + (hashes >> np.uint64(46)).astype(np.int64))
    return both // WIDTH, both % WIDTH


def severity_grades(toxic: np.ndarray, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 for clean texts, else 1 to 3 by how much abusive vocabulary a text has.

    A word is abusive if it marks toxic texts: in at least five of them, and
    20 times as frequent there as in clean ones. One such word, or none, is
    mild (1); up to four are clear (2), more are severe (3).
    """
    there = np.bincount(words[toxic[rows]], minlength=WIDTH)
    clean = np.bincount(words[~toxic[rows]], minlength=WIDTH)
    share = (there / max(toxic.sum(), 1)) / ((clean + 0.5) / max((~toxic).sum(), 1))
    abusive = np.bincount(rows[((there >= 5) & (share >= 20))[words]], minlength=len(toxic))
    return np.where(toxic, 1 + (abusive > 1) + (abusive > 4), 0)


def fit_severity(grades: np.ndarray, rows: np.ndarray, words: np.ndarray, rounds: int = 300, penalty: float = 0.0005,
                 telling: float = 5.0) -> SeverityModel:
    """Weights and thresholds of least penalised loss, by gradient steps scaled to each weight (Adam).

    Grades are 0 and up; thresholds start at the grades' overall log odds.
    Only words of five examples or more whose mean grade is at least
    ``telling`` standard errors from that of all examples get a weight.
    """
    seen = np.bincount(words, minlength=WIDTH)
    gap = np.bincount(words, weights=(grades - grades.mean())[rows], minlength=WIDTH) if len(rows) else np.zeros(WIDTH)
    tells = (seen >= 5) & (np.abs(gap) >= telling * np.sqrt(seen) * max(grades.std(), 1e-9)) if len(rows) else np.zeros(WIDTH, bool)
    rows, words = rows[tells[words]], words[tells[words]]
    n, top = len(grades), max(int(grades.max(initial=0)), 1)
    if not n:
        return SeverityModel(np.zeros(WIDTH, dtype=np.float32), np.full(top, np.inf))
    above = grades[:, None] > np.arange(top)
    share = (above.sum(axis=0) + 0.5) / (n + 1)
    used, words = np.unique(words, return_inverse=True)
    at = np.concatenate((np.zeros(len(used)), np.log((1 - share) / share)))
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        scores = np.bincount(rows, weights=at[words], minlength=n)
        errors = _sigmoid(scores[:, None] - at[len(used):]) - above
        slope = np.concatenate((np.bincount(words, weights=errors.sum(axis=1)[rows], minlength=len(used)) + penalty * n * at[:len(used)],
                                -errors.sum(axis=0)))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(WIDTH, dtype=np.float32)
    weights[used] = at[:len(used)]
    return SeverityModel(weights, np.sort(at[len(used):]))


def learn_severity(docs: DataFrame, labels: DataFrame, max_examples: int = 8_000) -> SeverityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most about ``max_examples`` labelled documents are used, picked by a
    hash of doc_id. Without any, every text is expected to be clean.
    """
    labels = labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, max_examples / max(labels.count(), 1))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows, words = distinct_words(part.column("text"))
                bounds = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), pa.ListArray.from_arrays(bounds, words.astype(np.int32))],
                                                 ["doc_id", "toxic", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # max_examples rows at most
              .mapInArrow(features, f"doc_id {id_type}, toxic boolean, words array<int>").toPandas().sort_values("doc_id"))
    toxic = sample["toxic"].to_numpy(dtype=bool)
    rows = np.repeat(np.arange(len(sample)), sample["words"].str.len().to_numpy(dtype=np.int64))
    words = np.concatenate([*sample["words"], np.zeros(0, np.int32)]).astype(np.int64)
    return fit_severity(severity_grades(toxic, rows, words), rows, words)


def rate_severity(docs: DataFrame, model: SeverityModel, toxic_from: float = 0.5) -> DataFrame:
    """doc_id, toxic and severity (0 to the highest grade) for every row of ``docs`` (doc_id, text).

    A text is toxic from an expected severity of ``toxic_from`` on. A NULL
    text counts as one without words.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows, words = distinct_words(part.column("text"))
                severity = model.expected(np.bincount(rows, weights=model.weights[words], minlength=part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(severity >= toxic_from), pa.array(severity)],
                                                 ["doc_id", "toxic", "severity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {id_type}, toxic boolean, severity double")
