"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter trigram weights (log count times inverse
document frequency, hashed to a fixed width, length one). Spherical k-means
splits each language's labelled sample into a few centroids; a text takes the
language of the centroid with the highest cosine and is rejected when even
that one is too far away. Cosines grow with the text, in foreign languages
too, so how far is too far is learned by size: from labelled texts, and their
beginnings, that the centroids they are compared with have not seen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from leaguebook.session import shared_dir

WIDTH = 1 << 13
UNDETERMINED = "und"
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """Each code point, or 0 where it is not a letter."""
    if not _letters:
        points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
        _letters.append(np.where(is_letter, points, 0).astype(np.uint32))
    return _letters[0]


def trigram_counts(text: str | None, piece: int = 1 << 20) -> np.ndarray:
    """Hashed counts of the letter trigrams of the whole text; words are set off by one gap.

    All zero when the text is None or has no letter.
    """
    counts = np.zeros(WIDTH, dtype=np.int64)
    for at in range(0, len(text or ""), piece):
        part = text[max(at - 2, 0):at + piece].lower()
        points = _letter_table()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        points = np.concatenate(([0], points, [0])).astype(np.uint32)
        points = points[np.concatenate(([True], (points[1:] | points[:-1]) > 0))]
        if len(points) < 3:
            continue
        grams = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77)) + points[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13), minlength=WIDTH)
    return counts


@dataclass
class CentroidModel:
    """Centroids as rows; ``languages`` names the language of each.

    ``least_cosines`` has the lowest cosine accepted for texts with 1, 2-3, 4-7, ... distinct trigrams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the nearest centroid for each row of trigram counts."""
        cosines = _unit(np.log1p(counts, dtype=np.float32) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is rejected for each text."""
        counts = np.stack([trigram_counts(t) for t in texts])
        known = counts.any(axis=1) & bool(self.languages)
        best, score = self.nearest(counts) if self.languages else (np.zeros(len(counts), int), np.zeros(len(counts)))
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        score = np.where(known, score, 0).astype(np.float64)
        return names, score, ~known | (score < self.least_cosines[_size_class(np.count_nonzero(counts, axis=1))])


def _size_class(distinct: np.ndarray) -> np.ndarray:
    """Number of times that a count of distinct trigrams can be halved."""
    return np.log2(np.maximum(distinct, 1)).astype(int)


def _beginnings(text: str) -> list[str]:
    """The text and its first 8, 16, 32, ... characters."""
    return [text, *(text[:1 << k] for k in range(3, (len(text) - 1).bit_length()))]


def _least_cosines(sizes: np.ndarray, cosines: np.ndarray, max_distance: float) -> np.ndarray:
    """The lowest cosine to accept in each size class, from those of labelled texts.

    It is a third to a half of what all but one in 500 texts reach: short
    texts scatter more, so the lower that is, the more room is left below.
    A class without texts takes the value of the one before it.
    """
    least = np.full(WIDTH.bit_length(), 1 - max_distance)
    for k in range(len(least)):
        found = cosines[sizes == k]
        usual = np.quantile(found, 0.002) if len(found) else 0
        least[k] = max(1 - max_distance, usual * np.clip(usual, 1 / 3, 1 / 2)) if len(found) else least[max(k - 1, 0)]
    return least


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spread first centres; at most ``k`` unit centroids."""
    centres = rows[np.unique(np.linspace(0, len(rows) - 1, k).astype(int))]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == c].sum(axis=0) for c in np.unique(nearest)]))
    return centres


def fit_centroids(labelled: DataFrame, per_language: int = 400, centroids: int = 4,
                  max_distance: float = 0.97) -> CentroidModel:
    """Learn centroids from rows with doc_id, text and lang.

    About ``per_language`` rows of each language are used, picked by a hash of
    doc_id; rows without a language or a letter teach nothing. No usable row
    gives a model without centroids. Texts beyond ``max_distance`` (1 - cosine)
    are rejected at any size, longer ones from the distance learned for theirs.
    """
    spark = labelled.sparkSession
    shared_dir(spark)
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count()  # a row for each language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    picked = labelled.join(F.broadcast(sizes), "lang").where(share < per_language / F.col("count"))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                rows = [trigram_counts(t) for t in _beginnings(row.column("text")[0].as_py())]
                grams, same = [np.flatnonzero(r) for r in rows], pa.array(np.zeros(len(rows), np.int64))
                yield pa.RecordBatch.from_arrays([
                    row.column("doc_id").take(same), row.column("lang").take(same), pa.array([k == 0 for k in range(len(rows))]),
                    pa.array(grams, pa.list_(pa.int64())), pa.array([r[g] for r, g in zip(rows, grams)], pa.list_(pa.int64()))],
                    ["doc_id", "lang", "whole", "grams", "counts"])

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    sample = (picked.select("doc_id", "lang", "text").mapInArrow(sparse, f"doc_id {id_type}, lang string, whole boolean, grams array<long>, counts array<long>")
              .where("size(grams) > 0").checkpoint())
    seen = sample.where("whole").select(F.explode("grams").alias("gram")).groupBy("gram").count().toPandas()  # WIDTH rows at most
    total = sample.where("whole").count()
    frequency = np.zeros(WIDTH)
    frequency[seen["gram"]] = seen["count"]
    idf = (np.log((1 + total) / (1 + frequency)) + 0.1).astype(np.float32)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        whole = group[group["whole"]].sort_values("doc_id")
        rows = np.zeros((len(whole), WIDTH), dtype=np.float32)
        for row, grams, counts in zip(rows, whole["grams"], whole["counts"]):
            row[grams] = np.log1p(counts)
        rows = _unit(rows * idf)
        centres, sizes, cosines = _cluster(rows, centroids), [], []
        if len(rows) > 1:
            half, unseen = _cluster(rows[::2], centroids), group[group["doc_id"].isin(whole["doc_id"].iloc[1::2])]
            for grams, counts in zip(unseen["grams"], unseen["counts"]):
                weights = np.log1p(counts) * idf[grams]
                sizes.append(len(grams))
                cosines.append((half[:, grams] @ weights).max() / np.linalg.norm(weights))
        parts = len(centres)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "part": range(parts), "centre": list(centres),
                             "sizes": [sizes, *[[]] * (parts - 1)], "cosines": [cosines, *[[]] * (parts - 1)]})

    fitted = (sample.groupBy("lang").applyInPandas(cluster, "lang string, part int, centre array<float>, sizes array<int>, cosines array<double>")
              .toPandas().sort_values(["lang", "part"]))
    sizes, cosines = (np.concatenate([np.zeros(0), *fitted[c]]) for c in ("sizes", "cosines"))
    return CentroidModel(idf, np.array(fitted["centre"].tolist(), dtype=np.float32).reshape(-1, WIDTH),
                         fitted["lang"].tolist(), _least_cosines(_size_class(sizes), cosines, max_distance))


def identify_languages(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of ``docs``.

    ``score`` is the cosine to the nearest centroid. A text that is NULL or
    has no letter, or any text under a model without centroids, is ``und``
    with score 0 and rejected; other texts keep their nearest language and
    are rejected below the model's least cosine for their size.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                names, score, rejected = model.judge(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                                                 ["doc_id", "lang_pred", "score", "rejected"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, all columns kept, without moving them."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(~model.judge(part.column(column).to_pylist())[2]))

    column = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)


def is_held_out() -> Column:
    """A fifth of all documents, by checksum of doc_id, kept from training; NULL ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Languages of all documents by a model that never saw the held-out fifth."""
    model = fit_centroids(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
