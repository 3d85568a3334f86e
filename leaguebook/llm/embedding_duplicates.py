"""Near-equal embedding vectors of one label, linked by their cosine.

Unit vectors are turned so that their leading components hold most of their
length. Vectors of a label are cut into tiles along the first component, and
tiles that lie too far apart on it never meet. Where two tiles meet, products
are added up a few leading components at a time: what the other components can
still add is bounded by the lengths of the two remainders, and pairs that
cannot reach the threshold are dropped before the rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leaguebook.llm.near_duplicates import connected
from leaguebook.llm.vectors import complete, matrix, runs, sliced, summed, widest
from leaguebook.session import shared_dir

TILE = 8192  # vectors; two tiles and a strip of their products take some 100 MB
_STRIP = 512
_BINS = 2048  # steps of the first component, by which vectors are put into tiles
_ROUNDING = 1e-9


def units(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors scaled to length 1; components are scaled first, so that no square is lost or infinite."""
    rows = matrix(vectors, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def leading_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes (as columns) in the order of how much of the unit vectors' length they hold."""
    def squares(batch: pa.RecordBatch) -> np.ndarray:
        rows = units(batch.column("embedding"), width)
        return (rows.T @ rows).ravel()

    total = summed(vectors.select("embedding"), squares)
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1] if total.size else np.eye(width)


def close_pairs(one: np.ndarray, other: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in ``one``, in ``other``) of unit vectors whose cosine is at least ``threshold``, strip by strip."""
    turned, against = one @ axes, other @ axes
    width = axes.shape[1]
    ends = sorted({-(-width // 4), -(-width // 2), width})

    def rests(rows: np.ndarray, end: int) -> np.ndarray:
        return np.linalg.norm(rows[:, end:], axis=1)

    bounds = [rests(against, end) for end in ends]
    for start in range(0, len(one), _STRIP):
        strip = turned[start:start + _STRIP]
        rows, columns, done = np.arange(len(strip)), np.arange(len(other)), 0
        products = np.zeros((len(strip), len(other)))
        for end, bound in zip(ends, bounds):
            products += strip[rows, done:end] @ against[columns, done:end].T
            possible = products + np.outer(rests(strip, end)[rows], bound[columns]) >= threshold - _ROUNDING
            live_rows, live_columns = possible.any(axis=1), possible.any(axis=0)
            possible, products = possible[live_rows][:, live_columns], products[live_rows][:, live_columns]
            rows, columns, done = rows[live_rows], columns[live_columns], end
        i, j = np.nonzero(possible)
        score, i, j = products[i, j], rows[i] + start, columns[j]
        near = np.flatnonzero(np.abs(score - threshold) <= _ROUNDING)  # too close to tell after turning
        score[near] = np.einsum("ij,ij->i", one[i[near]], other[j[near]])
        linked = score >= threshold
        yield i[linked], j[linked]


def joined(groups: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``groups`` (the smallest position within reach of each position) after linking the positions ``i`` with ``j``."""
    while True:
        least = np.minimum(groups[i], groups[j])
        lower = groups.copy()
        for ends in (groups[i], groups[j], i, j):
            np.minimum.at(lower, ends, least)
        lower = lower[lower]
        if (lower == groups).all():
            return groups
        groups = lower


def _tile_links(distinct: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """id, links (copies of linked vectors) and group (a linked vector or itself) for each pair of tiles a vector has links in."""
    width = len(axes)
    schema = distinct.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = units(batch.column("embedding"), width) @ axes[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.floor(first * _BINS / 2).astype(np.int32))],
                                             ["label", "embedding", "vec_id", "copies", "bin"])

    placed = distinct.select("label", "embedding", "vec_id", "copies").mapInArrow(
        place, f"label {distinct.schema['label'].dataType.simpleString()}, embedding {schema}, vec_id long, copies long, bin int")
    tiles = sliced(placed, ["label"], "bin", TILE).checkpoint()
    spans = tiles.groupBy("label", "slice").agg(F.min("bin").alias("low"), F.max("bin").alias("high"))
    reach = int(np.ceil(np.sqrt(max(2 - 2 * threshold, 0)) * _BINS / 2)) + 1  # linked unit vectors are no farther apart
    near = (F.col("low_b") - F.col("high_a") <= reach) & (F.col("low_a") - F.col("high_b") <= reach)
    met = (spans.toDF("label", "a", "low_a", "high_a").join(spans.toDF("label", "b", "low_b", "high_b"), "label")
           .where((F.col("a") <= F.col("b")) & near).select("label", "a", "b"))
    ends = met.select("label", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("slice"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (a, b, *_), rows in runs(batches, ["a", "b", "label"]):
            rows = rows.sort_by("vec_id")
            ids, copies, side = (rows[c].to_numpy() for c in ("vec_id", "copies", "slice"))
            vectors = units(rows["embedding"], width)
            one, other = np.flatnonzero(side == a), np.flatnonzero(side == b)
            links, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for i, j in close_pairs(vectors[one], vectors[other], axes, threshold):
                i, j = one[i], other[j]
                i, j = i[i != j], j[i != j]
                np.add.at(links, i, copies[j])
                if a != b:  # within one tile every pair comes both ways
                    np.add.at(links, j, copies[i])
                groups = joined(groups, i, j)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[groups[found]])], ["id", "links", "group"])

    parts = 4 * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, much work: not to be merged
    return (tiles.drop("bin").join(ends, ["label", "slice"]).repartition(parts, "label", "a", "b").sortWithinPartitions("label", "a", "b")
            .mapInArrow(compare, "id long, links long, group long"))


def link_similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Rows of equal label are linked when the cosine of their vectors is at
    least ``threshold`` (above 0). ``n_links`` counts the other rows linked
    directly, equal vectors included; ``component_id`` is the smallest vec_id
    within reach of links and ``kept`` marks that row. Rows without a vec_id, a
    label or a vector, and vectors that are zero or hold NULL, NaN or infinite
    components, are linked with nothing and kept. Every pair is decided;
    equal vectors are compared once, whatever their number.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete("embedding") & F.exists("embedding", lambda x: x != 0)
    distinct = (rows.where(usable).groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint())
    axes = leading_axes(distinct, widest(distinct, "embedding"))
    if not len(axes):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = _tile_links(distinct, axes, threshold).checkpoint()
    groups = connected(found.where("id != group").select(F.col("id").alias("a"), F.col("group").alias("b")))
    counts = found.groupBy(F.col("id").alias("vec_id")).agg(F.sum("links").alias("links"))
    judged = (distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("group", "vec_id").alias("component")))
    whole = rows.where(usable).join(judged, ["label", "embedding"])
    result = whole.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
