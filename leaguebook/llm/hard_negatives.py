"""Hard negatives for training retrieval models: rows of another label that score just below an anchor's positives.

Anchors are joined into spanning trees of short edges. The score of a row at
an anchor lies within the edge's length times the row's length of its score at
the parent, so whole levels of a tree are bounded from the level above, and
only rows whose bounds reach into the wanted window are scored again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from leaguebook.llm.vectors import complete, matrix, runs, sliced, widest
from leaguebook.session import shared_dir

TREE = 1024  # anchors of one tree
TILE = 65536  # rows that a task holds while all anchors pass by
_CHUNK = 4096
_SIGNS = 12  # leading components whose signs bring similar anchors into one tree
_NONE = -np.inf


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and level of every point in a minimum spanning tree that starts at the first (level 0)."""
    squares = (points ** 2).sum(axis=1)
    nearest, open_ = np.full(len(points), np.inf), np.ones(len(points), dtype=bool)
    parent, level, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64), 0
    for _ in range(len(points) - 1):
        open_[at] = False
        away = squares + squares[at] - 2 * (points @ points[at])
        closer = open_ & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(open_, nearest, np.inf)))
        level[at] = level[parent[at]] + 1
    return parent, level


@dataclass
class Tree:
    """Anchors of one spanning tree, in ascending order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    parent: np.ndarray
    level: np.ndarray

    def scores(self, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Inner products of all anchors and ``rows``, minus infinity for those that need not be known.

        ``wanted`` says which rows could matter to some anchors, given their positions and the scores' bounds.
        """
        lengths = np.linalg.norm(rows, axis=1)
        edges = np.linalg.norm(self.points - self.points[self.parent], axis=1)
        known = np.full((len(self.ids), len(rows)), _NONE)
        low, high = known.copy(), -known
        for level in range(self.level.max() + 1):
            at = np.flatnonzero(self.level == level)
            slack = np.outer(edges[at], lengths) + 0.5  # scores are whole numbers
            above = self.parent[at]
            low[at], high[at] = low[above] - slack, high[above] + slack
            open_ = wanted(at, low[at], high[at])
            some, columns = at[open_.any(axis=1)], np.flatnonzero(open_.any(axis=0))
            cells = np.ix_(some, columns)
            known[cells] = low[cells] = high[cells] = self.points[some] @ rows[columns].T
        return known


def best(keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, first: int) -> np.ndarray:
    """Positions of the ``first`` highest scores of every key, of equal ones those with the smaller id."""
    order = np.lexsort((ids, -scores, keys))
    keys = keys[order]
    return order[np.arange(len(keys)) - np.searchsorted(keys, keys) < first]


def leading(scores: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``first`` highest finite scores of every row, and of all that equal the last of them."""
    least = np.partition(scores, -first, axis=1)[:, [-first]] if scores.shape[1] > first else _NONE
    return np.nonzero((scores >= least) & (scores > _NONE))


def positives_of(tree: Tree, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """Anchor position, id and score of the ``first`` best rows of every anchor's own label, itself left out."""
    keys, others, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.full(len(tree.ids), _NONE)
    for start in range(0, len(ids), _CHUNK):
        part = slice(start, start + _CHUNK)
        fits = (tree.labels[:, None] == labels[part]) & (tree.ids[:, None] != ids[part])
        known = tree.scores(rows[part], lambda at, low, high: fits[at] & (high >= least[at, None]))
        i, j = leading(np.where(fits, known, _NONE), first)
        keys, others, scores = np.append(keys, i), np.append(others, ids[part][j]), np.append(scores, known[i, j])
        kept = best(keys, others, scores, first)
        keys, others, scores = keys[kept], others[kept], scores[kept]
        last = np.flatnonzero(np.arange(len(keys)) - np.searchsorted(keys, keys) == first - 1)
        least[keys[last]] = scores[last]
    return keys, others, scores


def negatives_of(tree: Tree, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, tops: np.ndarray, percent: int, first: int) -> tuple[np.ndarray, ...]:
    """Anchor position, positive's place, id and score of the ``first`` best rows of other labels below each positive.

    ``tops`` has the scores of every anchor's positives, NaN where there are fewer.
    """
    found = []
    below = np.nanmin(np.append(tops, np.full((len(tops), 1), np.inf), axis=1), axis=1)
    above = np.nanmax(np.append(tops, np.full((len(tops), 1), _NONE), axis=1), axis=1)
    for start in range(0, len(ids), _CHUNK):
        part = slice(start, start + _CHUNK)
        other = tree.labels[:, None] != labels[part]
        known = tree.scores(rows[part], lambda at, low, high: other[at] & (low <= above[at, None]) & (100 * high >= percent * below[at, None]))
        known[~other] = _NONE
        for place, top in enumerate(tops.T):
            within = (known <= top[:, None]) & (100 * known >= percent * top[:, None])
            i, j = leading(np.where(within, known, _NONE), first)
            found.append((i, np.full(len(i), place), ids[part][j], known[i, j]))
    keys, places, others, scores = (np.concatenate(c) for c in zip(*found))
    kept = best(keys * tops.shape[1] + places, others, scores, first)
    return keys[kept], places[kept], others[kept], scores[kept]


def _whole(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(vectors, width))


def _planted(anchors: DataFrame, width: int, scale: int) -> DataFrame:
    """``anchors`` with tree, parent and level; similar ones mostly share a tree."""
    signs = [F.when(F.get("embedding", F.lit(k)) > 0, 1 << k).otherwise(0) for k in range(_SIGNS)]
    placed = sliced(anchors.withColumn("signs", sum(signs, F.lit(0))), [], "signs", TREE)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, ["tree"]):
            parent, level = spanning_tree(_whole(rows["embedding"], width, scale))
            yield from rows.append_column("parent", pa.array(parent)).append_column("level", pa.array(level)).to_batches()

    trees = placed.select("vec_id", "label", "embedding", F.col("slice").cast("long").alias("tree"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trees.schema)
    parts = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return trees.repartition(parts, "tree").sortWithinPartitions("tree", "vec_id").mapInArrow(grow, f"{fields}, parent long, level long")


def _against_all(rows: DataFrame, trees: DataFrame, tiles: int, judge: Callable, schema: str, width: int, scale: int) -> DataFrame:
    """``judge`` of every tree and every tile of ``rows``; a task holds one tile while the trees pass by."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, tree), found in runs(batches, ["tile", "tree"]):
            ids, labels = (found[c].to_numpy() for c in ("vec_id", "label"))
            points = _whole(found["embedding"], width, scale)
            if tree < 0:
                once = np.append(True, ids[1:] != ids[:-1])
                tile = ids[once], labels[once], points[once]
            else:
                anchors = Tree(ids, labels, points, found["parent"].to_numpy(), found["level"].to_numpy())
                yield judge(anchors, *tile, found)

    tiled = rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles))).withColumn("tree", F.lit(-1).cast("long"))
    passing = trees.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))))
    return (tiled.unionByName(passing, allowMissingColumns=True).repartition(tiles, "tile")
            .sortWithinPartitions("tile", "tree", "vec_id", "label", "embedding").mapInArrow(meet, schema))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score, from all rows of ``vectors`` (vec_id, embedding, label).

    Components count as ``floor(scale * x)``; a score is the inner product
    with an anchor (exact below 2**53) and of equal scores the smaller vec_id comes
    first. ``anchors`` says which rows are anchors. The first ``positives``
    other rows of an anchor's label are its positives; for each, the first
    ``negatives`` rows of other labels are returned that score at most as much
    and at least ``percent`` percent of it. Rows without a vec_id or a label,
    and those whose vector is missing or holds NULL, NaN or infinite
    components, take no part. Of rows that repeat a vec_id only the first by
    label and vector counts.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete("embedding")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    picked = (vectors.where(usable & anchors).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
              .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    width = widest(rows, "embedding")
    tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // TILE + 1)
    trees = _planted(picked, width, scale).checkpoint()

    def positive(tree: Tree, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, _: pa.Table) -> pa.RecordBatch:
        at, others, scores = positives_of(tree, ids, labels, points, positives)
        return pa.RecordBatch.from_arrays([pa.array(tree.ids[at]), pa.array(others), pa.array(scores.astype(np.int64))], ["anchor_id", "positive_id", "positive_score"])

    def negative(tree: Tree, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, found: pa.Table) -> pa.RecordBatch:
        tops = np.full((len(tree.ids), positives), np.nan)
        for row, scores in zip(tops, found["tops"].to_pylist()):
            row[:len(scores)] = scores
        at, places, others, scores = negatives_of(tree, ids, labels, points, tops, percent, negatives)
        return pa.RecordBatch.from_arrays([pa.array(tree.ids[at]), pa.array(places + 1), pa.array(others), pa.array(scores.astype(np.int64))],
                                          ["anchor_id", "place", "negative_id", "negative_score"])

    def ranked(found: DataFrame, keys: list[str], kind: str, name: str, first: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= first)

    near = ranked(_against_all(rows, trees, tiles, positive, "anchor_id long, positive_id long, positive_score long", width, scale),
                  ["anchor_id"], "positive", "place", positives).checkpoint()
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("tops"))
    hard = ranked(_against_all(rows, trees.join(tops, "vec_id"), tiles, negative, "anchor_id long, place long, negative_id long, negative_score long", width, scale),
                  ["anchor_id", "place"], "negative", "rank", negatives)
    return near.join(hard, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
