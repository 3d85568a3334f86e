"""Operators on embedding vectors against brute-force versions, on rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguebook.llm import embedding_duplicates, hard_negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, links string"
# Vectors that can't be compared, a repeated row, and columns whose names the operators use themselves.
ODD = [(9000, None, 1, "a", "b"), (9001, [1.0, None, 2.0], 1, "a", "b"), (9002, [float("nan")] * 6, 1, "a", "b"), (9003, [float("inf")] * 6, 1, None, None),
       (9004, [1.0] * 6, None, "a", "b"), (None, [1.0] * 6, 1, "a", "b"), (9005, [0.0] * 6, 1, "a", "b"), (9006, [], 1, "a", "b")]


def _made_up(n: int, seed: int = 4) -> list[tuple]:
    """Clusters of near copies, exact copies and single vectors of six components in three labels."""
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((n // 8, 6))
    points = centres[pick.integers(0, len(centres), n)] * pick.uniform(0.5, 2, (n, 1)) + pick.standard_normal((n, 6)) * pick.choice([0, 0.05, 0.3], (n, 1))
    return [(7 * k, [float(x) for x in p.astype(np.float32)], int(pick.integers(0, 3)), "x", "y") for k, p in enumerate(points)]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = _made_up(400)
    return rows, spark.createDataFrame(rows + ODD, SCHEMA)


@pytest.mark.parametrize("tile", [8192, 50])
def test_similar_vectors_equal_all_pairs(made_up, monkeypatch, tile):
    monkeypatch.setattr(embedding_duplicates, "TILE", tile)
    rows, table = made_up
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            x, y = np.array(a[1]), np.array(b[1])
            if a[0] < b[0] and a[2] == b[2] and x @ y >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a[0]] += 1
                links[b[0]] += 1
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = embedding_duplicates.link_similar_vectors(table).collect()
    assert len(found) == len(rows) + len(ODD) and sum(links.values()) > 400
    for r in found:
        assert (r.n_links, r.component_id) == (links.get(r.vec_id, 0), group.get(r.vec_id, r.vec_id))
        assert r.kept == (r.vec_id == r.component_id or r.vec_id is None)


def test_equal_vectors_and_repeated_rows_are_links(spark):
    rows = [(3, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (1, [1.0, 2.0], 2), (5, [1e30, 2e30], 1), (6, [1e-30, 2e-30], 1)]
    found = embedding_duplicates.link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == [(1, 0, 1), (2, 4, 2), (2, 4, 2), (3, 4, 2), (5, 4, 2), (6, 4, 2)]


def _negatives(rows: list[tuple]) -> set[tuple]:
    found = set()
    whole = [(i, np.floor(256 * np.array(v)), label) for i, v, label, *_ in rows]
    for i, anchor, label in (r for r in whole if r[0] % 70 == 0):
        ranked = sorted((-int(v @ anchor), j, other) for j, v, other in whole if j != i)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            within = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:5]
            found |= {(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(within, 1)}
    return found


@pytest.mark.parametrize("tree", [1024, 4])
def test_hard_negatives_equal_a_full_ranking(made_up, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "_CHUNK", 16)
    rows, table = made_up
    found = hard_negatives.mine_hard_negatives(table.union(table.where("vec_id % 140 = 0")), F.col("vec_id") % 70 == 0)
    expected = _negatives([*rows, (9005, [0.0] * 6, 1), (9006, [0.0] * 6, 1)])
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 300


def test_scores_far_from_the_window_are_not_computed():
    points = np.array([[100.0, 0], [101, 0], [102, 1]])
    parent, level = hard_negatives.spanning_tree(points)
    assert parent.tolist() == [0, 0, 1] and level.tolist() == [0, 1, 2]
    tree = hard_negatives.Tree(np.arange(3), np.zeros(3), points, parent, level)
    known = tree.scores(np.array([[10.0, 0], [-10, 0]]), lambda at, low, high: high >= 500)
    assert known[:, 0].tolist() == [1000, 1010, 1020] and known[1:, 1].tolist() == [-np.inf] * 2


def test_whitening_equals_a_full_decomposition(spark):
    pick = np.random.default_rng(5)
    points = (pick.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32)
    rows = [(k, [float(x) for x in p], 0, "x", "y") for k, p in enumerate(points)] + [(999, [float(x) for x in points[0]], 0, "x", "y")]
    got = sorted(whitening.whiten(spark.createDataFrame(rows + ODD[:4], SCHEMA), components=4).collect(), key=lambda r: (r.vec_id, r.component))
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centre = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - centre).T @ (fit - centre) / len(fit))
    expected = (x - centre) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], values[::-1][:4] / values.sum(), rtol=1e-9)
    deviation = [int(sum(int(len(fit) * a - b) ** 2 for a, b in zip(row, fit.sum(axis=0)))) for row in x]
    assert [r.deviation for r in got[::4]] == deviation
    assert {r.n for r in got} == {300} and max(r.identity_error for r in got) < 1e-9


def test_flat_and_missing_variance(spark):
    line = [(k, [float(k), 1.0, 2.0 * k]) for k in range(5)]
    table = spark.createDataFrame(line, "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(table).collect()} == {1}
    assert whitening.whiten(table.where("vec_id = 1")).isEmpty()


def test_components_of_a_nearly_flat_spectrum():
    pick = np.random.default_rng(6)
    axes = np.linalg.qr(pick.standard_normal((80, 80)))[0]
    whole = (axes * np.linspace(1.1, 0.9, 80)) @ axes.T
    passes = []
    values, found = whitening.leading_components(lambda block: passes.append(1) or whole @ block, 80, 10)
    assert np.allclose(values, np.linspace(1.1, 0.9, 80)[:10]) and np.allclose(np.abs((found * axes[:, :10]).sum(axis=0)), 1)
    assert len(passes) < 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_duplicates.link_similar_vectors(none).isEmpty()
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 100 == 0).isEmpty()
    assert whitening.whiten(none).isEmpty()
    assert vectors.widest(none, "embedding") == 0
