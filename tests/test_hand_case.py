"""A hand-worked league: four players, three teams, two weights, three maps."""

from __future__ import annotations

from datetime import datetime

import pytest

from leaguebook.operators import scoring as sc
from leaguebook.sources import schemas


def _dt(h: int) -> datetime:
    return datetime(2025, 1, 1, h)


@pytest.fixture(scope="module")
def league(spark):
    df = spark.createDataFrame
    multiplier = df([("t", "kills", 2.0), ("t", "deaths", -1.0)], schemas.MULTIPLIER)
    matches = df([(1, "t", None, 0, _dt(10)), (2, "t", None, 0, _dt(12))], schemas.MATCHES)
    maps = df([("g1", 1), ("g2", 1), ("g3", 2)], schemas.MAPS)
    load = _dt(20)
    performance = df([
        ("g1", "t", "a", "kills", 3.0, load), ("g1", "t", "a", "deaths", 1.0, load),
        ("g1", "t", "b", "kills", 4.0, load), ("g2", "t", "a", "kills", 1.0, load),
        ("g2", "t", "b", "airshots", 9.0, load), ("g3", "t", "a", "kills", 5.0, load),
        ("g3", "t", "d", "kills", 4.0, load)], schemas.PERFORMANCE)
    team = df([("t", "u1", "U1", 100), ("t", "u2", "U2", 100), ("t", "u3", "U3", 100)],
              schemas.TEAM)
    contract = df([
        ("t", "u1", "a", _dt(10), _dt(12), 10, 12), ("t", "u1", "d", _dt(12), None, 15, None),
        ("t", "u1", "c", _dt(9), None, 30, None), ("t", "u2", "b", _dt(9), None, 20, None)],
        schemas.CONTRACT)
    player = df([("t", p, p.upper(), "club", "scout", 10) for p in "abcd"], schemas.PLAYER)
    timed = sc.timed_scores(performance, multiplier, maps, matches)
    return {"timed": timed, "team": team, "contract": contract, "player": player,
            "scored": sc.score_performance(performance, multiplier)}


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_contract_scores(league):
    got = {(r.manager, r.player): (r.score, r.score_per_map)
           for r in sc.contract_scores(league["contract"], league["timed"]).collect()}
    assert got == {("u1", "a"): (7.0, 3.5), ("u1", "d"): (8.0, 8.0), ("u2", "b"): (8.0, 8.0)}
    kept = {(r.manager, r.player): r.score
            for r in sc.contract_scores(league["contract"], league["timed"], True).collect()}
    assert kept[("u1", "c")] is None
