"""Best rosters and transfers equal a trial of every choice on small leagues made up here."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

import pytest

from leaguebook.operators import rosters as ro
from leaguebook.operators import scouting
from leaguebook.sources import schemas

START, LATER = datetime(2025, 1, 1), datetime(2025, 2, 1)


def _league(seed: int) -> dict[str, list[tuple]]:
    pick, league = random.Random(seed), {"tournament": [], "player": [], "team": [], "contract": [], "scores": []}
    for k in range(8):
        t = f"t{k}"
        league["tournament"].append((t, t, START, None, pick.choice([60, 75, 100]), pick.randint(0, 3)))
        classes = ["scout", "soldier", "demoman", "medic"] * 5 + ["Soldier", "pyro"]
        players = [(t, f"p{n}", "P", f"club{pick.randint(0, 3)}", c, pick.randint(5, 25)) for n, c in enumerate(classes)]
        league["player"] += players
        league["scores"] += [(t, p[1], pick.choice([None, float(pick.randint(-5, 20))]), pick.choice([None, pick.randint(-8, 8) / 4])) for p in players]
        for m in range(12):
            squad = [pick.choice(players[c::4][:5]) for c in (0, 0, 1, 1, 2, 3)]
            held = {p[1] for p in squad} | ({"p20"} if m == 3 else {"stranger"} if m == 4 else set())
            league["team"].append((t, f"m{m}", "T", 100))
            league["contract"] += [(t, f"m{m}", p, START, None, pick.randint(5, 20), None) for p in held]
            league["contract"] += [(t, f"m{m}", "p7", START, LATER, 10, pick.choice([None, 12]))] * pick.randint(0, 2)
            if m == 5:  # a player held twice
                league["contract"].append((t, "m5", min(held), LATER, None, 3, None))
    return league


@pytest.fixture(scope="module")
def league(spark):
    rows = _league(7)
    shape = {"tournament": schemas.TOURNAMENT, "player": schemas.PLAYER, "team": schemas.TEAM, "contract": schemas.CONTRACT,
             "scores": "tournament string, player_id string, score double, score_per_map double"}
    return rows, {name: spark.createDataFrame(rows[name], schema) for name, schema in shape.items()}


def _legal(players: list[tuple]) -> bool:
    clubs = [p[3] for p in players]
    return sorted(p[4] for p in players) == ["demoman", "medic", "scout", "scout", "soldier", "soldier"] and max(map(clubs.count, clubs)) <= 2


def test_best_roster_equals_all_rosters(league):
    rows, tables = league
    found = {r.tournament: r for r in scouting.best_roster(tables["tournament"], tables["player"], tables["scores"]).collect()}
    score = {(t, p): s or 0.0 for t, p, s, _ in rows["scores"]}
    expected = {}
    for t, _, _, _, budget, _ in rows["tournament"]:
        mine = [p for p in rows["player"] if p[0] == t]
        for scouts in combinations([p for p in mine if p[4] == "scout"], 2):
            for soldiers in combinations([p for p in mine if p[4] == "soldier"], 2):
                for last in ((d, m) for d in mine if d[4] == "demoman" for m in mine if m[4] == "medic"):
                    roster = [*scouts, *soldiers, *last]
                    if sum(p[5] for p in roster) <= budget and _legal(roster):
                        expected[t] = max(expected.get(t, -1e9), sum(score[t, p[1]] for p in roster))
    assert {t: r.total_score for t, r in found.items()} == expected and expected
    for t, r in found.items():
        roster = [p for p in rows["player"] if p[0] == t and p[1] in r.roster]
        assert _legal(roster) and sum(p[5] for p in roster) == r.total_price and sum(score[t, p[1]] for p in roster) == r.total_score


def test_best_transfer_equals_all_requests(spark, league):
    """Every possible swap is sent through the single checks as a request of its own."""
    rows, t = league
    worth = {(x[0], x[1]): x[3] or 0.0 for x in rows["scores"]}
    requests, swaps = [], {}
    for tournament, manager, *_ in rows["team"]:
        held = {c[2] for c in rows["contract"] if c[:2] == (tournament, manager) and c[4] is None}
        for sold in held:
            for bought in (p[1] for p in rows["player"] if p[0] == tournament and p[1] not in held):
                swaps[len(swaps)] = (tournament, manager, sold, bought, worth[tournament, bought] - worth.get((tournament, sold), 0.0))
                requests.append((len(requests), tournament, manager, "T", sorted(held - {sold} | {bought}), LATER))
    summary = ro.request_summary(spark.createDataFrame(requests, schemas.ROSTER_REQUESTS), t["tournament"], t["team"], t["contract"], t["player"])
    checks = (ro.check_transaction_limit(summary), ro.check_budget(summary), ro.check_composition(summary), ro.check_real_team_cap(summary))
    failed = {r.submission_id for check, flag in zip(checks, ("over_limit", "over_budget", "bad_composition", "over_cap"))
              for r in check.where(flag).select("submission_id").collect()}
    gains = {}
    for k, (tournament, manager, _, _, gain) in swaps.items():
        if k not in failed:
            gains[tournament, manager] = max(gains.get((tournament, manager), -1e9), gain)
    found = scouting.best_transfer(t["team"], t["tournament"], t["contract"], t["player"], t["scores"]).collect()
    allowed = {s for k, s in swaps.items() if k not in failed}
    assert {(r.tournament, r.manager): r.gain for r in found} == gains and len(gains) > 20
    assert all(tuple(r) in allowed for r in found)
