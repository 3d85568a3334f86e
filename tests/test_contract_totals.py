"""Contract totals from day blocks: equal to pairing contracts with maps, and whole for any size of score."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from leaguebook.operators import scoring as sc
from leaguebook.sources import schemas

BASE = datetime(2025, 1, 1)
TIMED = "tournament string, player string, map string, time timestamp_ntz, score double"


def test_season_of_random_contracts(spark):
    # Made-up season of 300 days: many contracts start or end exactly at a match, some are empty or open.
    rng = random.Random(5)

    def at():
        return BASE + timedelta(hours=6 * rng.randrange(1200))

    timed = spark.createDataFrame([("t", rng.choice("pqr"), f"m{i}", at(), rng.randrange(-8, 40) / 4) for i in range(600)], TIMED)
    ledger = spark.createDataFrame([("t", f"manager {i}", rng.choice("pqrs"), at(), rng.choice([None, at(), at()]), 10, None)
                                    for i in range(400)], schemas.CONTRACT)
    for keep in (False, True):
        fast, slow = ({r.manager: (r.copies, r.maps, r.score) for r in totals(ledger, timed, keep).collect()}
                      for totals in (sc.contract_totals, sc.contract_totals_by_pairs))
        assert fast == slow  # quarters add up exactly


def test_very_large_small_and_non_numeric_scores_count(spark):
    # Made-up scores; a contract sees the maps of its own player only.
    scores = {"huge": [1e30, 2.0], "tiny": [1e-10], "none": [math.nan, 1.0]}
    timed = spark.createDataFrame([("t", player, f"{player}{i}", BASE + timedelta(days=i), score)
                                   for player, found in scores.items() for i, score in enumerate(found)], TIMED)
    ledger = spark.createDataFrame([("t", "a", player, BASE, None, 10, None) for player in scores], schemas.CONTRACT)
    found = {r.player: r.score for r in sc.contract_scores(ledger, timed).collect()}
    assert found["huge"] == 1e30 and found["tiny"] == 1e-10 and math.isnan(found["none"])
