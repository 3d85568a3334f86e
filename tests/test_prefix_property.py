"""Random small ledgers: contract totals from day blocks equal the pairwise brute force."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaguebook.operators import scoring as sc
from leaguebook.sources import schemas

BASE = datetime(2025, 1, 1)

_times = st.integers(min_value=0, max_value=96).map(lambda h: BASE + timedelta(hours=h * 7))
_maps = st.lists(st.tuples(st.sampled_from("pq"), _times,
                           st.sampled_from([-2.0, 0.0, 0.5, 1.25, 3.0])), min_size=0, max_size=25)
_contracts = st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("pqr"), _times,
                                st.one_of(st.none(), _times)), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(maps=_maps, contracts=_contracts)
def test_blocks_equal_pairs(spark, maps, contracts):
    # Made-up maps and holdings: players p, q, r; managers a, b, c; times on a 7-hour grid,
    # so many contracts start or end exactly at a match and several maps share an instant.
    timed = spark.createDataFrame(
        [("t", player, f"m{i}", time, score) for i, (player, time, score) in enumerate(maps)],
        "tournament string, player string, map string, time timestamp_ntz, score double")
    ledger = spark.createDataFrame(
        [("t", manager, player, start, end, 10, None if end is None else 12)
         for manager, player, start, end in contracts], schemas.CONTRACT)
    for keep in (False, True):
        fast = {tuple(r[:7]): (r.copies, r.maps, r.score)
                for r in sc.contract_totals(ledger, timed, keep).collect()}
        slow = {tuple(r[:7]): (r.copies, r.maps, r.score)
                for r in sc.contract_totals_by_pairs(ledger, timed, keep).collect()}
        assert fast.keys() == slow.keys()
        for k, (copies, n, score) in fast.items():
            assert (copies, n) == slow[k][:2]
            assert (score is None and slow[k][2] is None) or abs(score - slow[k][2]) < 1e-9
