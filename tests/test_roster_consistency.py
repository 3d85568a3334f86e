"""The dry run, the single checks and the fold agree with each other."""

from __future__ import annotations

import pyarrow as pa

from leaguebook.operators import rosters as ro
from leaguebook.sources.tables import League


def _summary(lg):
    return ro.request_summary(lg.roster_requests, lg.tournament, lg.team, lg.contract, lg.player)


def test_preview_flags_equal_single_checks(spark, sf001):
    lg = League(spark, sf001)
    preview = {r.submission_id: r for r in ro.preview_roster_changes(_summary(lg), lg.manager)
               .collect()}
    manager = {r.submission_id: r.unknown_manager
               for r in ro.check_manager(lg.roster_requests, lg.manager).collect()}
    over = {r.submission_id: r.tournament_over
            for r in ro.check_tournament_open(lg.roster_requests, lg.tournament).collect()}
    known = {r.submission_id: r for r in ro.check_known_entities(
        lg.roster_requests, lg.tournament, lg.player).collect()}
    summary = _summary(lg)
    limit = {r.submission_id: r.over_limit for r in ro.check_transaction_limit(summary).collect()}
    budget = {r.submission_id: r.over_budget for r in ro.check_budget(summary).collect()}
    shape = {r.submission_id: r.bad_composition for r in ro.check_composition(summary).collect()}
    cap = {r.submission_id: r.over_cap for r in ro.check_real_team_cap(summary).collect()}
    diff = {r.submission_id: (r.fired, r.hired)
            for r in ro.roster_diff(lg.roster_requests, lg.contract).collect()}
    assert preview
    for sid, p in preview.items():
        assert p.unknown_manager == manager[sid] and p.tournament_over == over[sid]
        assert p.unknown_tournament == known[sid].unknown_tournament
        assert p.unknown_player == known[sid].unknown_player
        assert p.bad_composition == shape[sid] and p.over_cap == cap[sid]
        if sid in limit:
            assert p.over_limit == limit[sid] and p.over_budget == budget[sid]
        found_hired = set(p.hired)
        assert set(p.fired) == set(diff[sid][0])
        assert found_hired <= set(diff[sid][1])
