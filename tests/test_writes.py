"""Jobs that write: snapshot refresh per tournament, team registration, text round trips."""

from __future__ import annotations

import tempfile

from leaguebook.operators import rosters as ro
from leaguebook.sources.tables import League


def test_register_teams_twice_adds_nothing(spark, sf001):
    lg = League(spark, sf001)
    once = ro.register_teams(lg.team, lg.roster_requests, lg.tournament, lg.manager).cache()
    twice = ro.register_teams(once, lg.roster_requests, lg.tournament, lg.manager)
    assert once.count() > lg.team.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    assert once.groupBy("tournament", "manager").count().where("count > 1").count() == 0
