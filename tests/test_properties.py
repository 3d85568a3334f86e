"""Laws of the scoring chain, the merges and the roster fold, plus plan shape checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F
from leaguebook.operators import scoring as sc
from leaguebook.operators import snapshots as sn
from leaguebook.sources.tables import League


def _timed(lg):
    return sc.timed_scores(lg.performance, lg.multiplier, lg.maps, lg.matches)


def test_splitting_a_contract_keeps_team_scores(spark, sf001):
    lg = League(spark, sf001)
    timed = _timed(lg)
    closed = lg.contract.where(F.col("end_time") > F.col("start_time"))
    middle = F.col("start_time") + (F.col("end_time") - F.col("start_time")) / 2
    first = closed.withColumn("end_time", middle)
    second = closed.withColumn("start_time", middle)
    split = lg.contract.where(~(F.col("end_time") > F.col("start_time")) | F.col("end_time").isNull()) \
        .unionByName(first).unionByName(second)

    def scores(contracts):
        return {(r.tournament, r.manager): r.score for r in sc.contract_scores(contracts, timed)
                .groupBy("tournament", "manager").agg(F.sum("score").alias("score")).collect()}
    a, b = scores(lg.contract), scores(split)
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_merge_is_idempotent_and_keyed(spark, odd):
    merged = sn.merge_performance(League(spark, odd).performance).cache()
    again = sn.merge_performance(merged)
    assert merged.groupBy(*sn.PERFORMANCE_KEY).count().where("count > 1").count() == 0
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_upsert_applying_again_changes_nothing(spark, odd):
    docs = League(spark, odd).feed_documents
    latest = sn.upsert_latest(docs)
    again = sn.upsert_latest(latest.unionByName(docs.select(*latest.columns)))
    assert latest.exceptAll(again).count() == 0


def test_expire_rows_keeps_only_recent(spark, odd):
    docs = League(spark, odd).feed_documents
    kept = sn.expire_rows(docs, sn.latest_fetch(docs), timedelta(minutes=20))
    newest = docs.agg(F.max("fetched_at")).first()[0]
    assert all(r.fetched_at > newest - timedelta(minutes=20) for r in kept.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    lg = League(spark, sf001)
    df = lg.performance.where(F.col("tournament") == "grand-sixes-open").select("player", "value")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(tournament), EqualTo(tournament,grand-sixes-open)]" in plan
    assert "ReadSchema: struct<tournament:string,player:string,value:double>" in plan


def _by_contract(df):
    return {(r.tournament, r.manager, r.player, r.start_time, r.end_time, r.purchase_price,
             r.sale_price): (r.copies, r.score, r.maps) for r in df.collect()}


def _same_totals(a, b):
    assert a.keys() == b.keys()
    for k in a:
        (ca, sa, ma), (cb, sb, mb) = a[k], b[k]
        assert (ca, ma) == (cb, mb), k
        assert (sa is None and sb is None) or abs(sa - sb) <= 1e-6 * max(1.0, abs(sb)), k


def test_prefix_totals_equal_pairwise_totals(spark, sf001, odd):
    for base in (sf001, odd):
        lg = League(spark, base)
        timed = _timed(lg)
        for keep in (False, True):
            _same_totals(_by_contract(sc.contract_totals(lg.contract, timed, keep)),
                         _by_contract(sc.contract_totals_by_pairs(lg.contract, timed, keep)))


def test_prefix_totals_on_boundary_instants(spark):
    """Contracts invented for this test that start or end exactly at match times, on day
    boundaries, across empty days, empty and inverted periods, and before any match."""
    from datetime import datetime as dt

    from leaguebook.sources import schemas
    t = spark.createDataFrame
    timed = t([("t", "p", "m1", dt(2025, 1, 1, 0, 0), 1.5), ("t", "p", "m2", dt(2025, 1, 1, 23, 0), 2.0),
               ("t", "p", "m3", dt(2025, 1, 5, 12, 0), -4.0), ("t", "p", "m4", dt(2025, 1, 5, 12, 0), 8.0),
               ("t", "q", "m1", dt(2025, 1, 1, 0, 0), 3.0)],
              "tournament string, player string, map string, time timestamp_ntz, score double")
    contract = t([
        ("t", "a", "p", dt(2025, 1, 1, 0, 0), dt(2025, 1, 1, 23, 0), 1, 1),
        ("t", "a", "p", dt(2025, 1, 1, 23, 0), None, 1, None),
        ("t", "b", "p", dt(2024, 12, 1), dt(2025, 1, 3), 1, 2),
        ("t", "b", "p", dt(2025, 1, 3), dt(2025, 1, 4), 1, 2),
        ("t", "c", "p", dt(2025, 1, 5, 12, 0), dt(2025, 1, 5, 12, 0), 1, 2),
        ("t", "c", "p", dt(2025, 1, 6), dt(2025, 1, 2), 1, 2),
        ("t", "d", "p", dt(2026, 1, 1), None, 1, None),
        ("t", "d", "q", dt(2024, 1, 1), None, 1, None),
        ("t", "e", "r", dt(2024, 1, 1), None, 1, None)], schemas.CONTRACT)
    for keep in (False, True):
        _same_totals(_by_contract(sc.contract_totals(contract, timed, keep)),
                     _by_contract(sc.contract_totals_by_pairs(contract, timed, keep)))
