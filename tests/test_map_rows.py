"""Rows of one map are summed, moved and judged together."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import functions as F

from leaguebook.operators import scoring as sc
from leaguebook.operators import snapshots as sn
from leaguebook.sources import schemas

NOON = datetime(2026, 1, 1, 12)


def _performance(spark):
    rows = [(f"m{m}", "cup", f"p{p}", s, float(m + p), NOON) for m in range(4) for p in range(3) for s in ("kills", "deaths")]
    return spark.createDataFrame(rows + rows[:5], schemas.PERFORMANCE)


def test_map_sums_equal_summed_statistics(spark):
    weights = spark.createDataFrame([("cup", "kills", 2.0), ("cup", "deaths", -0.5)], "tournament string, statistic string, multiplier double")
    maps = spark.createDataFrame([("m0", 1), ("m1", 1), ("m2", 2), ("m2", 2)], "url string, match bigint")  # m2 stands twice
    matches = spark.createDataFrame([(1, NOON), (2, NOON)], "id bigint, time timestamp_ntz")
    tables = _performance(spark), weights, maps, matches
    want = {tuple(r) for r in sc.player_map_scores(sc.timed_scores(*tables)).collect()}
    sums = sc.timed_map_scores(*tables)
    assert {tuple(r) for r in sc.player_map_scores(sums).collect()} == want
    assert sums.count() == 12  # three players on m0, m1 and twice on m2, not a row a statistic


def test_merged_rows_of_a_map_stay_together(spark):
    merged = sn.merge_performance(_performance(spark)).withColumn("task", F.spark_partition_id())
    assert merged.count() == 24
    assert merged.select("map", "task").distinct().count() == 4


def test_more_rows_get_more_partitions(spark):
    assert sn.gather_maps(_performance(spark), 50 * sn.ROWS_PER_TASK).rdd.getNumPartitions() == 50


def _scored(spark):
    weights = spark.createDataFrame([("cup", "kills", 2.0)], "tournament string, statistic string, multiplier double")
    maps = spark.createDataFrame([(f"m{m}", 1) for m in range(4)], "url string, match bigint")
    return _performance(spark), weights, maps, spark.createDataFrame([(1, NOON)], "id bigint, time timestamp_ntz")


def test_more_rows_get_more_tasks_in_sums_and_form(spark):
    rows = 50 * sn.ROWS_PER_TASK
    sums = sc.timed_map_scores(*_scored(spark), rows)
    assert sums.rdd.getNumPartitions() == 50
    player = spark.createDataFrame([("cup", "p1")], "tournament string, player_id string")
    form = sc.player_form(player, sums, rows=rows)
    assert re.search(r"RepartitionByExpression \[tournament#\d+, player#\d+\], 50", form._jdf.queryExecution().optimizedPlan().toString())
    assert form.count() == 4


def test_more_rows_get_more_tasks_in_contract_totals(spark):
    sums = sc.player_map_scores(sc.timed_map_scores(*_scored(spark)))
    periods = spark.createDataFrame([("cup", "p1", datetime(2025, 12, 1), None)],
                                    "tournament string, player string, start_time timestamp_ntz, end_time timestamp_ntz")
    totals = sc.period_scores(sums, periods, 50 * sn.ROWS_PER_TASK)
    dealt = totals._jdf.queryExecution().optimizedPlan().toString()
    for key in ("level", "at", "day"):
        assert re.search(rf"RepartitionByExpression \[[^\]]*\b{key}#\d+[^\]]*\], 50", dealt), key
    assert totals.first().maps == 4


def test_pairs_of_contracts_and_scores_use_all_tasks(spark):
    """A few rows make many pairs, so the size of the rows must not decide how many tasks pair them."""
    contract = spark.createDataFrame([("cup", "ann", f"p{p}", datetime(2025, 12, 1), None) for p in range(3)],
                                     "tournament string, manager string, player string, start_time timestamp_ntz, end_time timestamp_ntz")
    pairs = sc.contract_performances(contract, sc.timed_scores(*_scored(spark)))
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert pairs.count() == 15  # twelve scores, three of which are stored twice
