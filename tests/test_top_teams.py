"""The main leaderboard: ties and unscored teams, and a limit before the shuffle."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaguebook.functions.columns import tie_rank


def test_ranks_over_several_ranges(spark):
    """Scores made up here, with ties, NULLs and both zeros, ranked while one group spreads over many tasks."""
    scores = [None, -0.0, 0.0, 5.0, 5.0000001, float("nan")] + [float(k % 700) for k in range(1500)]
    rows = [(g, k, s) for g in ("a", "b") for k, s in enumerate(scores[:len(scores) if g == "a" else 9])]
    table = spark.createDataFrame(rows, "g string, k int, score double")
    order = Window.partitionBy("g").orderBy(F.round("score", 6).desc_nulls_first())
    want = {(r.g, r.k): r.rank for r in table.withColumn("rank", F.rank().over(order)).collect()}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = {(r.g, r.k): r.rank for r in tie_rank(table, ["g"], "score", "rank").collect()}
    finally:
        spark.conf.set(setting, "true")
    assert got == want and len(got) == len(rows)
