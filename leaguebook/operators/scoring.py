"""Points: weighting statistics, timing them, and crediting them to contracts.

The chain is performance -> scored rows (weights) -> timed rows (match time)
-> contract credits (interval join on tournament and player). The weights
table is tiny, so Spark broadcasts it by its size; maps and matches grow with
the data and are joined on the map id, which has no hot values.

Before any contract is credited the timed rows are reduced to one row per
(tournament, player, map), so a map counts once instead of once per
statistic. Contract totals then come from per-player sums over blocks of
days (``contract_totals``); the explicit
pairing of contracts with maps (``contract_performances``) is kept for the
query whose result is those pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguebook.functions.columns import reliable
from leaguebook.operators.snapshots import spread

CONTRACT_COLUMNS = ("tournament", "manager", "player", "start_time", "end_time",
                    "purchase_price", "sale_price")


def weights(multiplier: DataFrame) -> DataFrame:
    """One weight per (tournament, statistic)."""
    return multiplier.select("tournament", "statistic", "multiplier").dropDuplicates(
        ["tournament", "statistic"])


def score_performance(performance: DataFrame, multiplier: DataFrame) -> DataFrame:
    """Performance rows with their tournament's weight; unweighted statistics drop out.

    Statistic names match exactly, so 'Kills' or 'kills ' find no weight. A
    NULL value scores as 0; repeated rows each give a row.
    """
    value = F.coalesce(F.col("value"), F.lit(0.0))
    return (performance.join(weights(multiplier), ["tournament", "statistic"])
            .select("map", "tournament", "player", "statistic", value.alias("value"),
                    "multiplier", (value * F.col("multiplier")).alias("score")))


def map_times(maps: DataFrame, matches: DataFrame) -> DataFrame:
    """(map, match, time) for every map whose match is known."""
    return (maps.select(F.col("url").alias("map"), "match")
            .join(matches.select(F.col("id").alias("match"), "time"), "match")
            .select("map", "match", "time"))


def attach_match_time(scored: DataFrame, maps: DataFrame, matches: DataFrame) -> DataFrame:
    """Scored rows with the match and time of their map; unknown maps or matches drop."""
    # Hashing the few maps spares sorting the many scores; each task holds its share of the maps.
    return scored.join(map_times(maps, matches).hint("shuffle_hash"), "map").select(
        "map", "tournament", "player", "statistic", "value", "multiplier", "score", "match", "time")


def timed_scores(performance: DataFrame, multiplier: DataFrame, maps: DataFrame,
                 matches: DataFrame) -> DataFrame:
    return attach_match_time(score_performance(performance, multiplier), maps, matches)


def timed_map_scores(performance: DataFrame, multiplier: DataFrame, maps: DataFrame,
                     matches: DataFrame, rows: int | None = None) -> DataFrame:
    """``timed_scores`` summed per (tournament, player, map), for whatever needs no single statistics.

    The dozens of statistics of a map are added up where they are read, so
    only their sums are shuffled and joined with the match times. ``rows`` is
    the number of performance rows, or more; where it isn't known they are counted.
    """
    rows = performance.count() if rows is None else rows
    sums = (score_performance(performance, multiplier).groupBy("tournament", "player", "map")
            .agg(F.sum("score").alias("score")))
    return (spread(sums, rows, "map").join(map_times(maps, matches), "map")
            .select("tournament", "player", "map", "time", "score"))


def covers(time_col: str = "time"):
    t = F.col(time_col)
    return (F.col("start_time") <= t) & (F.col("end_time").isNull() | (t < F.col("end_time")))


def contract_performances(contract: DataFrame, timed: DataFrame) -> DataFrame:
    """Every timed scored row paired with each contract that held the player at match time.

    An equi-join on (tournament, player) with the half-open time test as a
    residual condition: start included, end excluded. Each task hashes its
    share of the contracts, which spares sorting the many scores. The pairs are
    many times the rows they come from, so both sides keep all partitions.
    """
    c = contract.select("tournament", "manager", "player", "start_time", "end_time")
    t = timed.select("tournament", "player", "map", "statistic", "score", "time")
    return (spread(t, 0, *_PLAYER).join(spread(c, 0, *_PLAYER).hint("shuffle_hash"), _PLAYER).where(covers())
            .select("tournament", "manager", "player", "start_time", "end_time",
                    "map", "statistic", "score", "time"))


def player_map_scores(timed: DataFrame) -> DataFrame:
    """One row per (tournament, player, map): the map's summed score and its time."""
    return timed.groupBy("tournament", "player", "map", "time").agg(F.sum("score").alias("score"))


def player_form(player: DataFrame, timed: DataFrame, maps: int = 5, rows: int = 0) -> DataFrame:
    """Mean map score of every player over their last ``maps`` maps, after each map they scored in.

    Maps follow in order of match time, then name; at the start of a season
    ``form_maps`` tells how many there were. A window holds one player's maps;
    with ``rows``, the number of scored maps of all players or more, so many
    players share a task as it can sort in memory.
    """
    recent = Window.partitionBy("tournament", "player").orderBy("time", "map").rowsBetween(1 - maps, 0)
    per_map = (spread(player_map_scores(timed), rows, *_PLAYER).withColumnRenamed("score", "map_score")
               .withColumn("form_maps", F.count(F.lit(1)).over(recent)).withColumn("form", F.avg("map_score").over(recent)))
    return (per_map.withColumnRenamed("player", "player_id").join(player.select("tournament", "player_id"), ["tournament", "player_id"])
            .select("tournament", "player_id", "map", "time", "map_score", "form_maps", "form"))


def contract_copies(contract: DataFrame) -> DataFrame:
    """Distinct contract rows with the number of identical copies stored."""
    return contract.groupBy(*CONTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


_EPOCH = date(1970, 1, 1)
# About so many blocks make up the days of a period in a season of some months.
BLOCKS_PER_PERIOD = 16
_PLAYER = ["tournament", "player"]
_PERIOD = [*_PLAYER, "start_time", "end_time"]


def _day(col: str) -> Column:
    """Day number of a wall-clock time."""
    return F.datediff(F.to_date(F.col(col)), F.lit(_EPOCH))


def _halved(value: Column, times: Column) -> Column:
    return F.call_function("shiftright", value, times)


def _day_blocks(first: Column, end: Column, levels: Column) -> Column:
    """The blocks (level, at) of 2**level days, at most two a level, that make up the days [first, end)."""
    def at_level(level: Column) -> Column:
        low, high = -_halved(-first, level), _halved(end, level)
        return F.array(*(F.when((low < high) & (odd % 2 == 1), F.struct(level.alias("level"), at.alias("at")))
                         for odd, at in ((low, low), (high, high - 1))))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), levels), at_level)))


def period_scores(per_map: DataFrame, periods: DataFrame, rows: int = 0) -> DataFrame:
    """Score and number of maps of a player in each half-open period that covers any.

    ``per_map`` has one row per (tournament, player, map) with ``time`` and
    ``score``; ``periods`` holds distinct (tournament, player, start_time,
    end_time). Maps of a period's first and last day are added one by one. The
    whole days between come from sums over blocks of 1, 2, 4, ... days, so a
    period reads about twice the logarithm of a season's days, however many
    maps it covers. Scores are only ever added, as doubles: very large, very
    small and non-numeric ones count as they do in a plain sum.

    ``rows``, the number of maps and of blocks that all periods read, or more,
    tells over how many tasks to deal them.
    """
    # All sums over days are of one player, so they stay where the player's maps are.
    days = (spread(per_map, rows, *_PLAYER).groupBy(*_PLAYER, _day("time").alias("day"))
            .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("maps")))
    span = days.groupBy(*_PLAYER).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    span = span.withColumn("levels", F.length(F.bin(F.col("last_day") - F.col("first_day") + 1)) - 1)
    blocks = (days.join(span, _PLAYER)
              .withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels"))))
              .groupBy(*_PLAYER, "level", _halved(F.col("day") - F.col("first_day"), F.col("level")).alias("at"))
              .agg(F.sum("score").alias("score"), F.sum("maps").alias("maps")))
    periods = periods.where(F.col("start_time").isNotNull())
    first = F.greatest(_day("start_time") + 1 - F.col("first_day"), F.lit(0))
    end = F.least(_day("end_time"), F.col("last_day") + 1) - F.col("first_day")
    wanted = periods.join(span, _PLAYER).select(*_PERIOD, F.inline(_day_blocks(first, end, F.col("levels"))))
    block = [*_PLAYER, "level", "at"]
    whole_days = spread(wanted, rows, *block).join(spread(blocks, rows, *block), block).select(*_PERIOD, "score", "maps")
    edges = F.array_distinct(F.array_compact(F.array(_day("start_time"), _day("end_time"))))
    day = [*_PLAYER, "day"]
    edge_days = (spread(periods.withColumn("day", F.explode(edges)), rows, *day)
                 .join(spread(per_map.withColumn("day", _day("time")), rows, *day), day).where(covers())
                 .select(*_PERIOD, "score", F.lit(1).cast("bigint").alias("maps")))
    return (whole_days.unionByName(edge_days).groupBy(*_PERIOD)
            .agg(F.sum("score").alias("score"), F.sum("maps").alias("maps")))


def contract_totals(contract: DataFrame, timed: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Per distinct contract row: copies, score, and number of distinct maps covered.

    Totals are computed once per distinct period of a player
    (``period_scores``), so a player held by many managers costs no more than
    the managers' contracts.

    With ``keep_unscored`` a contract that covers no match stays with NULL
    score and 0 maps; by default it is dropped, as the league's views do.
    """
    # Read by two branches; a stored table computes it once and keeps retried tasks
    # from going back to the raw performance rows.
    per_map = reliable(player_map_scores(timed))
    contracts = contract_copies(contract)
    rows = per_map.count() + BLOCKS_PER_PERIOD * contract.count()
    totals = period_scores(per_map, contract.select(*_PERIOD).distinct(), rows).select(
        *(F.col(c).alias(f"_of_{c}") for c in _PERIOD), "score", "maps")
    same = [F.col(c) == F.col(f"_of_{c}") for c in _PERIOD[:-1]] + [F.col("end_time").eqNullSafe(F.col("_of_end_time"))]
    return contracts.join(totals, same, "left" if keep_unscored else "inner").select(
        *CONTRACT_COLUMNS, "copies", "score", F.coalesce("maps", F.lit(0)).alias("maps"))


def contract_totals_by_pairs(contract: DataFrame, timed: DataFrame,
                             keep_unscored: bool = False) -> DataFrame:
    """The same totals by pairing every contract with every covered map of its player.

    Simple and obviously right, but its work grows with contracts x maps per
    player; kept as the brute-force check of ``contract_totals``.
    """
    per_map = player_map_scores(timed).select(
        F.col("tournament").alias("_pm_tournament"), F.col("player").alias("_pm_player"),
        F.col("map").alias("_pm_map"), F.col("time").alias("_pm_time"),
        F.col("score").alias("_pm_score"))
    contracts = contract_copies(contract)
    on = ((F.col("tournament") == F.col("_pm_tournament"))
          & (F.col("player") == F.col("_pm_player")) & covers("_pm_time"))
    joined = contracts.join(per_map, on=on, how="left" if keep_unscored else "inner")
    return (joined.groupBy(*CONTRACT_COLUMNS, "copies")
            .agg(F.sum("_pm_score").alias("score"), F.count("_pm_map").alias("maps")))


def contract_scores(contract: DataFrame, timed: DataFrame, keep_unscored: bool = False) -> DataFrame:
    """Each contract row with score and score per map over the matches played while held."""
    totals = contract_totals(contract, timed, keep_unscored)
    out = totals.select(*CONTRACT_COLUMNS, "score",
                        F.try_divide(F.col("score"), F.col("maps")).alias("score_per_map"),
                        "copies")
    # Identical stored copies each keep their own row.
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return out.withColumn("_copy", copies).drop("_copy", "copies")


def player_scores(player: DataFrame, scored: DataFrame) -> DataFrame:
    """Each player with total score and score per distinct scored map; NULL when unscored."""
    per_map = scored.groupBy("tournament", "player", "map").agg(F.sum("score").alias("score"))
    per_player = (per_map.groupBy("tournament", "player")
                  .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("maps"))
                  .withColumnRenamed("player", "player_id"))
    return (player.join(per_player, ["tournament", "player_id"], "left")
            .select("tournament", "player_id", "name", "real_team", "main_class", "price", "score",
                    F.try_divide(F.col("score"), F.col("maps")).alias("score_per_map")))


SCORED_SQL = """
SELECT p."map", p.tournament, p.player, p.statistic, coalesce(p.value, 0) AS value,
       m.multiplier, coalesce(p.value, 0) * m.multiplier AS score
FROM performance p JOIN multiplier m ON p.tournament = m.tournament AND p.statistic = m.statistic
"""

TIMED_SQL = f"""
SELECT s.*, mp."match" AS "match", mt."time" AS "time"
FROM ({SCORED_SQL}) s JOIN maps mp ON s."map" = mp.url JOIN matches mt ON mp."match" = mt.id
"""

SCORE_PERFORMANCE_SQL = SCORED_SQL

ATTACH_MATCH_TIME_SQL = TIMED_SQL

CONTRACT_PERFORMANCES_SQL = f"""
SELECT c.tournament, c.manager, c.player, c.start_time, c.end_time, t."map", t.statistic,
       t.score, t."time"
FROM contract c JOIN ({TIMED_SQL}) t ON c.tournament = t.tournament AND c.player = t.player
WHERE c.start_time <= t."time" AND (c.end_time IS NULL OR t."time" < c.end_time)
"""

# Every stored contract row is its own contract, identical copies included.
CONTRACT_ROWS_SQL = "(SELECT *, row_number() OVER () AS row_id FROM contract)"

CONTRACT_SCORES_SQL = f"""
SELECT tournament, manager, player, start_time, end_time, purchase_price, sale_price,
       sum(score) AS score, sum(score) / count(DISTINCT "map") AS score_per_map
FROM (
  SELECT c.*, t.score, t."map"
  FROM {CONTRACT_ROWS_SQL} c JOIN ({TIMED_SQL}) t
    ON c.tournament = t.tournament AND c.player = t.player
  WHERE c.start_time <= t."time" AND (c.end_time IS NULL OR t."time" < c.end_time)
) x
GROUP BY row_id, tournament, manager, player, start_time, end_time, purchase_price, sale_price
"""

PLAYER_SCORES_SQL = f"""
SELECT p.tournament, p.player_id, p.name, p.real_team, p.main_class, p.price, s.score,
       s.score / s.maps AS score_per_map
FROM player p LEFT JOIN (
  SELECT tournament, player, sum(score) AS score, count(DISTINCT "map") AS maps
  FROM ({SCORED_SQL}) x GROUP BY tournament, player
) s ON p.tournament = s.tournament AND p.player_id = s.player
"""

PLAYER_SCORES_VIEW_SQL = f"""
SELECT tournament, player_id, name, main_class, score, score_per_map FROM ({PLAYER_SCORES_SQL}) x
"""

PLAYER_FORM_SQL = f"""
WITH per_map AS (
  SELECT tournament, player, map, time, sum(score) AS map_score FROM ({ATTACH_MATCH_TIME_SQL}) t GROUP BY ALL
)
SELECT p.tournament, p.player_id, m.map, m.time, m.map_score, m.form_maps, m.form
FROM player p JOIN (
  SELECT *, count(*) OVER recent AS form_maps, avg(map_score) OVER recent AS form FROM per_map
  WINDOW recent AS (PARTITION BY tournament, player ORDER BY time, map ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
) m ON m.tournament = p.tournament AND m.player = p.player_id
"""
