"""Read-side views of the league: filters, rosters, summaries, lookups and calendars."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The four classes a roster is built from, in display order.
POOL_CLASSES = ("scout", "soldier", "demoman", "medic")


def select_rows(view: DataFrame, equals: Mapping[str, object] | None = None,
                exclude_column: str | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows whose columns equal the given values exactly and whose id is not excluded."""
    out = view
    for column, value in (equals or {}).items():
        out = out.where(F.col(column) == F.lit(value))
    if exclude_column and exclude:
        out = out.where(~F.col(exclude_column).isin(list(exclude)))
    return out


_RANGE = r'^\["([^"]*)",(?:"([^"]*)")?\)$'


def contract_bounds(contract: DataFrame, period: str | None = None) -> DataFrame:
    """Start and end of each contract.

    With ``period`` naming a text column holding '["start","end")' or
    '["start",)', the bounds are read from that text; an absent upper bound is
    NULL. Without it the stored columns are used.
    """
    keys = ["tournament", "manager", "player"]
    if period is None:
        return contract.select(*keys, "start_time", "end_time")
    text = F.col(period)
    start = F.regexp_extract(text, _RANGE, 1)
    end = F.regexp_extract(text, _RANGE, 2)
    return contract.select(*keys, _as_timestamp(start).alias("start_time"),
                           _as_timestamp(end).alias("end_time"))


def _as_timestamp(text):
    return F.when(text != "", text).try_cast(T.TimestampNTZType())


def open_contracts_only(contract: DataFrame) -> DataFrame:
    return contract.where(F.col("end_time").isNull())


def active_roster(contract: DataFrame) -> DataFrame:
    """Per team with an open contract: the sorted set of held players and the open-row count."""
    return (open_contracts_only(contract).groupBy("tournament", "manager")
            .agg(F.array_sort(F.collect_set("player")).alias("players"),
                 F.count(F.lit(1)).alias("open_contracts")))


def contract_history(contract: DataFrame) -> DataFrame:
    """Closed contracts: the complement of the open ones."""
    return contract.where(F.col("end_time").isNotNull())


def tournament_status(tournament: DataFrame, as_of: datetime) -> DataFrame:
    """``is_over`` when the end lies strictly before ``as_of``; a NULL end never closes."""
    over = F.coalesce(F.col("end_time") < F.lit(as_of).cast(T.TimestampNTZType()), F.lit(False))
    return tournament.select("slug", over.alias("is_over"))


def player_pool(player: DataFrame) -> DataFrame:
    """Selectable players per tournament and roster class, ids sorted; other classes dropped."""
    return (player.where(F.col("main_class").isin(list(POOL_CLASSES)))
            .groupBy("tournament", "main_class")
            .agg(F.array_sort(F.collect_list("player_id")).alias("players"),
                 F.count(F.lit(1)).alias("n")))


def tournament_summary(tournament: DataFrame, real_team: DataFrame, player: DataFrame,
                       team: DataFrame, contract: DataFrame) -> DataFrame:
    """Each tournament with its numbers of clubs, players, teams and contracts (0 when none)."""
    out = tournament
    names = []
    for df, name in ((real_team, "real_team_count"), (player, "player_count"),
                     (team, "team_count"), (contract, "contract_count")):
        counts = df.groupBy(F.col("tournament").alias("slug")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "slug", "left")
        names.append(name)
    return out.select(*tournament.columns,
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def team_roster_detail(contract: DataFrame, player: DataFrame) -> DataFrame:
    """Each contract with its player's name, club, class and price; kept when the player is unknown."""
    info = player.select("tournament", F.col("player_id").alias("player"), "name", "real_team",
                         "main_class", "price").dropDuplicates(["tournament", "player"])
    return contract.join(info, ["tournament", "player"], "left").select(
        *contract.columns, "name", "real_team", "main_class", "price")


def teammates(player: DataFrame) -> DataFrame:
    """Ordered pairs of different players of one club in one tournament.

    An equi-join on (tournament, real_team); a club fields a handful of
    players, so each key meets only its own small group.
    """
    a = player.select("tournament", "real_team", "player_id")
    b = player.select("tournament", "real_team", F.col("player_id").alias("teammate_id"),
                      F.col("name").alias("teammate_name"))
    return (a.join(b, ["tournament", "real_team"])
            .where(F.col("player_id") != F.col("teammate_id"))
            .select("tournament", "player_id", "teammate_id", "teammate_name"))


def tournament_calendar(tournament: DataFrame) -> DataFrame:
    """Tournaments numbered 1, 2, ... by start time, ties broken by slug.

    Rows are counted per start time first; the one ordered window runs over
    distinct start times only, and slugs are numbered within their start
    time, so no task sorts the whole table.
    """
    per_start = tournament.groupBy("start_time").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_start.select("start_time",
                               F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("start_time").orderBy("slug")
    return (tournament.join(offsets, "start_time")
            .select("slug", "name", "start_time", "end_time",
                    (F.col("_before") + F.row_number().over(within)).cast("int").alias("position")))


def featured_tournaments(tournament: DataFrame, team: DataFrame, prefixes: Sequence[str],
                         as_of: datetime) -> DataFrame:
    """Per slug prefix: the earliest-starting tournament not over at ``as_of``, and its team count."""
    spark = tournament.sparkSession
    wanted = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    as_of_col = F.lit(as_of).cast(T.TimestampNTZType())
    live = tournament.where(F.col("end_time").isNull() | (F.col("end_time") >= as_of_col)) \
                     .select("slug", "start_time")
    candidates = live.join(F.broadcast(wanted), F.col("slug").startswith(F.col("prefix")))
    earliest = candidates.groupBy("prefix").agg(
        F.min_by("slug", F.struct("start_time", "slug")).alias("slug"))
    teams = team.groupBy(F.col("tournament").alias("slug")).agg(F.count(F.lit(1)).alias("team_count"))
    return (wanted.join(earliest, "prefix", "left").join(teams, "slug", "left")
            .select("prefix", "slug", F.coalesce(F.col("team_count"), F.lit(0)).cast("bigint")
                    .alias("team_count")))


def sample_rosters(team: DataFrame, player: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """For every team, min(k, n) distinct players of its tournament, chosen by a seeded hash.

    Players of each tournament are put in a seeded pseudo-random order and
    numbered; each team then takes ``k`` consecutive numbers from a seeded
    start. The join is on (tournament, number), so the work is teams x k,
    never teams x players.
    """
    ids = player.select("tournament", "player_id").distinct()
    shuffled = Window.partitionBy("tournament").orderBy(
        F.xxhash64(F.lit(seed), F.col("player_id")), F.col("player_id"))
    numbered = ids.withColumn("slot", F.row_number().over(shuffled) - 1)
    sizes = ids.groupBy("tournament").agg(F.count(F.lit(1)).alias("n"))
    teams = team.select("tournament", "manager").distinct().join(sizes, "tournament")
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("tournament"), F.col("manager")), F.col("n"))
    picks = teams.select(
        "tournament", "manager",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(k), F.col("n")) - 1)).alias("i"),
        start.alias("start"), "n")
    picks = picks.select("tournament", "manager", F.pmod(F.col("start") + F.col("i"), F.col("n"))
                         .alias("slot"))
    return picks.join(numbered, ["tournament", "slot"]).select(
        "tournament", "manager", F.col("player_id").alias("player"))


SELECT_ROWS_SQL = """
SELECT * FROM player
WHERE tournament = 'grand-sixes-open' AND player_id NOT IN ('900000000', '900000001')
"""

ACTIVE_ROSTER_SQL = """
SELECT tournament, manager, list_sort(list_distinct(list(player))) AS players,
       count(*) AS open_contracts
FROM contract WHERE end_time IS NULL GROUP BY tournament, manager
"""

CONTRACT_HISTORY_SQL = "SELECT * FROM contract WHERE end_time IS NOT NULL"

TOURNAMENT_STATUS_SQL = """
SELECT slug, coalesce(end_time < TIMESTAMP '2026-06-01 00:00:00', false) AS is_over FROM tournament
"""

PLAYER_POOL_SQL = """
SELECT tournament, main_class, list_sort(list(player_id)) AS players, count(*) AS n
FROM player WHERE main_class IN ('scout', 'soldier', 'demoman', 'medic')
GROUP BY tournament, main_class
"""

TOURNAMENT_SUMMARY_SQL = """
SELECT t.*,
  (SELECT count(*) FROM real_team r WHERE r.tournament = t.slug) AS real_team_count,
  (SELECT count(*) FROM player p WHERE p.tournament = t.slug) AS player_count,
  (SELECT count(*) FROM team m WHERE m.tournament = t.slug) AS team_count,
  (SELECT count(*) FROM contract c WHERE c.tournament = t.slug) AS contract_count
FROM tournament t
"""

TEAM_ROSTER_DETAIL_SQL = """
SELECT c.*, p.name, p.real_team, p.main_class, p.price
FROM contract c LEFT JOIN player p ON p.tournament = c.tournament AND p.player_id = c.player
"""

TEAMMATES_SQL = """
SELECT a.tournament, a.player_id, b.player_id AS teammate_id, b.name AS teammate_name
FROM player a JOIN player b
  ON a.tournament = b.tournament AND a.real_team = b.real_team AND a.player_id <> b.player_id
"""

TOURNAMENT_CALENDAR_SQL = """
SELECT slug, name, start_time, end_time,
       CAST(row_number() OVER (ORDER BY start_time, slug) AS INTEGER) AS position
FROM tournament
"""

FEATURED_PREFIXES = ("grand-sixes-", "nova-league-", "delta-cup-", "summit-series-",
                     "harbor-sixes-", "unknown-series-")

FEATURED_TOURNAMENTS_SQL = """
WITH p(prefix) AS (VALUES ('grand-sixes-'), ('nova-league-'), ('delta-cup-'),
                          ('summit-series-'), ('harbor-sixes-'), ('unknown-series-')),
best AS (
  SELECT p.prefix, arg_min(t.slug, (t.start_time, t.slug)) AS slug
  FROM p JOIN tournament t ON starts_with(t.slug, p.prefix)
  WHERE t.end_time IS NULL OR t.end_time >= TIMESTAMP '2026-06-01 00:00:00'
  GROUP BY p.prefix
)
SELECT p.prefix, b.slug,
       CAST((SELECT count(*) FROM team m WHERE m.tournament = b.slug) AS BIGINT) AS team_count
FROM p LEFT JOIN best b ON p.prefix = b.prefix
"""
