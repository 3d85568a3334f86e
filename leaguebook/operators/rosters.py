"""Roster requests: the checks, the diff against held players, and the dry run.

A request is a row (submission_id, tournament, manager, team_name, roster,
submitted_at); rows sharing a submission_id are copies. Every operator here
judges each request alone against the stored ledger, so they are plain joins
and aggregations keyed by submission_id. The roster is exploded once into
its distinct elements, priced and classified by one join on
(tournament, player_id); a roster holds a handful of ids, so every
per-request group is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguebook.sources.schemas import MAX_FROM_ONE_CLUB, ROSTER_SHAPE, ROSTER_SIZE

TEAM = ["tournament", "manager"]


def distinct_requests(roster_requests: DataFrame) -> DataFrame:
    """Requests with identical copies removed (rows sharing a submission_id are copies)."""
    return roster_requests.distinct()


def with_roster(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).where(F.col("roster").isNotNull())


def player_info(player: DataFrame) -> DataFrame:
    return player.select("tournament", F.col("player_id").alias("player"), "main_class", "price",
                         "real_team").dropDuplicates(["tournament", "player"])


def held_players(contract: DataFrame) -> DataFrame:
    """Distinct (tournament, manager, player) of open contracts."""
    return contract.where(F.col("end_time").isNull()).select(*TEAM, "player").distinct()


def roster_elements(requests: DataFrame, player: DataFrame, contract: DataFrame) -> DataFrame:
    """One row per request and distinct roster element: found, class, price, club, and held."""
    elements = requests.select("submission_id", *TEAM,
                               F.explode(F.array_distinct("roster")).alias("player"))
    held = held_players(contract).withColumn("held", F.lit(True))
    return (elements.join(player_info(player).withColumn("found", F.lit(True)),
                          ["tournament", "player"], "left")
            .join(held, [*TEAM, "player"], "left")
            .select("submission_id", *TEAM, "player",
                    F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "main_class", "price", "real_team",
                    F.coalesce(F.col("held"), F.lit(False)).alias("held")))


def open_rows_vs_roster(requests: DataFrame, contract: DataFrame, player: DataFrame) -> DataFrame:
    """One row per request and open contract row of its team; ``fired`` when not in the roster."""
    open_rows = (contract.where(F.col("end_time").isNull())
                 .select(*TEAM, "player", "start_time", "purchase_price")
                 .join(player_info(player).select("tournament", "player", "price"),
                       ["tournament", "player"], "left"))
    return (requests.select("submission_id", *TEAM, "roster", "submitted_at")
            .join(open_rows, TEAM)
            .withColumn("fired", ~F.coalesce(F.array_contains("roster", F.col("player")),
                                             F.lit(False))))


def check_manager(roster_requests: DataFrame, manager: DataFrame) -> DataFrame:
    """``unknown_manager`` when the request's manager is no steam_id."""
    known = manager.select(F.col("steam_id").alias("manager")).distinct() \
                   .withColumn("_known", F.lit(True))
    return (distinct_requests(roster_requests).join(known, "manager", "left")
            .select("submission_id", "manager", F.col("_known").isNull().alias("unknown_manager")))


def _over_at(submitted: Column, end: Column) -> Column:
    return F.coalesce(end < submitted, F.lit(False))


def check_tournament_open(roster_requests: DataFrame, tournament: DataFrame) -> DataFrame:
    """``tournament_over`` when the tournament ended strictly before the request."""
    ends = tournament.select(F.col("slug").alias("tournament"), "end_time")
    return (distinct_requests(roster_requests).join(ends, "tournament", "left")
            .select("submission_id", "tournament",
                    _over_at(F.col("submitted_at"), F.col("end_time")).alias("tournament_over")))


def check_known_entities(roster_requests: DataFrame, tournament: DataFrame,
                         player: DataFrame) -> DataFrame:
    """Unknown tournament, and the sorted distinct roster ids that are not players of it."""
    reqs = with_roster(roster_requests)
    slugs = tournament.select(F.col("slug").alias("tournament")).distinct() \
                      .withColumn("_t", F.lit(True))
    elements = reqs.select("submission_id", "tournament",
                           F.explode(F.array_distinct("roster")).alias("player"))
    unknown = (elements.join(player_info(player).select("tournament", "player"),
                             ["tournament", "player"], "left_anti")
               .groupBy("submission_id")
               .agg(F.array_sort(F.collect_list("player")).alias("unknown_players")))
    empty = F.array().cast("array<string>")
    return (reqs.select("submission_id", "tournament").join(slugs, "tournament", "left")
            .join(unknown, "submission_id", "left")
            .select("submission_id", F.col("_t").isNull().alias("unknown_tournament"),
                    (F.size(F.coalesce("unknown_players", empty)) > 0).alias("unknown_player"),
                    F.coalesce("unknown_players", empty).alias("unknown_players")))


def roster_diff(roster_requests: DataFrame, contract: DataFrame) -> DataFrame:
    """Per request: held players it would fire and requested players it would hire."""
    reqs = with_roster(roster_requests)
    held = (held_players(contract).groupBy(*TEAM)
            .agg(F.collect_list("player").alias("current")))
    empty = F.array().cast("array<string>")
    joined = reqs.join(held, TEAM, "left").withColumn("current", F.coalesce("current", empty))
    proposed = F.array_distinct("roster")
    return joined.select(
        "submission_id", *TEAM,
        F.array_sort(F.array_except("current", proposed)).alias("fired"),
        F.array_sort(F.array_except(proposed, "current")).alias("hired"))


def apply_roster_toggles(toggles: DataFrame, contract: DataFrame) -> DataFrame:
    """Proposed rosters from a toggle log: an odd number of toggles flips membership."""
    counts = toggles.groupBy(*TEAM, "player").agg(F.count(F.lit(1)).alias("_n"))
    held = held_players(contract).withColumn("_held", F.lit(True))
    both = counts.join(held, [*TEAM, "player"], "full")
    odd = F.coalesce(F.col("_n"), F.lit(0)) % 2 == 1
    held_now = F.coalesce(F.col("_held"), F.lit(False))
    return both.where(held_now != odd).select(*TEAM, "player")


def _class_count(name: str) -> Column:
    return F.count_if(F.col("found") & (F.col("main_class") == name)).cast("bigint")


def roster_class_counts(roster_requests: DataFrame, player: DataFrame,
                        contract: DataFrame) -> DataFrame:
    """Scouts, soldiers, demomen, medics and unknown ids in each requested roster."""
    reqs = with_roster(roster_requests)
    counts = roster_elements(reqs, player, contract).groupBy("submission_id").agg(
        _class_count("scout").alias("scouts"), _class_count("soldier").alias("soldiers"),
        _class_count("demoman").alias("demomen"), _class_count("medic").alias("medics"),
        F.count_if(~F.col("found")).cast("bigint").alias("unknown"))
    zero = F.lit(0).cast("bigint")
    return reqs.select("submission_id").join(counts, "submission_id", "left").select(
        "submission_id", *[F.coalesce(c, zero).alias(c)
                           for c in ("scouts", "soldiers", "demomen", "medics", "unknown")])


def roster_real_team_counts(roster_requests: DataFrame, player: DataFrame,
                            contract: DataFrame) -> DataFrame:
    """Players per club in each requested roster (found players only)."""
    reqs = with_roster(roster_requests)
    return (roster_elements(reqs, player, contract).where("found")
            .groupBy("submission_id", "real_team").agg(F.count(F.lit(1)).alias("n")))


def request_summary(roster_requests: DataFrame, tournament: DataFrame, team: DataFrame,
                    contract: DataFrame, player: DataFrame) -> DataFrame:
    """Everything the checks need, one row per request with a roster, judged on the stored ledger."""
    reqs = with_roster(roster_requests)
    elements = roster_elements(reqs, player, contract)
    per_elements = elements.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if("found").alias("found_ids"),
        *[_class_count(c).alias(f"n_{c}") for c in ROSTER_SHAPE],
        F.sum(F.when(F.col("found") & ~F.col("held"), F.col("price"))).alias("bought"),
        F.array_sort(F.collect_list(F.when(~F.col("found"), F.col("player"))))
         .alias("unknown_players"),
        F.array_sort(F.collect_list(F.when(~F.col("held"), F.col("player")))).alias("hired"))
    clubs = (elements.where("found").groupBy("submission_id", "real_team")
             .agg(F.count(F.lit(1)).alias("_k"))
             .groupBy("submission_id").agg(F.max("_k").alias("max_from_one_club")))
    opened = open_rows_vs_roster(reqs, contract, player)
    per_open = opened.groupBy("submission_id").agg(
        F.count_if("fired").alias("new_sales"),
        F.sum(F.when(F.col("fired"), F.col("price"))).alias("sold"),
        F.array_sort(F.collect_set(F.when(F.col("fired"), F.col("player")))).alias("fired"))
    ledger = contract.groupBy(*TEAM).agg(
        F.count_if(F.col("end_time").isNotNull()).alias("past_sales"),
        F.sum(F.coalesce(F.col("sale_price"), F.lit(0)) - F.col("purchase_price")).alias("ledger"),
        F.greatest(F.max("start_time"), F.max("end_time")).alias("last_change"))
    tours = tournament.select(F.col("slug").alias("tournament"), F.col("end_time").alias("t_end"),
                              F.col("start_budget").alias("t_budget"),
                              F.col("transactions").alias("allowance"), F.lit(True).alias("_t"))
    teams = team.select(*TEAM, F.col("start_budget").alias("team_budget"),
                        F.lit(True).alias("has_team")).dropDuplicates(TEAM)
    zero = F.lit(0).cast("bigint")
    empty = F.array().cast("array<string>")
    out = (reqs.join(tours, "tournament", "left").join(teams, TEAM, "left")
           .join(ledger, TEAM, "left").join(per_elements, "submission_id", "left")
           .join(clubs, "submission_id", "left").join(per_open, "submission_id", "left"))
    return out.select(
        "submission_id", *TEAM, "team_name", "roster", "submitted_at",
        F.col("_t").isNotNull().alias("known_tournament"),
        F.coalesce(F.col("has_team"), F.lit(False)).alias("has_team"),
        "t_end", "allowance", "last_change",
        F.coalesce(F.col("team_budget"), F.col("t_budget")).cast("bigint").alias("start"),
        F.coalesce(F.col("past_sales"), zero).cast("bigint").alias("past_sales"),
        F.coalesce(F.col("ledger"), zero).cast("bigint").alias("ledger"),
        F.coalesce(F.col("new_sales"), zero).cast("bigint").alias("new_sales"),
        F.coalesce(F.col("sold"), zero).cast("bigint").alias("sold"),
        F.coalesce(F.col("bought"), zero).cast("bigint").alias("bought"),
        F.coalesce(F.col("distinct_ids"), zero).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.col("found_ids"), zero).cast("bigint").alias("found_ids"),
        *[F.coalesce(F.col(f"n_{c}"), zero).cast("bigint").alias(f"n_{c}") for c in ROSTER_SHAPE],
        F.coalesce(F.col("max_from_one_club"), zero).cast("bigint").alias("max_from_one_club"),
        F.coalesce(F.col("unknown_players"), empty).alias("unknown_players"),
        F.coalesce(F.col("fired"), empty).alias("fired"),
        F.coalesce(F.col("hired"), empty).alias("hired"))


def _flags() -> dict[str, Column]:
    remaining = F.col("start") + F.col("ledger") + F.col("sold") - F.col("bought")
    composition_ok = (F.col("distinct_ids") == ROSTER_SIZE) & (F.col("found_ids") == ROSTER_SIZE)
    for cls, n in ROSTER_SHAPE.items():
        composition_ok = composition_ok & (F.col(f"n_{cls}") == n)
    return {
        "remaining_after": remaining,
        "over_limit": (F.col("past_sales") + F.col("new_sales")) > F.col("allowance"),
        "over_budget": remaining < 0,
        "bad_composition": ~composition_ok,
        "over_cap": F.col("max_from_one_club") > MAX_FROM_ONE_CLUB,
    }


def check_transaction_limit(summary: DataFrame) -> DataFrame:
    """Past sales plus the sales this roster makes, against the tournament's allowance."""
    return summary.where("known_tournament").select(
        "submission_id", "past_sales", "new_sales", _flags()["over_limit"].alias("over_limit"))


def check_budget(summary: DataFrame) -> DataFrame:
    """Remaining budget after selling and buying at current prices; below zero fails."""
    flags = _flags()
    return summary.where("known_tournament").select(
        "submission_id", flags["remaining_after"].cast("bigint").alias("remaining_after"),
        flags["over_budget"].alias("over_budget"))


def check_composition(summary: DataFrame) -> DataFrame:
    """Exactly 2 scouts, 2 soldiers, 1 demoman and 1 medic, all known, nobody else."""
    return summary.select("submission_id", _flags()["bad_composition"].alias("bad_composition"))


def check_real_team_cap(summary: DataFrame) -> DataFrame:
    """At most two found players from any one club."""
    return summary.select("submission_id", "max_from_one_club",
                          _flags()["over_cap"].alias("over_cap"))


def preview_roster_changes(summary: DataFrame, manager: DataFrame) -> DataFrame:
    """Dry run per request: fired, hired, new sale count, sale and purchase sums, new budget,
    every check flag and whether the request may be sent."""
    known = manager.select(F.col("steam_id").alias("manager")).distinct() \
                   .withColumn("_m", F.lit(True))
    flags = _flags()
    rows = summary.join(known, "manager", "left")
    checks = {
        "missing_team_name": F.col("team_name").isNull(),
        "unknown_manager": F.col("_m").isNull(),
        "tournament_over": _over_at(F.col("submitted_at"), F.col("t_end")),
        "unknown_tournament": ~F.col("known_tournament"),
        "unknown_player": F.size("unknown_players") > 0,
        "stale_request": F.coalesce(F.col("submitted_at") <= F.col("last_change"), F.lit(False)),
        "over_limit": F.coalesce(flags["over_limit"], F.lit(True)),
        "over_budget": F.coalesce(flags["over_budget"], F.lit(True)),
        "bad_composition": flags["bad_composition"],
        "over_cap": flags["over_cap"],
    }
    can_send = ~F.greatest(*[c for c in checks.values()])
    return rows.select(
        "submission_id", *TEAM, "fired", "hired",
        (F.col("past_sales") + F.col("new_sales")).alias("transactions_after"),
        F.col("sold").alias("sale_sum"), F.col("bought").alias("purchase_sum"),
        flags["remaining_after"].cast("bigint").alias("remaining_after"),
        *[c.alias(n) for n, c in checks.items()], can_send.alias("can_send"))


def close_contracts(roster_requests: DataFrame, contract: DataFrame,
                    player: DataFrame) -> DataFrame:
    """Open contracts each request would end: sold at the request time at the current price."""
    reqs = with_roster(roster_requests)
    return open_rows_vs_roster(reqs, contract, player).where("fired").select(
        "submission_id", *TEAM, "player", "start_time",
        F.col("submitted_at").alias("end_time"), "purchase_price",
        F.col("price").alias("sale_price"))


def open_contracts(roster_requests: DataFrame, contract: DataFrame,
                   player: DataFrame) -> DataFrame:
    """Contracts each request would open: new known players bought now at the current price."""
    reqs = with_roster(roster_requests)
    elements = roster_elements(reqs, player, contract).where(F.col("found") & ~F.col("held"))
    times = reqs.select("submission_id", "submitted_at")
    return elements.join(times, "submission_id").select(
        "submission_id", *TEAM, "player", F.col("submitted_at").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.col("price").alias("purchase_price"), F.lit(None).cast("int").alias("sale_price"))


def register_teams(team: DataFrame, roster_requests: DataFrame, tournament: DataFrame,
                   manager: DataFrame) -> DataFrame:
    """Team rows plus a new team for managers who validly request a roster where they have none."""
    reqs = (distinct_requests(roster_requests)
            .where(F.col("team_name").isNotNull() & F.col("roster").isNotNull()))
    tours = tournament.select(F.col("slug").alias("tournament"), "end_time", "start_budget")
    known = manager.select(F.col("steam_id").alias("manager")).distinct()
    valid = (reqs.join(known, "manager", "left_semi").join(tours, "tournament")
             .where(~_over_at(F.col("submitted_at"), F.col("end_time"))))
    fresh = valid.join(team.select(*TEAM), TEAM, "left_anti")
    first = fresh.groupBy(*TEAM).agg(
        F.min_by(F.struct("team_name", "start_budget"),
                 F.struct("submitted_at", "submission_id")).alias("_f"))
    new_rows = first.select(*TEAM, F.col("_f.team_name").alias("name"),
                            F.col("_f.start_budget").alias("start_budget"))
    return team.select(*TEAM, "name", "start_budget").unionByName(new_rows)



_REQ = "(SELECT DISTINCT * FROM roster_requests)"
_REQ_ROSTER = "(SELECT DISTINCT * FROM roster_requests WHERE roster IS NOT NULL)"

CHECK_MANAGER_SQL = f"""
SELECT r.submission_id, r.manager,
       NOT EXISTS (SELECT 1 FROM manager m WHERE m.steam_id = r.manager) AS unknown_manager
FROM {_REQ} r
"""

CHECK_TOURNAMENT_OPEN_SQL = f"""
SELECT r.submission_id, r.tournament,
       coalesce((SELECT bool_or(t.end_time < r.submitted_at) FROM tournament t
                 WHERE t.slug = r.tournament), false) AS tournament_over
FROM {_REQ} r
"""

_ELEMENTS = f"""
(SELECT DISTINCT r.submission_id, r.tournament, r.manager, unnest(r.roster) AS player
 FROM {_REQ_ROSTER} r)
"""

CHECK_KNOWN_ENTITIES_SQL = f"""
WITH u AS (
  SELECT e.submission_id, list_sort(list(e.player)) AS ups FROM {_ELEMENTS} e
  WHERE NOT EXISTS (SELECT 1 FROM player p WHERE p.tournament = e.tournament
                    AND p.player_id = e.player)
  GROUP BY e.submission_id)
SELECT r.submission_id,
       NOT EXISTS (SELECT 1 FROM tournament t WHERE t.slug = r.tournament) AS unknown_tournament,
       coalesce(len(u.ups), 0) > 0 AS unknown_player,
       coalesce(u.ups, []::VARCHAR[]) AS unknown_players
FROM {_REQ_ROSTER} r LEFT JOIN u USING (submission_id)
"""

_CURRENT = """
(SELECT tournament, manager, list(DISTINCT player) AS current FROM contract
 WHERE end_time IS NULL GROUP BY tournament, manager)
"""

ROSTER_DIFF_SQL = f"""
SELECT r.submission_id, r.tournament, r.manager,
       list_sort(list_filter(coalesce(c.current, []::VARCHAR[]),
                             lambda x: NOT list_contains(r.roster, x))) AS fired,
       list_sort(list_distinct(list_filter(r.roster,
                 lambda x: NOT list_contains(coalesce(c.current, []::VARCHAR[]), x)))) AS hired
FROM {_REQ_ROSTER} r LEFT JOIN {_CURRENT} c USING (tournament, manager)
"""

_FOUND = f"""
(SELECT e.*, p.main_class, p.real_team, p.price, p.player_id IS NOT NULL AS found,
        EXISTS (SELECT 1 FROM contract c WHERE c.tournament = e.tournament
                AND c.manager = e.manager AND c.player = e.player
                AND c.end_time IS NULL) AS held
 FROM {_ELEMENTS} e LEFT JOIN player p ON p.tournament = e.tournament AND p.player_id = e.player)
"""

ROSTER_CLASS_COUNTS_SQL = f"""
SELECT r.submission_id,
       CAST(count(*) FILTER (WHERE f.found AND f.main_class = 'scout') AS BIGINT) AS scouts,
       CAST(count(*) FILTER (WHERE f.found AND f.main_class = 'soldier') AS BIGINT) AS soldiers,
       CAST(count(*) FILTER (WHERE f.found AND f.main_class = 'demoman') AS BIGINT) AS demomen,
       CAST(count(*) FILTER (WHERE f.found AND f.main_class = 'medic') AS BIGINT) AS medics,
       CAST(count(*) FILTER (WHERE f.player IS NOT NULL AND NOT f.found) AS BIGINT) AS unknown
FROM {_REQ_ROSTER} r LEFT JOIN {_FOUND} f USING (submission_id)
GROUP BY r.submission_id
"""

ROSTER_REAL_TEAM_COUNTS_SQL = f"""
SELECT submission_id, real_team, count(*) AS n FROM {_FOUND} f WHERE found
GROUP BY submission_id, real_team
"""

CHECK_COMPOSITION_SQL = f"""
SELECT r.submission_id, NOT coalesce(
  count(f.player) = 6 AND count(*) FILTER (WHERE f.found) = 6
  AND count(*) FILTER (WHERE f.main_class = 'scout') = 2
  AND count(*) FILTER (WHERE f.main_class = 'soldier') = 2
  AND count(*) FILTER (WHERE f.main_class = 'demoman') = 1
  AND count(*) FILTER (WHERE f.main_class = 'medic') = 1, false) AS bad_composition
FROM {_REQ_ROSTER} r LEFT JOIN {_FOUND} f USING (submission_id)
GROUP BY r.submission_id
"""

CHECK_REAL_TEAM_CAP_SQL = f"""
SELECT r.submission_id, CAST(coalesce(max(k.n), 0) AS BIGINT) AS max_from_one_club,
       coalesce(max(k.n), 0) > 2 AS over_cap
FROM {_REQ_ROSTER} r LEFT JOIN ({ROSTER_REAL_TEAM_COUNTS_SQL}) k USING (submission_id)
GROUP BY r.submission_id
"""

_OPEN_VS = f"""
(SELECT r.submission_id, r.tournament, r.manager, r.submitted_at, c.player, c.start_time,
        c.purchase_price, p.price, NOT list_contains(r.roster, c.player) AS fired
 FROM {_REQ_ROSTER} r
 JOIN contract c ON c.tournament = r.tournament AND c.manager = r.manager AND c.end_time IS NULL
 LEFT JOIN player p ON p.tournament = c.tournament AND p.player_id = c.player)
"""

CHECK_TRANSACTION_LIMIT_SQL = f"""
SELECT submission_id, past_sales, new_sales, past_sales + new_sales > allowance AS over_limit
FROM (
  SELECT r.submission_id, t.transactions AS allowance,
         CAST((SELECT count(*) FROM contract c WHERE c.tournament = r.tournament
               AND c.manager = r.manager AND c.end_time IS NOT NULL) AS BIGINT) AS past_sales,
         CAST((SELECT count(*) FROM {_OPEN_VS} o WHERE o.submission_id = r.submission_id
               AND o.fired) AS BIGINT) AS new_sales
  FROM {_REQ_ROSTER} r JOIN tournament t ON t.slug = r.tournament
) x
"""

CHECK_BUDGET_SQL = f"""
SELECT submission_id, remaining_after, remaining_after < 0 AS over_budget
FROM (
  SELECT r.submission_id,
         CAST(coalesce((SELECT any_value(m.start_budget) FROM team m
                        WHERE m.tournament = r.tournament AND m.manager = r.manager),
                       t.start_budget)
              + coalesce((SELECT sum(coalesce(c.sale_price, 0) - c.purchase_price) FROM contract c
                          WHERE c.tournament = r.tournament AND c.manager = r.manager), 0)
              + coalesce((SELECT sum(o.price) FROM {_OPEN_VS} o
                          WHERE o.submission_id = r.submission_id AND o.fired), 0)
              - coalesce((SELECT sum(f.price) FROM {_FOUND} f
                          WHERE f.submission_id = r.submission_id AND f.found AND NOT f.held), 0)
              AS BIGINT) AS remaining_after
  FROM {_REQ_ROSTER} r JOIN tournament t ON t.slug = r.tournament
) x
"""

CLOSE_CONTRACTS_SQL = f"""
SELECT submission_id, tournament, manager, player, start_time, submitted_at AS end_time,
       purchase_price, price AS sale_price
FROM {_OPEN_VS} o WHERE fired
"""

OPEN_CONTRACTS_SQL = f"""
SELECT f.submission_id, f.tournament, f.manager, f.player, r.submitted_at AS start_time,
       CAST(NULL AS TIMESTAMP) AS end_time, f.price AS purchase_price,
       CAST(NULL AS INTEGER) AS sale_price
FROM {_FOUND} f JOIN {_REQ_ROSTER} r USING (submission_id)
WHERE f.found AND NOT f.held
"""

REGISTER_TEAMS_SQL = f"""
SELECT tournament, manager, name, start_budget FROM team
UNION ALL
SELECT r.tournament, r.manager, arg_min(r.team_name, (r.submitted_at, r.submission_id)),
       any_value(t.start_budget)
FROM {_REQ} r JOIN tournament t ON t.slug = r.tournament
WHERE r.team_name IS NOT NULL AND r.roster IS NOT NULL
  AND EXISTS (SELECT 1 FROM manager m WHERE m.steam_id = r.manager)
  AND (t.end_time IS NULL OR t.end_time >= r.submitted_at)
  AND NOT EXISTS (SELECT 1 FROM team x WHERE x.tournament = r.tournament AND x.manager = r.manager)
GROUP BY r.tournament, r.manager
"""
