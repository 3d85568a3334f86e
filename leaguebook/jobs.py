"""Runnable jobs: each takes a session and the folder holding the league tables.

A job reads the Parquet tables it needs with their declared schemas, runs
the operators and returns the result as a lazy DataFrame. Parameters that
the league fixes (the top-50 board, the 100-row leaderboard, the 20-minute
retention, the featured series) are defaults of the job functions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaguebook.operators import browse as br
from leaguebook.operators import history as hi
from leaguebook.operators import integrity as ig
from leaguebook.operators import match_stats as ms
from leaguebook.operators import rosters as ro
from leaguebook.operators import scoring as sc
from leaguebook.operators import scouting as so
from leaguebook.operators import snapshots as sn
from leaguebook.operators import standings as st
from leaguebook.plans import ingest, loading, rounds
from leaguebook.plans import roster_apply as ra
from leaguebook.plans import totals as tt
from leaguebook.session import run_dir
from leaguebook.sources import feeds, tables, text
from leaguebook.sources.schemas import LEAGUE_TABLES
from leaguebook.sources.tables import League


def _timed(lg: League) -> DataFrame:
    return sc.timed_scores(lg.performance, lg.multiplier, lg.maps, lg.matches)


def _timed_maps(lg: League) -> DataFrame:
    return sc.timed_map_scores(lg.performance, lg.multiplier, lg.maps, lg.matches)


# ---- scoring -------------------------------------------------------------------------------

def score_performance(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return sc.score_performance(lg.performance, lg.multiplier)


def attach_match_time(spark: SparkSession, base: str) -> DataFrame:
    return _timed(League(spark, base))


def contract_performances(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return sc.contract_performances(lg.contract, _timed(lg))


def contract_scores(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return sc.contract_scores(lg.contract, _timed_maps(lg))


def player_form(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    rows = lg.performance.count()
    timed = sc.timed_map_scores(lg.performance, lg.multiplier, lg.maps, lg.matches, rows)
    return sc.player_form(lg.player, timed, rows=rows)


def player_scores(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    scored = sc.score_performance(lg.performance, lg.multiplier)
    return sc.player_scores(lg.player, scored).select(
        "tournament", "player_id", "name", "main_class", "score", "score_per_map")


# ---- standings -----------------------------------------------------------------------------

def _team_totals(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return st.team_totals(lg.team, lg.contract, _timed_maps(lg))


def team_budgets(spark: SparkSession, base: str) -> DataFrame:
    return _team_totals(spark, base).select(
        "tournament", "manager", "start_budget", "total_budget", "remaining_budget")


def team_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _team_totals(spark, base).select("tournament", "manager", "transactions")


def team_scores(spark: SparkSession, base: str) -> DataFrame:
    return _team_totals(spark, base).select("tournament", "manager", "score")


def team_standings(spark: SparkSession, base: str) -> DataFrame:
    return st.team_standings(_team_totals(spark, base))


def top_teams(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return st.top_teams(_team_totals(spark, base), k).select(
        "tournament", "manager", "name", "score", "rank")


def _player_scores_full(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return sc.player_scores(lg.player, sc.score_performance(lg.performance, lg.multiplier))


def player_rank(spark: SparkSession, base: str) -> DataFrame:
    return st.player_rank(_player_scores_full(spark, base)).select(
        "tournament", "player_id", "score", "rank")


def player_class_rank(spark: SparkSession, base: str) -> DataFrame:
    return st.player_class_rank(_player_scores_full(spark, base)).select(
        "tournament", "player_id", "main_class", "score", "class_rank")


def player_standings(spark: SparkSession, base: str) -> DataFrame:
    return st.player_standings(_player_scores_full(spark, base))


def player_leaderboard(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    return st.player_leaderboard(st.player_rank(_player_scores_full(spark, base)), limit)


def player_statistic_totals(spark: SparkSession, base: str) -> DataFrame:
    """Raw statistic totals per player over the latest value of every loaded key."""
    return st.player_statistic_totals(sn.merge_performance(League(spark, base).performance))


def contract_value(spark: SparkSession, base: str) -> DataFrame:
    """Points per 1,000 credits for every scored contract, ranked within its tournament."""
    lg = League(spark, base)
    return st.contract_value(sc.contract_scores(lg.contract, _timed_maps(lg)))


def team_score_timeline(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return hi.team_score_timeline(lg.team, lg.contract, _timed_maps(lg), lg.matches)


def player_ownership(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return hi.player_ownership(lg.player, lg.team, lg.contract, lg.performance, lg.maps, lg.matches)


def best_roster(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return so.best_roster(lg.tournament, lg.player, _player_scores_full(spark, base))


def best_transfer(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return so.best_transfer(lg.team, lg.tournament, lg.contract, lg.player, _player_scores_full(spark, base))


# ---- browse --------------------------------------------------------------------------------

HOT_TOURNAMENT = "grand-sixes-open"
STATUS_AS_OF = datetime(2026, 6, 1)


def select_rows(spark: SparkSession, base: str, tournament: str = HOT_TOURNAMENT,
                exclude: tuple[str, ...] = ("900000000", "900000001")) -> DataFrame:
    return br.select_rows(League(spark, base).player, {"tournament": tournament}, "player_id",
                          exclude)


def active_roster(spark: SparkSession, base: str) -> DataFrame:
    return br.active_roster(League(spark, base).contract)


def contract_history(spark: SparkSession, base: str) -> DataFrame:
    return br.contract_history(League(spark, base).contract)


def tournament_status(spark: SparkSession, base: str, as_of: datetime = STATUS_AS_OF) -> DataFrame:
    return br.tournament_status(League(spark, base).tournament, as_of)


def player_pool(spark: SparkSession, base: str) -> DataFrame:
    return br.player_pool(League(spark, base).player)


def tournament_summary(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return br.tournament_summary(lg.tournament, lg.real_team, lg.player, lg.team, lg.contract)


def team_roster_detail(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return br.team_roster_detail(lg.contract, lg.player)


def teammates(spark: SparkSession, base: str) -> DataFrame:
    return br.teammates(League(spark, base).player)


def tournament_calendar(spark: SparkSession, base: str) -> DataFrame:
    return br.tournament_calendar(League(spark, base).tournament)


def featured_tournaments(spark: SparkSession, base: str,
                         prefixes: tuple[str, ...] = br.FEATURED_PREFIXES,
                         as_of: datetime = STATUS_AS_OF) -> DataFrame:
    lg = League(spark, base)
    return br.featured_tournaments(lg.tournament, lg.team, prefixes, as_of)


def sample_rosters(spark: SparkSession, base: str, k: int = 6, seed: int = 42) -> DataFrame:
    lg = League(spark, base)
    return br.sample_rosters(lg.team, lg.player, k, seed)


def read_table(spark: SparkSession, base: str, name: str = "manager") -> DataFrame:
    return tables.read_table(spark, name, tables.table_path(base, name), fill_defaults=True)


def export_json(spark: SparkSession, base: str, name: str = "tournament") -> DataFrame:
    lg = League(spark, base)
    folder = run_dir(spark, "export-json")
    text.export_json(lg.table(name), folder)
    return text.read_exported_lines(spark, folder, "slug")


# ---- integrity -----------------------------------------------------------------------------

def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    lg = League(spark, base)
    return {name: lg.table(name) for name in LEAGUE_TABLES}


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return ig.duplicate_keys(_tables(spark, base))


def orphan_rows(spark: SparkSession, base: str) -> DataFrame:
    return ig.orphan_rows(_tables(spark, base))


def overlapping_contracts(spark: SparkSession, base: str) -> DataFrame:
    return ig.overlapping_contracts(League(spark, base).contract)


def invalid_values(spark: SparkSession, base: str) -> DataFrame:
    return ig.invalid_values(_tables(spark, base))


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    return ig.integrity_audit(_tables(spark, base))


# ---- match documents -----------------------------------------------------------------------

def _json_players(spark: SparkSession, base: str) -> DataFrame:
    return feeds.parse_match_json(League(spark, base).feed_documents)


def _html_players(spark: SparkSession, base: str) -> DataFrame:
    return feeds.parse_match_html(League(spark, base).feed_documents)


def parse_match_json(spark: SparkSession, base: str) -> DataFrame:
    return _json_players(spark, base)


def parse_match_html(spark: SparkSession, base: str) -> DataFrame:
    return _html_players(spark, base)


def map_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return ms.map_outcomes(_json_players(spark, base), _html_players(spark, base))


def per_death_ratios(spark: SparkSession, base: str) -> DataFrame:
    return ms.per_death_ratios(_html_players(spark, base))


def infer_medics(spark: SparkSession, base: str) -> DataFrame:
    return ms.infer_medics(_html_players(spark, base))


def medic_heals_given(spark: SparkSession, base: str) -> DataFrame:
    return ms.medic_heals_given(_html_players(spark, base))


def team_medic_deaths_html(spark: SparkSession, base: str) -> DataFrame:
    return ms.team_medic_deaths_html(_html_players(spark, base))


def team_medic_deaths_json(spark: SparkSession, base: str) -> DataFrame:
    return ms.team_medic_deaths_json(_json_players(spark, base))


def kills_as_medic(spark: SparkSession, base: str) -> DataFrame:
    return ms.kills_as_medic(_json_players(spark, base))


def medic_kills(spark: SparkSession, base: str) -> DataFrame:
    return ms.medic_kills(_json_players(spark, base))


def map_leader_flags(spark: SparkSession, base: str) -> DataFrame:
    return ms.map_leader_flags(_json_players(spark, base))


def rename_feed_stats(spark: SparkSession, base: str) -> DataFrame:
    return ms.rename_feed_stats(_json_players(spark, base))


def unpivot_stats(spark: SparkSession, base: str) -> DataFrame:
    return ms.html_unpivot(_html_players(spark, base))


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    rejects = feeds.feed_rejects(lg.feed_documents, lg.maps)
    return ingest.write_table(rejects, run_dir(spark, "feed-rejects"))


# ---- snapshots and ingestion ---------------------------------------------------------------

def expire_rows(spark: SparkSession, base: str) -> DataFrame:
    docs = League(spark, base).feed_documents
    return sn.expire_rows(docs, sn.latest_fetch(docs))


def rows_to_refresh(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return sn.rows_to_refresh(lg.maps, lg.feed_documents, sn.latest_fetch(lg.feed_documents))


def upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    return sn.upsert_latest(League(spark, base).feed_documents)


def merge_performance(spark: SparkSession, base: str) -> DataFrame:
    merged = sn.merge_performance(League(spark, base).performance)
    return ingest.write_table(merged, run_dir(spark, "performance"))


def ingest_performance(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    merged = ingest.ingest_performance(lg.feed_documents, lg.maps, lg.matches, lg.performance)
    return ingest.write_table(merged, run_dir(spark, "performance"))


def load_league(spark: SparkSession, base: str, target: str | None = None,
                loaded_at: datetime | None = None) -> DataFrame:
    """Load the raw tables into the clean store at ``target``; returns what was stored, loaded and rejected."""
    return loading.load_league(spark, base, target or run_dir(spark, "league-store"), loaded_at or datetime.now())


def league_update(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One league round; its state is published at ``target``, from where the next round goes on."""
    return rounds.update_league(spark, base, target or run_dir(spark, "league-state"))


def feed_to_standings(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the documents, merge them into performance, refresh the totals of the
    tournaments they touch and return those tournaments' standings."""
    lg = League(spark, base)
    folder = run_dir(spark, "feed-to-standings")
    loads = ingest.write_table(ingest.performance_loads(lg.feed_documents, lg.maps, lg.matches),
                               f"{folder}/loads")
    performance = ingest.write_table(ingest.merge_loads(lg.performance, loads, scope="tournament"),
                                     f"{folder}/performance")
    touched = loads.select("tournament").distinct()
    timed = sc.timed_map_scores(performance.join(touched, "tournament", "left_semi"), lg.multiplier,
                                lg.maps, lg.matches, performance.count())
    teams = lg.team.join(touched, "tournament", "left_semi")
    contracts = lg.contract.join(touched, "tournament", "left_semi")
    totals = st.team_totals(teams, contracts, timed)
    tt.refresh_team_totals(totals, f"{folder}/team_totals", touched)
    snapshot = tt.read_team_totals(spark, f"{folder}/team_totals")
    return st.team_standings(tt.standings_from_snapshot(teams, snapshot))


def refresh_team_totals(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    folder = run_dir(spark, "team-totals")
    tt.refresh_team_totals(st.team_totals(lg.team, lg.contract, _timed_maps(lg)), folder)
    return tt.read_team_totals(spark, folder)


# ---- roster requests -----------------------------------------------------------------------

def _summary(lg: League) -> DataFrame:
    return ro.request_summary(lg.roster_requests, lg.tournament, lg.team, lg.contract, lg.player)


def check_manager(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.check_manager(lg.roster_requests, lg.manager)


def check_tournament_open(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.check_tournament_open(lg.roster_requests, lg.tournament)


def check_known_entities(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.check_known_entities(lg.roster_requests, lg.tournament, lg.player)


def check_transaction_limit(spark: SparkSession, base: str) -> DataFrame:
    return ro.check_transaction_limit(_summary(League(spark, base)))


def check_budget(spark: SparkSession, base: str) -> DataFrame:
    return ro.check_budget(_summary(League(spark, base)))


def check_composition(spark: SparkSession, base: str) -> DataFrame:
    return ro.check_composition(_summary(League(spark, base)))


def check_real_team_cap(spark: SparkSession, base: str) -> DataFrame:
    return ro.check_real_team_cap(_summary(League(spark, base)))


def roster_diff(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.roster_diff(lg.roster_requests, lg.contract)


def roster_class_counts(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.roster_class_counts(lg.roster_requests, lg.player, lg.contract)


def roster_real_team_counts(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.roster_real_team_counts(lg.roster_requests, lg.player, lg.contract)


def close_contracts(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.close_contracts(lg.roster_requests, lg.contract, lg.player)


def open_contracts(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.open_contracts(lg.roster_requests, lg.contract, lg.player)


def register_teams(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    teams = ro.register_teams(lg.team, lg.roster_requests, lg.tournament, lg.manager)
    return ingest.write_table(teams, run_dir(spark, "team"))


def preview_roster_changes(spark: SparkSession, base: str) -> DataFrame:
    lg = League(spark, base)
    return ro.preview_roster_changes(_summary(lg), lg.manager)


def apply_roster_changes(spark: SparkSession, base: str) -> DataFrame:
    """Fold every request into the ledger; writes the new team and contract tables next to
    the verdicts and returns the verdicts."""
    lg = League(spark, base)
    folder = run_dir(spark, "roster-changes")
    folded = ingest.write_table(
        ra.fold_requests(lg.roster_requests, lg.manager, lg.tournament, lg.team, lg.contract,
                         lg.player), f"{folder}/fold")
    teams, contracts, verdicts = ra.split_fold(folded, lg.team, lg.contract)
    ingest.write_table(teams, f"{folder}/team")
    ingest.write_table(contracts, f"{folder}/contract")
    return verdicts


def roster_change_ledger(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The team and contract tables after all requests, written together to ``target`` (a new folder).

    ``roster_apply.read_ledger`` gives them back as two tables.
    """
    lg = League(spark, base)
    folder = run_dir(spark, "roster-ledger")
    folded = ingest.write_table(
        ra.fold_requests(lg.roster_requests, lg.manager, lg.tournament, lg.team, lg.contract,
                         lg.player), f"{folder}/fold")
    teams, contracts, _ = ra.split_fold(folded, lg.team, lg.contract)
    ledger = target or f"{folder}/ledger"
    ra.write_ledger(teams, contracts, ledger)
    return spark.read.parquet(ledger)
