"""Structured Streaming jobs: standings kept current, and roster requests applied as they arrive.

Neither stream uses a watermark: a performance row that arrives weeks late
still counts for whoever held the player at match time, and a request is
judged whenever it comes. State lives in a store (``leaguebook.plans.store``)
below the stream's folder. Every micro-batch publishes its changes under its
own number, so a batch replayed after a restart is recognised and counts once.

Standings: the store keeps the score of every contract that scored, in a part
for each tournament. A batch adds its own scores to the contracts of the
tournaments it touches; earlier performance rows are never read again.

Roster requests: team and contract are kept in parts hashed by team. A batch
folds its requests into the parts that hold their teams and rewrites only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguebook.functions.columns import reliable
from leaguebook.operators import scoring as sc
from leaguebook.operators import standings as st
from leaguebook.plans import roster_apply as ra
from leaguebook.plans import totals as tt
from leaguebook.plans.store import Store
from leaguebook.session import run_dir
from leaguebook.sources.schemas import PERFORMANCE, ROSTER_REQUESTS
from leaguebook.sources.tables import League

LEDGER_PARTS = 64


def _file_stream(spark: SparkSession, base: str, name: str, schema, batch_bytes: int = 2**28) -> DataFrame:
    """The Parquet files of one table under ``base`` as a stream, oldest first.

    The table may be one file, several files or folders of files. A batch takes
    files of up to ``batch_bytes`` together: every batch rewrites the state it touches,
    so the number of batches must follow the amount of data, not of files.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{base}/{name}*.parquet"))


class StreamState:
    """Folders of one stream: its checkpoint and the store of its results."""

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder.rstrip('/')}/checkpoint"
        self.store = Store(spark, f"{folder.rstrip('/')}/store")

    def holds(self, batch_id: int) -> bool:
        """Whether a batch was published before."""
        return (self.store.number() or 0) > batch_id


def standings_batch(lg: League, state: StreamState):
    """The foreachBatch function of the standings stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if state.holds(batch_id):
            return
        timed = reliable(sc.player_map_scores(sc.timed_map_scores(batch, lg.multiplier, lg.maps, lg.matches)))
        touched = timed.select("tournament").distinct()
        contracts = lg.contract.join(touched, "tournament", "left_semi")
        scores = sc.contract_totals(contracts, timed).select(*sc.CONTRACT_COLUMNS, "copies", "score")
        before = state.store.read("contract_totals", touched.select(F.col("tournament").alias("part")))
        if before is not None:
            scores = (scores.unionByName(before).groupBy(*sc.CONTRACT_COLUMNS)
                      .agg(F.max("copies").alias("copies"), F.sum("score").alias("score")))
        change = state.store.change(batch_id + 1)
        scores = change.write("contract_totals", scores, part="tournament")
        tt.write_team_totals(change, st.totals_of_contracts(lg.team, scores), touched)
        change.publish()

    return process


def run_standings_stream(spark: SparkSession, base: str, performance_stream: DataFrame,
                         folder: str) -> DataFrame:
    """Run the stream until the available input is consumed; returns the current standings.

    Restarting with the same ``folder`` resumes from its checkpoint.
    """
    lg = League(spark, base)
    state = StreamState(spark, folder)
    query = (performance_stream.writeStream.foreachBatch(standings_batch(lg, state))
             .option("checkpointLocation", state.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_standings(lg, state)


def current_standings(lg: League, state: StreamState) -> DataFrame:
    """Standings from the stored totals; teams of untouched tournaments have empty ones."""
    return st.team_standings(tt.standings_from_snapshot(lg.team, tt.stored_team_totals(state.store)))


def stream_standings_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored performance table read as a stream, standings refreshed batch by batch."""
    stream = _file_stream(spark, base, "performance", PERFORMANCE)
    return run_standings_stream(spark, base, stream, run_dir(spark, "stream-standings"))


# ---- roster requests ----------------------------------------------------------------------

def _team_part() -> Column:
    """The part that holds a team's rows."""
    return F.pmod(F.xxhash64(*ra.TEAM), F.lit(LEDGER_PARTS)).cast("string")


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ledger_part", _team_part())


def roster_batch(lg: League, state: StreamState):
    """The foreachBatch function of the roster stream."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if state.holds(batch_id):
            return
        if state.store.number() is None:
            seed = state.store.change(0)
            for name in ("team", "contract"):
                seed.write(name, _with_part(lg.table(name)), part="ledger_part")
            seed.publish()
        touched = reliable(batch.select(_team_part().alias("part")).distinct())
        team, contract, judged = (state.store.read(name, touched) for name in ("team", "contract", "verdicts"))
        team, contract = (lg.table(name).limit(0) if rows is None else rows.drop("ledger_part")
                          for name, rows in (("team", team), ("contract", contract)))
        if judged is not None:  # copies of a request may come in several batches
            batch = batch.join(judged.select("submission_id"), "submission_id", "left_anti").select(batch.columns)
        folded = reliable(ra.fold_requests(batch, lg.manager, lg.tournament, team, contract, lg.player))
        teams, contracts, verdicts = ra.split_fold(folded, team, contract)
        verdicts = _with_part(verdicts)
        change = state.store.change(batch_id + 1)
        for name, rows in (("team", _with_part(teams)), ("contract", _with_part(contracts)),
                           ("verdicts", verdicts if judged is None else verdicts.unionByName(judged))):
            change.write(name, rows, part="ledger_part", replaced=touched)
        change.publish()

    return process


def run_roster_stream(spark: SparkSession, base: str, request_stream: DataFrame,
                      folder: str) -> DataFrame:
    """Apply the available requests batch by batch; returns all verdicts so far."""
    lg = League(spark, base)
    state = StreamState(spark, folder)
    query = (request_stream.writeStream.foreachBatch(roster_batch(lg, state))
             .option("checkpointLocation", state.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    verdicts = state.store.read("verdicts")
    if verdicts is None:
        return spark.createDataFrame([], "submission_id bigint, tournament string, manager string, verdict string")
    return verdicts.select("submission_id", "tournament", "manager", "verdict")


def stream_roster_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored roster requests read as a stream and applied batch by batch."""
    stream = _file_stream(spark, base, "roster_requests", ROSTER_REQUESTS)
    return run_roster_stream(spark, base, stream, run_dir(spark, "stream-roster-changes"))


def latest_ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame] | None:
    """(team, contract) as the newest batch of a roster stream left them, None before the first."""
    tables = [StreamState(spark, folder).store.read(name) for name in ("team", "contract")]
    return None if any(t is None for t in tables) else (tables[0].drop("ledger_part"), tables[1].drop("ledger_part"))
