"""Best possible rosters and transfers under the league's rules.

Both searches first drop players who can never be needed: one who costs no
less and scores no more than enough others of the class, spread over enough
clubs, can always be replaced by one of them. That leaves a few dozen
candidates a tournament, however many players it has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguebook.operators import rosters as ro
from leaguebook.sources.schemas import MAX_FROM_ONE_CLUB, ROSTER_SHAPE, ROSTER_SIZE

_CANDIDATE = "tournament string, player_id string, main_class string, real_team string, price bigint, worth double"
_GROUP = 2048  # players judged together in the first step


def needed_players(players: pd.DataFrame) -> pd.DataFrame:
    """Players of one class without those who can always be replaced.

    The others of a full roster fill up at most two clubs, and a team holds at
    most the class's number of players itself. So a better and no dearer
    player is free if there are some from three clubs more than that number,
    or one more than that number from the player's own club.
    """
    if players.empty:
        return players
    places = ROSTER_SHAPE[players["main_class"].iloc[0]]
    full_clubs = (ROSTER_SIZE - 1) // MAX_FROM_ONE_CLUB
    ranked = players.sort_values(["worth", "price", "player_id"], ascending=[False, True, True])
    kept: list[tuple[int, int, str]] = []
    for at, (price, club) in enumerate(zip(ranked["price"], ranked["real_team"])):
        better = [c for _, p, c in kept if p <= price]
        if len(set(better)) <= full_clubs + places and better.count(club) <= places:
            kept.append((at, price, club))
    return ranked.iloc[[at for at, _, _ in kept]]


def candidates(player: DataFrame, worth: DataFrame) -> DataFrame:
    """Players of the roster classes who may be part of a best roster or transfer, with their ``worth``.

    ``worth`` has (tournament, player_id, worth); players without one are
    worth 0. Large tournaments are judged in random groups first.
    """
    rows = (player.where(F.col("main_class").isin(list(ROSTER_SHAPE))).join(worth, ["tournament", "player_id"], "left")
            .select("tournament", "player_id", "main_class", "real_team", F.col("price").cast("bigint").alias("price"),
                    F.nanvl(F.coalesce("worth", F.lit(0.0)), F.lit(0.0)).alias("worth")).dropDuplicates(["tournament", "player_id"]))
    groups = rows.groupBy("tournament", "main_class").agg(F.ceil(F.count(F.lit(1)) / _GROUP).alias("groups"))
    grouped = rows.join(groups, ["tournament", "main_class"]).withColumn("group", F.pmod(F.xxhash64("player_id"), "groups"))
    some = grouped.groupBy("tournament", "main_class", "group").applyInPandas(lambda p: needed_players(p).drop(columns=["groups", "group"]), _CANDIDATE)
    return some.groupBy("tournament", "main_class").applyInPandas(needed_players, _CANDIDATE)


def _halves(players: pd.DataFrame, classes: tuple[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every legal choice for two classes: the players' positions, total prices and total scores."""
    choices = [list(combinations(np.flatnonzero(players["main_class"] == c), ROSTER_SHAPE[c])) for c in classes]
    if not all(choices):
        return np.zeros((0, 3), int), np.zeros(0), np.zeros(0)
    one, other = (np.array(c) for c in choices)
    both = np.hstack([np.repeat(one, len(other), axis=0), np.tile(other, (len(one), 1))])
    club = players["real_team"].to_numpy()[both]
    both = both[(club[:, :, None] == club[:, None, :]).sum(axis=2).max(axis=1) <= MAX_FROM_ONE_CLUB]
    return both, players["price"].to_numpy()[both].sum(axis=1), players["worth"].to_numpy()[both].sum(axis=1)


def best_of(players: pd.DataFrame, budget: int) -> tuple[list[int], float] | None:
    """Positions and score of the best legal roster of one tournament, None if there is none.

    Every half roster is joined with the best other half that it leaves money
    and club places for, those with the highest possible total first, until no
    other can be better.
    """
    players = players.assign(real_team=pd.factorize(players["real_team"])[0])
    one, one_price, one_score = _halves(players, ("scout", "demoman"))
    other, price, score = _halves(players, ("soldier", "medic"))
    order = np.argsort(price, kind="stable")
    other, price, score = other[order], price[order], score[order]
    within = np.searchsorted(price, budget - one_price, side="right")
    ceiling = np.where(within > 0, one_score + np.append(-np.inf, np.maximum.accumulate(score))[within], -np.inf)
    clubs, best, roster = players["real_team"].to_numpy(), -np.inf, None
    other_clubs = clubs[other]
    for k in np.argsort(-ceiling, kind="stable"):
        if ceiling[k] <= best:
            break
        open_ = np.ones(within[k], dtype=bool)
        for club, times in zip(*np.unique(clubs[one[k]], return_counts=True)):
            open_ &= (other_clubs[:within[k]] == club).sum(axis=1) + times <= MAX_FROM_ONE_CLUB
        fitting = np.where(open_, score[:within[k]], -np.inf)
        top = int(fitting.argmax())
        if one_score[k] + fitting[top] > best:
            best, roster = one_score[k] + fitting[top], [*one[k], *other[top]]
    return None if roster is None else (roster, float(best))


def best_roster(tournament: DataFrame, player: DataFrame, scores: DataFrame) -> DataFrame:
    """The highest-scoring legal roster within the starting budget, for every tournament that has one.

    ``scores`` has (tournament, player_id, score); NULL counts as 0.
    """
    found = candidates(player, scores.select("tournament", "player_id", F.col("score").alias("worth")))
    budgets = tournament.select(F.col("slug").alias("tournament"), "start_budget").dropDuplicates(["tournament"])

    def search(players: pd.DataFrame) -> pd.DataFrame:
        players = players.reset_index(drop=True)
        best = best_of(players, int(players["start_budget"].iloc[0]))
        rows = [] if best is None else [(players["tournament"].iloc[0], players["player_id"].iloc[best[0]].tolist(),
                                         int(players["price"].iloc[best[0]].sum()), best[1])]
        return pd.DataFrame(rows, columns=["tournament", "roster", "total_price", "total_score"])

    return (found.join(budgets.where("start_budget IS NOT NULL"), "tournament").groupBy("tournament")
            .applyInPandas(search, "tournament string, roster array<string>, total_price bigint, total_score double"))


def sale_options(team: DataFrame, tournament: DataFrame, contract: DataFrame, player: DataFrame) -> DataFrame:
    """Every player that a team may sell in a transfer, with what the new player must be.

    ``wanted`` is the missing class, ``money`` the highest price, ``full`` the
    clubs that may not have another player and ``held`` all players held.
    """
    known = ro.player_info(player)
    ledger = contract.groupBy(*ro.TEAM).agg(
        F.sum(F.coalesce("sale_price", F.lit(0)) - F.col("purchase_price")).alias("ledger"), F.count("end_time").alias("past_sales"))
    open_ = (contract.where("end_time IS NULL").groupBy(*ro.TEAM, "player").agg(F.count(F.lit(1)).alias("contracts"))
             .join(known, ["tournament", "player"], "left"))
    member = F.struct("player", "main_class", "real_team", "price", "contracts")
    rosters = open_.groupBy(*ro.TEAM).agg(F.collect_list(member).alias("roster")).where(F.size("roster") == ROSTER_SIZE)
    rules = tournament.select(F.col("slug").alias("tournament"), "transactions").dropDuplicates(["tournament"])
    sales = (team.join(rosters, ro.TEAM).join(ledger, ro.TEAM).join(rules, "tournament")
             .select(*team.columns, "transactions", "ledger", "past_sales", "roster", F.explode("roster").alias("sold"))
             .withColumn("rest", F.filter("roster", lambda m: m["player"] != F.col("sold.player"))))

    def of_class(name: str) -> Column:
        return F.size(F.filter("rest", lambda m: m["main_class"] == name))

    missing = [F.when(of_class(c) == n - 1, F.lit(c)) for c, n in ROSTER_SHAPE.items()]
    fits = sum((F.least(of_class(c), F.lit(n)) for c, n in ROSTER_SHAPE.items()), F.lit(0)) == ROSTER_SIZE - 1
    clubs = F.array_distinct(F.transform("rest", lambda m: m["real_team"]))
    by_club = F.transform(clubs, lambda club: F.struct(club.alias("club"), F.size(F.filter("rest", lambda m: m["real_team"] == club)).alias("players")))
    money = F.col("start_budget") + F.col("ledger") + F.coalesce(F.col("sold.price"), F.lit(0)) * F.col("sold.contracts")
    return (sales.withColumn("clubs", by_club)
            .where(fits & (F.col("past_sales") + F.col("sold.contracts") <= F.col("transactions"))
                   & ~F.exists("clubs", lambda c: c["players"] > MAX_FROM_ONE_CLUB))
            .select(*team.columns, F.col("sold.player").alias("sold"), F.coalesce(*missing).alias("wanted"), money.alias("money"),
                    F.transform(F.filter("clubs", lambda c: c["players"] == MAX_FROM_ONE_CLUB), lambda c: c["club"]).alias("full"),
                    F.transform("roster", lambda m: m["player"]).alias("held")))


def best_transfer(team: DataFrame, tournament: DataFrame, contract: DataFrame, player: DataFrame, scores: DataFrame) -> DataFrame:
    """For every team with an allowed transfer, the one that gains most in score per map, also if that is negative.

    ``scores`` has (tournament, player_id, score_per_map); NULL counts as 0.
    """
    worth = scores.select("tournament", "player_id", F.nanvl(F.coalesce("score_per_map", F.lit(0.0)), F.lit(0.0)).alias("worth")).dropDuplicates(["tournament", "player_id"])
    options = sale_options(team, tournament, contract, player)
    options = (options.join(worth.toDF("tournament", "sold", "lost"), ["tournament", "sold"], "left").withColumn("lost", F.coalesce("lost", F.lit(0.0))))
    offers = candidates(player, worth).select("tournament", F.col("player_id").alias("bought"), F.col("main_class").alias("wanted"), "real_team", "price", "worth")
    allowed = (F.col("price") <= F.col("money")) & ~F.array_contains("held", F.col("bought")) & ~F.array_contains("full", F.col("real_team"))
    gain = (F.col("worth") - F.col("lost")).alias("gain")
    found = options.join(offers, ["tournament", "wanted"]).where(allowed).select(*ro.TEAM, "sold", "bought", gain)
    best = found.groupBy(*ro.TEAM).agg(F.max(F.struct("gain", "sold", "bought")).alias("best"))
    return best.select(*ro.TEAM, "best.sold", "best.bought", "best.gain")
