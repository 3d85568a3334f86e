"""Declared schemas of the league tables and of the inputs of the batch jobs.

Tables are read with these schemas, never inferred, so a missing column
comes back as NULL (and then takes its default) instead of breaking a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TOURNAMENT = _struct(("slug", S), ("name", S), ("start_time", TS), ("end_time", TS),
                     ("start_budget", I), ("transactions", I))
MULTIPLIER = _struct(("tournament", S), ("statistic", S), ("multiplier", D))
REAL_TEAM = _struct(("tournament", S), ("name", S))
PLAYER = _struct(("tournament", S), ("player_id", S), ("name", S), ("real_team", S),
                 ("main_class", S), ("price", I))
MANAGER = _struct(("steam_id", S), ("name", S), ("muted", B), ("admin", B))
TEAM = _struct(("tournament", S), ("manager", S), ("name", S), ("start_budget", I))
CONTRACT = _struct(("tournament", S), ("manager", S), ("player", S), ("start_time", TS),
                   ("end_time", TS), ("purchase_price", I), ("sale_price", I))
MATCHES = _struct(("id", L), ("tournament", S), ("description", S), ("stage", I), ("time", TS))
MAPS = _struct(("url", S), ("match", L))
PERFORMANCE = _struct(("map", S), ("tournament", S), ("player", S), ("statistic", S),
                      ("value", D), ("loaded_at", TS))
FEED_DOCUMENTS = _struct(("doc_id", L), ("map", S), ("feed", S), ("fetched_at", TS), ("body", S))
ROSTER_REQUESTS = _struct(("submission_id", L), ("tournament", S), ("manager", S),
                          ("team_name", S), ("roster", T.ArrayType(S, True)), ("submitted_at", TS))
TEAM_TOTALS = _struct(("tournament", S), ("manager", S), ("total_budget", L),
                      ("remaining_budget", L), ("transactions", L), ("score", D))

SCHEMAS: dict[str, T.StructType] = {
    "tournament": TOURNAMENT,
    "multiplier": MULTIPLIER,
    "real_team": REAL_TEAM,
    "player": PLAYER,
    "manager": MANAGER,
    "team": TEAM,
    "contract": CONTRACT,
    "matches": MATCHES,
    "maps": MAPS,
    "performance": PERFORMANCE,
    "feed_documents": FEED_DOCUMENTS,
    "roster_requests": ROSTER_REQUESTS,
}

# The ten tables of the league schema, in the order audits report them.
LEAGUE_TABLES = ("tournament", "multiplier", "real_team", "player", "manager", "team",
                 "contract", "matches", "maps", "performance")

# Primary keys of the league tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "tournament": ("slug",),
    "multiplier": ("tournament", "statistic"),
    "real_team": ("tournament", "name"),
    "player": ("tournament", "player_id"),
    "manager": ("steam_id",),
    "team": ("tournament", "manager"),
    "contract": ("tournament", "manager", "player", "start_time", "end_time"),
    "matches": ("id",),
    "maps": ("url",),
    "performance": ("map", "tournament", "player", "statistic"),
}

# Foreign keys: (reference name, child table, child columns, parent table, parent columns).
FOREIGN_KEYS: tuple[tuple[str, str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("multiplier.tournament", "multiplier", ("tournament",), "tournament", ("slug",)),
    ("real_team.tournament", "real_team", ("tournament",), "tournament", ("slug",)),
    ("player.tournament", "player", ("tournament",), "tournament", ("slug",)),
    ("team.tournament", "team", ("tournament",), "tournament", ("slug",)),
    ("contract.tournament", "contract", ("tournament",), "tournament", ("slug",)),
    ("matches.tournament", "matches", ("tournament",), "tournament", ("slug",)),
    ("team.manager", "team", ("manager",), "manager", ("steam_id",)),
    ("contract.manager", "contract", ("manager",), "manager", ("steam_id",)),
    ("player.tournament,real_team", "player", ("tournament", "real_team"), "real_team",
     ("tournament", "name")),
    ("contract.tournament,manager", "contract", ("tournament", "manager"), "team",
     ("tournament", "manager")),
    ("contract.tournament,player", "contract", ("tournament", "player"), "player",
     ("tournament", "player_id")),
    ("performance.tournament,player", "performance", ("tournament", "player"), "player",
     ("tournament", "player_id")),
    ("maps.match", "maps", ("match",), "matches", ("id",)),
    ("performance.map", "performance", ("map",), "maps", ("url",)),
)

# Columns that may hold NULL: open ends, optional text, and defaulted values.
NULLABLE: dict[str, frozenset[str]] = {
    "tournament": frozenset({"end_time"}),
    "matches": frozenset({"description"}),
    "contract": frozenset({"end_time", "sale_price"}),
    "manager": frozenset({"muted", "admin"}),
    "performance": frozenset({"value"}),
}

# The nine player classes, in their declared order.
MAIN_CLASSES = ("scout", "soldier", "pyro", "demoman", "heavy", "engineer", "medic", "sniper", "spy")

# A legal roster: two scouts, two soldiers, one demoman and one medic.
ROSTER_SHAPE = {"scout": 2, "soldier": 2, "demoman": 1, "medic": 1}
ROSTER_SIZE = 6
MAX_FROM_ONE_CLUB = 2
