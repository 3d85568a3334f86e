"""Loading raw league tables into a clean store that keeps every declared rule.

Tables are judged parents first, each against the rows already accepted, so
rejecting a player also rejects that player's contracts and statistics. Every
table is read and written once: accepted, rejected and superseded rows are
parts of one stored table, told apart by ``status``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguebook.operators.integrity import overlaps_another
from leaguebook.operators.snapshots import gather_maps, latest_load
from leaguebook.plans.store import Change, Store
from leaguebook.sources.schemas import FOREIGN_KEYS, LEAGUE_TABLES, MAIN_CLASSES, NULLABLE, PRIMARY_KEYS, SCHEMAS
from leaguebook.sources.tables import read_table, table_path

# Every table after those it refers to.
LOAD_ORDER = ("tournament", "manager", "multiplier", "real_team", "player", "team", "contract", "matches", "maps", "performance")
LOADED, REJECTED, SUPERSEDED = "loaded", "rejected", "superseded"


def broken_rule(name: str) -> Column:
    """The first value rule that a row of a table breaks, NULL if none."""
    rules = [F.when(F.col(f.name).isNull(), F.lit(f"null_required {f.name}"))
             for f in SCHEMAS[name].fields if f.name not in NULLABLE.get(name, frozenset())]
    if name == "player":
        rules.append(F.when(~F.col("main_class").isin(list(MAIN_CLASSES)), F.lit("bad_class main_class")))
    if name == "contract":
        rules.append(F.when(F.col("end_time") < F.col("start_time"), F.lit("bad_range end_time")))
    return F.coalesce(*rules)


def _with_orphans(rows: DataFrame, name: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``reason`` also names the first reference of a row that finds no accepted parent."""
    for reference, child, columns, parent, parent_columns in FOREIGN_KEYS:
        if child == name:
            parents = accepted[parent].select(*(F.col(p).alias(f"_{c}") for p, c in zip(parent_columns, columns))).distinct()
            same = reduce(Column.__and__, (F.col(c) == F.col(f"_{c}") for c in columns))
            missing = F.when(F.col(f"_{columns[0]}").isNull(), F.lit(f"no_parent {reference}"))
            rows = rows.join(parents, same, "left").withColumn("reason", F.coalesce("reason", missing)).drop(*parents.columns)
    return rows


def judge_rows(name: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table with ``status`` and, if rejected, the ``reason``.

    ``accepted`` has the accepted rows of the tables it refers to. Where
    different rows share a key none is accepted, except in performance, whose
    latest load supersedes the others.
    """
    keys = list(PRIMARY_KEYS[name])
    # Having each map in one place serves the removal of copies, the join with maps and the windows on the key.
    rows = gather_maps(rows).distinct() if name == "performance" else rows.distinct()
    judged = _with_orphans(rows.withColumn("reason", broken_rule(name)), name, accepted)
    fine = F.col("reason").isNull()
    if name == "performance":
        judged = judged.withColumn("_later", F.row_number().over(Window.partitionBy(*keys, fine).orderBy(*latest_load())))
        status = F.when(~fine, REJECTED).when(F.col("_later") > 1, SUPERSEDED).otherwise(LOADED)
        return judged.withColumn("status", status).drop("_later")
    if name == "contract":
        judged = judged.withColumn("reason", F.coalesce("reason", F.when(overlaps_another(fine), F.lit("overlap"))))
    shared = F.count(F.lit(1)).over(Window.partitionBy(*keys, fine)) > 1
    judged = judged.withColumn("reason", F.coalesce("reason", F.when(shared, F.lit("shared_key"))))
    return judged.withColumn("status", F.when(fine, LOADED).otherwise(REJECTED))


def load_tables(spark: SparkSession, base: str, change: Change, loaded_at: datetime) -> DataFrame:
    """Write the ten judged tables; returns table_name, stored, loaded and rejected (numbers of distinct rows)."""
    accepted: dict[str, DataFrame] = {}
    counts: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        raw = read_table(spark, name, table_path(base, name), loaded_at=loaded_at)
        written = change.write(name, judge_rows(name, raw, accepted), part="status")
        accepted[name] = written.where(F.col("status") == LOADED)
        counts[name] = written.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("stored"),
                                      F.count_if(F.col("status") == LOADED).alias("loaded"), F.count_if(F.col("status") == REJECTED).alias("rejected"))
    return reduce(DataFrame.unionByName, (counts[name] for name in LEAGUE_TABLES))


def load_league(spark: SparkSession, base: str, path: str, loaded_at: datetime) -> DataFrame:
    """Load the raw tables below ``base`` into the store at ``path``, replacing what it holds, all tables at once."""
    change = Store(spark, path).change()
    report = load_tables(spark, base, change, loaded_at)
    change.publish()
    return report


def clean_table(store: Store, name: str) -> DataFrame:
    """The accepted rows of a loaded table."""
    parts = store.spark.createDataFrame([(LOADED,)], "part string")
    rows = store.read(name, parts)
    empty = store.spark.createDataFrame([], SCHEMAS[name])
    return empty if rows is None else rows.select(*SCHEMAS[name].names)


def rejected_rows(store: Store, name: str) -> DataFrame:
    """The rejected rows of a loaded table, each with its ``reason``."""
    parts = store.spark.createDataFrame([(REJECTED,)], "part string")
    rows = store.read(name, parts)
    empty = store.spark.createDataFrame([], SCHEMAS[name]).withColumn("reason", F.lit(None).cast("string"))
    return empty if rows is None else rows.select(*SCHEMAS[name].names, "reason")
