"""Integrity audits: the rules the league schema declares, returned as violating rows.

Keys are counted with partial aggregation before any shuffle, those of
performance map by map; references are checked on the distinct child values
only; overlapping contracts are found with a running window per
(tournament, manager, player), and only rows that overlap something are
paired, so the pair step never meets the clean majority.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguebook.functions.columns import key_text
from leaguebook.operators.snapshots import gather_maps
from leaguebook.sources.schemas import (FOREIGN_KEYS, LEAGUE_TABLES, MAIN_CLASSES, NULLABLE,
                                        PRIMARY_KEYS, SCHEMAS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every primary-key value held by two or more rows, per table, with its row count."""
    frames = []
    for name in LEAGUE_TABLES:
        keys = list(PRIMARY_KEYS[name])
        df = tables[name].select(*keys)
        if name == "performance":  # its keys hardly repeat, so counting them before they are shuffled would only fill memory
            df = gather_maps(df)
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        frames.append(counted.select(F.lit(name).alias("table_name"),
                                     key_text(df, keys).alias("key_text"), "n"))
    return _union(frames)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct child values of each of the fourteen references that find no parent row."""
    frames = []
    for reference, child, child_cols, parent, parent_cols in FOREIGN_KEYS:
        child_df = tables[child]
        counted = child_df.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(
            *[F.col(p).alias(f"_{c}") for p, c in zip(parent_cols, child_cols)]).distinct()
        # Spark would move an anti join below the count, and so shuffle and sort every single child row.
        same = reduce(Column.__and__, (F.col(c) == F.col(f"_{c}") for c in child_cols))
        missing = counted.join(parents, same, "left").where(F.col(f"_{child_cols[0]}").isNull())
        frames.append(missing.select(
            F.lit(child).alias("table_name"), F.lit(reference).alias("reference"),
            key_text(child_df.select(*child_cols), list(child_cols)).alias("key_text"), "n"))
    return _union(frames)


_HOLDING = ["tournament", "manager", "player"]


def overlaps_another(among: Column) -> Column:
    """Whether a contract row's period overlaps that of another row of its team and player, both of them in ``among``."""
    end, start = F.col("end_time"), F.col("start_time")
    held = F.coalesce(among & (end.isNull() | (end > start)), F.lit(False))  # empty periods overlap nothing
    until = F.coalesce(end, F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz"))
    order = Window.partitionBy(*_HOLDING, held).orderBy("start_time", until)
    earlier = F.max(until).over(order.rowsBetween(Window.unboundedPreceding, -1)) > start
    later = F.lead("start_time").over(order) < until
    return held & (F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False)))


def overlapping_contracts(contract: DataFrame) -> DataFrame:
    """Unordered pairs of contracts of one team and player whose half-open periods overlap.

    A NULL end is unbounded; an empty period (end not after start) overlaps
    nothing. A row overlaps an earlier-starting row exactly when its start is
    before the running maximum end of the rows sorted before it, and a later
    one when the next start is before its own end; rows passing neither test
    cannot be in any pair and are dropped before the pairs are formed. Rows with
    equal periods, identical copies included, are pairs too.
    """
    keys = ["tournament", "manager", "player"]
    far = F.lit("9999-12-31 23:59:59.999999").cast("timestamp_ntz")
    periods = (contract.select(*keys, "start_time", "end_time")
               .where(F.col("start_time").isNotNull())
               .where(F.col("end_time").isNull() | (F.col("end_time") > F.col("start_time")))
               .withColumn("_end", F.coalesce(F.col("end_time"), far))
               .withColumn("_open", F.col("end_time").isNull()))
    order = Window.partitionBy(*keys).orderBy("start_time", "_open", "_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (periods
               .withColumn("_prev_end", F.max("_end").over(before))
               .withColumn("_next_start", F.lead("start_time").over(order))
               .withColumn("_row", F.row_number().over(order))
               .where((F.col("_prev_end") > F.col("start_time"))
                      | (F.col("_next_start") < F.col("_end")))
               .select(*keys, "start_time", "end_time", "_end", "_row"))
    a = flagged.select(*keys, *[F.col(c).alias(f"a{c}") for c in ("start_time", "end_time", "_end", "_row")])
    b = flagged.select(*keys, *[F.col(c).alias(f"b{c}") for c in ("start_time", "end_time", "_end", "_row")])
    overlap = (F.col("astart_time") < F.col("b_end")) & (F.col("bstart_time") < F.col("a_end"))
    pairs = a.join(b, keys).where((F.col("a_row") < F.col("b_row")) & overlap)
    return pairs.select(*keys, F.col("astart_time").alias("first_start"),
                        F.col("aend_time").alias("first_end"),
                        F.col("bstart_time").alias("second_start"),
                        F.col("bend_time").alias("second_end"))


def invalid_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking value rules: required NULLs, unknown classes, periods ending before they start."""
    frames = []
    for name in LEAGUE_TABLES:
        df = tables[name]
        keys = list(PRIMARY_KEYS[name])
        checks = [F.when(F.col(f.name).isNull(),
                         F.struct(F.lit("null_required").alias("rule"), F.lit(f.name).alias("column_name")))
                  for f in SCHEMAS[name].fields if f.name not in NULLABLE.get(name, frozenset())]
        if name == "player":
            checks.append(F.when(~F.col("main_class").isin(list(MAIN_CLASSES)),
                                 F.struct(F.lit("bad_class").alias("rule"),
                                          F.lit("main_class").alias("column_name"))))
        if name == "contract":
            checks.append(F.when(F.col("end_time") < F.col("start_time"),
                                 F.struct(F.lit("bad_range").alias("rule"),
                                          F.lit("end_time").alias("column_name"))))
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        exploded = (df.select(key_text(df, keys).alias("key_text"), found.alias("_v"))
                    .where(F.size("_v") > 0)
                    .select("key_text", F.explode("_v").alias("_v")))
        frames.append(exploded.groupBy(F.lit(name).alias("table_name"), F.col("_v.rule").alias("rule"),
                                       F.col("_v.column_name").alias("column_name"), "key_text")
                      .agg(F.count(F.lit(1)).alias("n")))
    return _union(frames)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation and row counts per check and table, over the four audits."""
    parts = [
        duplicate_keys(tables).select(F.lit("duplicate_keys").alias("check"), "table_name", "n"),
        orphan_rows(tables).select(F.lit("orphan_rows").alias("check"), "table_name", "n"),
        overlapping_contracts(tables["contract"]).select(
            F.lit("overlapping_contracts").alias("check"), F.lit("contract").alias("table_name"),
            F.lit(1).cast("bigint").alias("n")),
        invalid_values(tables).select(F.lit("invalid_values").alias("check"), "table_name", "n"),
    ]
    return (_union(parts).groupBy("check", "table_name")
            .agg(F.count(F.lit(1)).alias("violations"), F.sum("n").cast("bigint").alias("rows")))


def _key_text_sql(cols: tuple[str, ...], types: dict[str, str]) -> str:
    parts = []
    for c in cols:
        if types.get(c) == "ts":
            parts.append(f"coalesce(strftime(\"{c}\", '%Y-%m-%d %H:%M:%S.%f'), '')")
        else:
            parts.append(f"coalesce(CAST(\"{c}\" AS VARCHAR), '')")
    return " || '|' || ".join(parts)


_TS = {"start_time": "ts", "end_time": "ts", "time": "ts", "loaded_at": "ts"}

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {_key_text_sql(PRIMARY_KEYS[name], _TS)} AS key_text, "
    f"count(*) AS n FROM {name} GROUP BY ALL HAVING count(*) > 1"
    for name in LEAGUE_TABLES)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{reference}' AS reference, "
    f"{_key_text_sql(ccols, _TS)} AS key_text, count(*) AS n FROM {child} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    + " AND ".join(f"p.\"{pc}\" = c.\"{cc}\"" for pc, cc in zip(pcols, ccols))
    + ") GROUP BY ALL"
    for reference, child, ccols, parent, pcols in FOREIGN_KEYS)

OVERLAPPING_CONTRACTS_SQL = """
WITH p AS (
  SELECT tournament, manager, player, start_time, end_time,
         coalesce(end_time, TIMESTAMP '9999-12-31 23:59:59.999999') AS e,
         row_number() OVER (PARTITION BY tournament, manager, player
                            ORDER BY start_time, end_time NULLS LAST) AS r
  FROM contract WHERE end_time IS NULL OR end_time > start_time
)
SELECT a.tournament, a.manager, a.player, a.start_time AS first_start, a.end_time AS first_end,
       b.start_time AS second_start, b.end_time AS second_end
FROM p a JOIN p b USING (tournament, manager, player)
WHERE a.start_time < b.e AND b.start_time < a.e
  AND a.r < b.r
"""


def _invalid_sql(name: str) -> str:
    keys = _key_text_sql(PRIMARY_KEYS[name], _TS)
    parts = [f"SELECT '{name}' AS table_name, 'null_required' AS rule, '{f.name}' AS column_name, "
             f"{keys} AS key_text FROM {name} WHERE \"{f.name}\" IS NULL"
             for f in SCHEMAS[name].fields if f.name not in NULLABLE.get(name, frozenset())]
    if name == "player":
        classes = ", ".join(f"'{c}'" for c in MAIN_CLASSES)
        parts.append(f"SELECT 'player', 'bad_class', 'main_class', {keys} FROM player "
                     f"WHERE main_class NOT IN ({classes})")
    if name == "contract":
        parts.append(f"SELECT 'contract', 'bad_range', 'end_time', {keys} FROM contract "
                     f"WHERE end_time < start_time")
    return "\nUNION ALL\n".join(parts)


INVALID_VALUES_SQL = ("SELECT table_name, rule, column_name, key_text, count(*) AS n FROM (\n"
                      + "\nUNION ALL\n".join(_invalid_sql(n) for n in LEAGUE_TABLES)
                      + "\n) v GROUP BY ALL")

INTEGRITY_AUDIT_SQL = f"""
SELECT "check", table_name, count(*) AS violations, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT 'duplicate_keys' AS "check", table_name, n FROM ({DUPLICATE_KEYS_SQL}) a
  UNION ALL SELECT 'orphan_rows', table_name, n FROM ({ORPHAN_ROWS_SQL}) b
  UNION ALL SELECT 'overlapping_contracts', 'contract', 1 FROM ({OVERLAPPING_CONTRACTS_SQL}) c
  UNION ALL SELECT 'invalid_values', table_name, n FROM ({INVALID_VALUES_SQL}) d
) x GROUP BY "check", table_name
"""
