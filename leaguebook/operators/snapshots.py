"""Keyed snapshots: latest-wins merges, retention and refresh lists.

Each merge shuffles once on its key and picks one row per key; no key of
these tables is hot (a map has a dozen players), so every per-key group is
small.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERFORMANCE_KEY = ("map", "tournament", "player", "statistic")

# A task sorts or hashes so many league rows in a few hundred MB.
ROWS_PER_TASK = 1_000_000

# Documents younger than this stay in the snapshot.
RETENTION = timedelta(minutes=20)
# A map with a usable document younger than this needs no new fetch.
FRESHNESS = timedelta(minutes=5)


def latest_load() -> list[Column]:
    """Order in which the load to keep comes first: latest, then greatest value, NULL last."""
    return [F.col("loaded_at").desc(), F.col("value").desc_nulls_last()]


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` so that each task gets about a million of its (at most) ``rows`` rows.

    League rows repeat their names so often that they shrink to a few bytes on
    the way. Partitions sized by bytes would hold many millions of them, which
    a task cannot sort in memory.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // ROWS_PER_TASK), *keys)


def gather_maps(performance: DataFrame, rows: int | None = None) -> DataFrame:
    """Performance rows with all rows of a map in one partition, enough partitions for each to be sorted in memory.

    Rows of a map are stored side by side and stay so on the way, which keeps
    shuffled and written rows several times smaller than dealing them out by
    their whole key. ``rows`` is their number, if known; else they are counted,
    which for a stored table reads no column.
    """
    return spread(performance, performance.count() if rows is None else rows, "map")


def merge_performance(performance: DataFrame, rows: int | None = None) -> DataFrame:
    """Upsert loads by (map, tournament, player, statistic): the latest ``loaded_at`` wins,
    then the greatest value, NULL below every number.

    Loads rarely repeat a key, so there is little to combine before the
    shuffle: one shuffle on the map and a per-key pick of the first row in
    (loaded_at desc, value desc, NULL last) order. Ties left after that order
    are identical rows, so the pick is deterministic in content.
    """
    keys = list(PERFORMANCE_KEY)
    order = Window.partitionBy(*keys).orderBy(*latest_load())
    loads = performance.select("map", "tournament", "player", "statistic", "value", "loaded_at")
    return (gather_maps(loads, rows)
            .withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1).drop("_pick"))


def upsert_latest(documents: DataFrame, keys: tuple[str, ...] = ("map", "feed")) -> DataFrame:
    """Per (map, feed) the document with the greatest fetched_at, then the greatest doc_id.

    The winner's doc_id is picked with fixed-width aggregates on the keys
    and times alone; the bodies then travel once, through a join on doc_id.
    """
    key_cols = list(keys)
    ids = documents.select(*key_cols, "fetched_at", "doc_id")
    per_time = ids.groupBy(*key_cols, "fetched_at").agg(F.max("doc_id").alias("doc_id"))
    winners = per_time.groupBy(*key_cols).agg(F.max_by("doc_id", "fetched_at").alias("doc_id"))
    # Rows sharing a doc_id are identical copies, so ``distinct`` after the join is exact.
    return (documents.select("map", "feed", "doc_id", "fetched_at", "body")
            .join(winners, [*key_cols, "doc_id"], "left_semi").distinct())


def _as_of(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast(T.TimestampNTZType())


def expire_rows(snapshot: DataFrame, as_of: datetime | Column, ttl: timedelta = RETENTION,
                column: str = "fetched_at") -> DataFrame:
    """Distinct rows fetched strictly after ``as_of - ttl``."""
    cutoff = _as_of(as_of) - F.make_dt_interval(secs=F.lit(ttl.total_seconds()))
    return snapshot.where(F.col(column) > cutoff).dropDuplicates()


def rows_to_refresh(maps: DataFrame, documents: DataFrame, as_of: datetime | Column,
                    freshness: timedelta = FRESHNESS) -> DataFrame:
    """Maps with no non-NULL document fetched strictly after ``as_of - freshness``."""
    cutoff = _as_of(as_of) - F.make_dt_interval(secs=F.lit(freshness.total_seconds()))
    fresh = (documents.where(F.col("body").isNotNull() & (F.col("fetched_at") > cutoff))
             .select(F.col("map").alias("url")).distinct())
    return maps.join(fresh, "url", "left_anti")


def latest_fetch(documents: DataFrame) -> Column:
    """The greatest fetched_at of the documents, as a scalar subquery column."""
    return documents.select(F.max("fetched_at")).scalar()


MERGE_PERFORMANCE_SQL = """
SELECT "map", tournament, player, statistic,
       arg_max_null(value, (loaded_at, value IS NOT NULL, coalesce(value, 0))) AS value,
       max(loaded_at) AS loaded_at
FROM performance GROUP BY "map", tournament, player, statistic
"""

UPSERT_LATEST_SQL = """
SELECT "map", feed, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at,
       arg_max_null(body, (fetched_at, doc_id)) AS body
FROM (SELECT DISTINCT * FROM feed_documents) d GROUP BY "map", feed
"""

EXPIRE_ROWS_SQL = """
SELECT DISTINCT * FROM feed_documents
WHERE fetched_at > (SELECT max(fetched_at) FROM feed_documents) - INTERVAL 20 MINUTE
"""

ROWS_TO_REFRESH_SQL = """
SELECT * FROM maps m WHERE NOT EXISTS (
  SELECT 1 FROM feed_documents d
  WHERE d."map" = m.url AND d.body IS NOT NULL
    AND d.fetched_at > (SELECT max(fetched_at) FROM feed_documents) - INTERVAL 5 MINUTE)
"""
