"""Typed scans of the league tables.

``read_table`` reads one table with its declared schema and fills declared
defaults; ``League`` bundles the tables of one folder so that operators can
take what they need without re-reading.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguebook.sources.schemas import SCHEMAS

# Declared defaults: flags are false unless given, a missing value is 0.
DEFAULTS = {
    "manager": {"muted": False, "admin": False},
    "performance": {"value": 0.0},
}
# Columns that take the time of loading where the stored table leaves them out.
LOAD_TIMES = {"matches": "time"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, path: str, fill_defaults: bool = True,
               loaded_at: datetime | None = None) -> DataFrame:
    """Scan one league table with its declared schema.

    Only the declared columns, in declared order, are returned; the Parquet
    reader prunes the rest and receives pushed-down filters from later steps.
    ``fill_defaults`` replaces NULL in defaulted columns by the default, and
    ``loaded_at`` stands for a match time that the stored table has no column for.
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    if fill_defaults and name in DEFAULTS:
        df = df.select(*[
            F.coalesce(F.col(f.name), F.lit(DEFAULTS[name][f.name])).alias(f.name)
            if f.name in DEFAULTS[name] else F.col(f.name)
            for f in schema.fields
        ])
    if fill_defaults and loaded_at and name in LOAD_TIMES and LOAD_TIMES[name] not in spark.read.parquet(path).columns:
        df = df.withColumn(LOAD_TIMES[name], F.lit(loaded_at).cast("timestamp_ntz")).select(*schema.names)
    return df


@dataclass
class League:
    """Lazily read tables of one league folder."""

    spark: SparkSession
    base: str
    fill_defaults: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, name, table_path(self.base, name),
                                           fill_defaults=self.fill_defaults)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


READ_TABLE_SQL = """
SELECT steam_id, name, coalesce(muted, false) AS muted, coalesce(admin, false) AS admin
FROM manager
"""
