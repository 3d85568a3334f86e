"""The store: changes appear whole, loads reject along references, and league rounds start from stored state."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from leaguebook.operators import integrity as ig
from leaguebook.sources import schemas

T0, T1, T2, NOW = (datetime(2025, 1, d) for d in (1, 2, 3, 9))


def _folder() -> str:
    return tempfile.mkdtemp(prefix="leaguebook-store-") + "/store"


@pytest.fixture(scope="module")
def raw(spark):
    """A league made up here in which one bad club takes a player, its contracts and its statistics with it."""
    rows = {
        "tournament": [("t", "T", T0, None, 100, 5)],
        "multiplier": [("t", "kills", 1.0), ("gone", "kills", 1.0)],
        "real_team": [("t", "club"), ("t", "club"), ("gone", "lost club")],
        "player": [("t", "a", "A", "club", "scout", 5), ("t", "b", "B", "lost club", "scout", 5), ("t", "c", "C", "club", "Scout", 5)],
        "manager": [("m", "M", None, True), ("n", None, None, None)],
        "team": [("t", "m", "M", 100), ("t", "n", "N", 100)],
        "contract": [("t", "m", "a", T0, T1, 5, 5), ("t", "m", "a", T1, None, 5, None), ("t", "m", "b", T0, None, 5, None),
                     ("t", "n", "a", T0, None, 5, None)],
        "maps": [("g", 1), ("h", 2)],
        "performance": [("g", "t", "a", "kills", None, T1), ("g", "t", "a", "kills", 0.0, T1), ("g", "t", "a", "kills", 4.0, T2),
                        ("g", "t", "b", "kills", 4.0, T2), ("h", "t", "a", "kills", 4.0, T2)],
    }
    base = tempfile.mkdtemp(prefix="leaguebook-raw-")
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    spark.createDataFrame([(1, "t", None, 0)], "id long, tournament string, description string, stage int").write.parquet(f"{base}/matches.parquet")
    return base


def test_overlaps_are_found_on_both_sides(spark):
    held = [(T0, T2), (T1, None), (T2, T2), (T0, T0)]
    rows = spark.createDataFrame([("t", "m", p, s, e, 1, None) for p, periods in {"x": held, "y": [(T0, T1), (T1, T2)]}.items() for s, e in periods], schemas.CONTRACT)
    found = {(r.player, r.start_time, r.end_time) for r in rows.where("true").withColumn("o", ig.overlaps_another(F.lit(True))).where("o").collect()}
    assert found == {("x", T0, T2), ("x", T1, None)}
