"""Spark jobs for roster-based scoring leagues.

Raw match documents become per-player statistics, statistics become points
through each tournament's weights, points are credited to the teams that held
a player at match time, and roster requests are validated and applied in bulk.
Every operator is a function from DataFrames to a DataFrame; ``jobs`` wires
them to tables stored as Parquet under one folder.
"""

__all__ = ["jobs"]
