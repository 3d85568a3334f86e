"""Shared helpers for tables of embedding vectors: matrices from Arrow columns, distributed sums, slices and runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F


def complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    whole = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN sorts above infinity
    return F.coalesce(F.col(vector).isNotNull() & whole, F.lit(False))


def widest(rows: DataFrame, vector: str) -> int:
    """Number of components of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row a vector, in double precision; shorter vectors count as filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def summed(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all batches of ``rows`` of the flat array that ``partial`` makes of a batch; empty without rows.

    Each task adds up its own batches; the sums of the tasks are added by position, so nothing grows with the rows.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["parts"])

    totals = (rows.mapInArrow(add_up, f"parts array<{kind}>").select(F.posexplode("parts").alias("at", "part"))
              .groupBy("at").agg(F.sum("part").alias("total")).toPandas().sort_values("at"))
    return totals["total"].to_numpy()


def sliced(rows: DataFrame, by: Sequence[str], order: str, size: int) -> DataFrame:
    """Adds ``slice``: rows of equal ``by`` in slices of about ``size``, in the order of ``order``, which has few values.

    Rows of one value spread over as many slices as they need, so that no value fills a slice beyond ``size``.
    """
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*by, order).agg(F.count("*").alias("_rows"))
    places = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    place = F.col("_before") + F.pmod(F.xxhash64("vec_id"), F.col("_rows"))
    return rows.join(places, [*by, order]).withColumn("slice", F.floor(place / size)).drop("_rows", "_before")


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Key and rows of every run of rows with equal ``keys``; rows come sorted by them and a run fits in memory."""
    current, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *changes], [*changes, batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if key != current and parts:
                yield current, pa.Table.from_batches(parts)
                parts = []
            current = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield current, pa.Table.from_batches(parts)
