"""Whitened leading components of embedding vectors, found without building their covariance.

The leading eigenvectors of the covariance come from subspace iteration: a
Chebyshev polynomial of the covariance, applied by one pass over the vectors
for each degree, damps the unwanted part of the spectrum; the block is made
orthonormal again and Rayleigh-Ritz picks the eigenvectors in it. This repeats
until the remainders certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from leaguebook.llm.vectors import complete, summed, widest
from leaguebook.session import shared_dir

SCALE, SHIFT = 64, 1_000_000
_BLOCK = 4096
_TASK = 16384  # vectors that a task passes over at least; there are many passes, each short
_LIMIT = float(1 << 40)  # larger components count as this


def whole_numbers(vector: str, width: int) -> Column:
    """``floor(64 * x) + 1000000`` of every component, shorter vectors filled up with zeros first."""
    filled = F.concat(F.col(vector), F.array_repeat(F.lit(0.0).cast("float"), F.lit(width) - F.size(vector)))
    return F.transform(filled, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-_LIMIT)), F.lit(_LIMIT))) + SHIFT)


def _numbers(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


@dataclass
class FitList:
    """Distinct vectors packed in blocks, with their number, sums and spread."""

    blocks: DataFrame
    width: int
    n: int
    sums: np.ndarray

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """Takes whole numbers to their distance from the mean; near integers are subtracted first, so nothing is rounded early."""
        near = self.sums // self.n
        rest = (self.sums - near * self.n) / self.n
        return lambda numbers: (numbers - near) - rest

    def total(self, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean over the fit list: the sum of ``partial`` of the centred blocks, divided by their number."""
        centred, width = self.centred(), self.width

        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            blocks = (np.frombuffer(b, np.int64).reshape(-1, width) for b in batch.column("block").to_pylist())
            return sum(partial(centred(numbers)).ravel() for numbers in blocks)

        return summed(self.blocks, of_batch) / self.n

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, in one pass over the vectors."""
        return self.total(lambda rows: rows.T @ (rows @ block)).reshape(block.shape)


def fit_list(numbers: DataFrame, width: int) -> FitList:
    """The distinct vectors of ``numbers`` (numbers)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = _numbers(batch.column("numbers").slice(start, _BLOCK), width)
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()), pa.array([len(part)], pa.int64())], ["block", "rows"])

    distinct = numbers.select("numbers").distinct().checkpoint()
    blocks = distinct.coalesce(distinct.count() // _TASK + 1).mapInArrow(pack, "block binary, rows long").checkpoint()

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(b, np.int64).reshape(-1, width).sum(axis=0) for b in batch.column("block").to_pylist())

    return FitList(blocks, width, blocks.agg(F.sum("rows")).first()[0] or 0, summed(blocks, sums, "long"))


def lowest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], width: int, steps: int = 12) -> float:
    """About the smallest eigenvalue, from below, by a few Lanczos steps."""
    vectors = [np.random.default_rng(0).standard_normal(width)]
    vectors[0] /= np.linalg.norm(vectors[0])
    diagonal, beside = [], []
    for _ in range(min(steps, width)):
        image = times(vectors[-1][:, None])[:, 0]
        diagonal.append(image @ vectors[-1])
        for _ in range(2):
            image = image - np.array(vectors).T @ (np.array(vectors) @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        vectors.append(image / beside[-1])
    values, parts = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1))
    return max(values[0] - beside[-1] * abs(parts[-1, 0]), 0.0)


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, degree: int = 6, rounds: int = 60,
                       exact: float = 2e-15) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors (as columns) of the matrix that ``times`` multiplies by.

    Ends when every remainder is below ``exact`` times the largest eigenvalue, or as small as rounding lets it get.
    """
    size = min(width, 3 * wanted)
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((width, size)))[0]
    floor, last = (lowest_eigenvalue(times, width) if size < width else 0.0), np.inf
    for _ in range(rounds):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        remainder = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        small = remainder <= 1e-12 * values[0]
        if remainder <= exact * values[0] or (small and remainder > last / 2):
            return values[:wanted], block[:, :wanted]
        last = remainder
        if size < width:
            middle, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-9 * values[0])
            scale = half / (values[0] - middle)  # keeps the largest part near 1
            # The largest part may outgrow the smallest wanted one only as far as rounding allows.
            spread = np.arccosh(1 / scale) - np.arccosh(max((values[wanted - 1] - middle) / half, 1))
            steps = max(int(min(degree, np.log(1e8) / max(spread, 1e-9))), 1)
            before, step = block, scale
            block = (image - middle * block) * (step / half)
            for _ in range(steps - 1):
                next_step = 1 / (2 / scale - step)
                before, block = block, (times(block) - middle * block) * (2 * next_step / half) - before * (step * next_step)
                step = next_step
        else:
            block = image
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"the components were not certified after {rounds} rounds; the remainder is {last / values[0]:.1e}")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened values of every row of ``vectors`` (vec_id, embedding) on up to ``components`` leading components.

    Each component x of a vector counts as ``floor(64 * x) + 1000000``; the
    covariance is that of the distinct vectors, each counted once. Returns a
    row for each vector and component: vec_id, component (from 1, by falling
    eigenvalue), n (distinct vectors), deviation (squared distance from the mean
    times n squared; NULL if it does not fit a long), whitened, explained (the
    component's share of the variance) and identity_error (how far the whitened values'
    covariance is from the identity at most). Rows whose vector is missing or holds
    NULL, NaN or infinite entries are left out; repeated rows are repeated.
    Directions without variance are no components, so equal vectors give no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where(complete("embedding")).select("vec_id", "embedding")
    width = widest(rows, "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    numbers = rows.select("vec_id", whole_numbers("embedding", width).alias("numbers"))
    fit = fit_list(numbers, width)
    trace = float(fit.total(lambda block: np.array([(block ** 2).sum()]))[0]) if fit.n and width else 0.0
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_components(fit.times, width, min(components, width))
    present = values > 1e-12 * trace
    values, axes = values[present], axes[:, present]
    scaled = axes / np.sqrt(values)
    covariance = fit.total(lambda block: (block @ scaled).T @ (block @ scaled)).reshape(len(values), -1)
    error = float(np.abs(covariance - np.eye(len(values))).max())
    centred, n, sums, count = fit.centred(), fit.n, fit.sums, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _numbers(batch.column("numbers"), width)
            rough = ((n * centred(found)) ** 2).sum(axis=1)
            deviation = ((n * found - sums) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(found)), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(found))),
                pa.array(np.full(len(found) * count, n)), pa.array(np.repeat(deviation, count), mask=np.repeat(rough >= 2.0 ** 63, count)),
                pa.array((centred(found) @ scaled).ravel()), pa.array(np.tile(values / trace, len(found))), pa.array(np.full(len(found) * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return numbers.mapInArrow(project, schema)
