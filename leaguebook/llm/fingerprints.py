"""Fingerprints of texts whose likeness estimates how many five-word runs two texts share.

Each distinct run of words is hashed once; the high bits pick one of the bins
and the smallest hash stays in each. An empty bin takes the value of another
one, chosen by a hash of both so that two texts with the same filled bins
choose alike. Only the low bits of each bin are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BIN_BITS = 7
LOW_BITS = 8
RUN_WORDS = 5
_BINS = 1 << BIN_BITS


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hexadecimal digits.

    Words are set apart by white space and compared in lower case; a text with
    fewer than five words is one run, and a NULL text counts as empty. Equal
    texts have equal fingerprints.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D ]+", " ")), " ")
    return _with(words, lambda w: _with(_sorted_runs(w), lambda hashes: _with(_smallest(hashes), _packed)))


def _sorted_runs(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (RUN_WORDS - 1), F.lit(1)))
    return F.sort_array(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, RUN_WORDS))))


def _smallest(hashes: Column) -> Column:
    """The first hash of every filled bin; sorted hashes of one bin stand together."""
    return F.filter(hashes, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(hashes, i - 1))))


def _packed(smallest: Column) -> Column:
    """Low bits of all bins in order; an empty bin copies the filled bin with the smallest hash of both numbers."""
    by_bin = F.map_from_arrays(F.transform(smallest, _bin), smallest)

    def digits(filled: Column, k: Column) -> Column:
        donor = F.array_min(F.transform(smallest, lambda v: F.struct(F.xxhash64(k, _bin(v)), v.alias("value"))))["value"]
        low = F.coalesce(F.try_element_at(filled, k), donor).bitwiseAND((1 << LOW_BITS) - 1)
        return F.substring(F.hex(low + (1 << LOW_BITS)), 2, LOW_BITS // 4)

    bins = F.sequence(F.lit(0), F.lit(_BINS - 1))
    return _with(by_bin, lambda filled: F.array_join(F.transform(bins, lambda k: digits(filled, k)), ""))


def likeness(one: str, other: str) -> Column:
    """Estimated share of word runs that two fingerprinted texts have in common, from 0 to 1.

    Low bits agree by chance once in 2**8 bins; the estimate is corrected for it.
    """
    width, chance = LOW_BITS // 4, 1 / (1 << LOW_BITS)
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(_BINS - 1)), lambda k: F.substring(F.col(one), k * width + 1, F.lit(width))
                           == F.substring(F.col(other), k * width + 1, F.lit(width))))
    return F.greatest((same / _BINS - chance) / (1 - chance), F.lit(0.0))
