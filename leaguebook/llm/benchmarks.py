"""Benchmark items that leaked into documents, found by greedy string tiling.

Word runs that a document shares with an item are the seeds. Documents and
items that share enough of them are joined, and the longest common passage of
words not yet covered is marked again and again; the share of the item's words
under these tiles decides. Passages in another order, or cut into parts, are
covered just as well. Case and ASCII punctuation don't count.

Of a document only the words in runs that some item may hold travel to the
join. A bitmap of fixed size tells which those are, so neither the benchmark
nor whole texts are sent around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from leaguebook.llm.words import power_tables, return_memory, run_hashes, text_slices, word_hashes
from leaguebook.session import shared_dir

SEED_WORDS = 5
MIN_COVERAGE = 0.6
_BITMAP_BITS = 24  # 16 MB at most, whatever the size of the benchmark


class _Passages:
    """Hashes of all passages of any length in a sequence of word hashes, as far as their words are free."""

    def __init__(self, words: np.ndarray, free: np.ndarray) -> None:
        up, self.down = power_tables(len(words) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])))
        self.free = free

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the free passages of ``length`` words, and their hashes."""
        covered = np.concatenate((np.zeros(1, np.int32), np.cumsum(~self.free, dtype=np.int32)))
        starts = np.flatnonzero(covered[length:] == covered[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.down[starts]


def tile(document: np.ndarray, item: np.ndarray, width: int = SEED_WORDS, free: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Tiles (start in document, start in item, words) of two sequences of word hashes.

    Each is the longest common passage, at least ``width`` words long, of words
    that no earlier tile covers; the first such passage if several are as long.
    Only ``free`` words of the document take part. Lengths are tried by Karp-Rabin
    hashes, so memory grows with the words and not with the pairs of equal runs.
    """
    ours = _Passages(document, np.ones(len(document), bool) if free is None else free.copy())
    theirs = _Passages(item, np.ones(len(item), bool))

    def first_common(length: int) -> tuple[int, int, int] | None:
        to, wanted = theirs.of_length(length)
        at, hashes = ours.of_length(length)
        if not len(to) or not len(at):
            return None
        order = np.argsort(wanted, kind="stable")
        wanted, to = wanted[order], to[order]
        place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        equal = wanted[place] == hashes
        k = int(equal.argmax())
        return (int(at[k]), int(to[place[k]]), length) if equal[k] else None

    tiles, longest = [], min(len(document), len(item))
    while longest >= width:
        best, low, high = first_common(longest), width, longest - 1
        if best:
            high = 0
        while low <= high:  # a common passage holds shorter ones, so halving finds the longest
            middle = (low + high) // 2
            found = first_common(middle)
            best, low, high = (found, middle + 1, high) if found else (best, low, middle - 1)
        if best is None:
            break
        at, to, longest = best
        ours.free[at:at + longest] = theirs.free[to:to + longest] = False
        tiles.append(best)
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """doc_id, item_id, matched_words, item_words, coverage and tiles for every leaked item of every document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item has
    leaked when tiles cover at least ``min_coverage`` of its words. Items of
    fewer than five words, and NULL or empty texts, match nothing; repeated
    documents and items, and those without an id, are each reported.
    """
    shared_dir(docs.sparkSession)
    items = _numbered(benchmark.select("item_id", "text").mapInArrow(_word_lists, _schema(benchmark, "item_id", "item_words")), "item")
    of_items = (items.select("item", F.size("item_words").alias("total"), F.explode("seeds").alias("seed"))
                .groupBy("item", "total", "seed").agg(F.count("*").alias("places")))
    slots = of_items.select(F.shiftrightunsigned("seed", 64 - _BITMAP_BITS).cast("int").alias("slot")).distinct().toArrow()
    listed = np.zeros(1 << _BITMAP_BITS, bool)
    listed[slots.column("slot").to_numpy()] = True
    bitmap = np.packbits(listed)

    def shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _listed_words(batches, np.unpackbits(bitmap).view(bool))

    traces = _numbered(docs.select("doc_id", "text").mapInArrow(shared_words, _schema(docs, "doc_id", "words", "places")), "doc")
    # A tile of n words holds n - 4 seeds, at least a fifth of n: pairs that share fewer can't reach the coverage.
    pairs = (traces.select("doc", F.explode(F.array_distinct("seeds")).alias("seed")).join(of_items, "seed")
             .groupBy("doc", "item").agg(F.sum("places").alias("shared"), F.first("total").alias("total"))
             .where(F.col("shared") * SEED_WORDS >= F.col("total") * min_coverage).select("doc", "item"))
    places = StructType().add("doc_word", LongType()).add("item_word", LongType()).add("words", LongType())
    found = StructType([docs.schema["doc_id"], benchmark.schema["item_id"]]).add("item_words", LongType()).add("tiles", ArrayType(places))
    matched = F.aggregate("tiles", F.lit(0).cast("long"), lambda total, one: total + one["words"])
    return (pairs.join(items.drop("seeds"), "item").join(traces.drop("seeds"), "doc")
            .select("doc_id", "item_id", "item_words", "words", "places").mapInArrow(_tiled, found)
            .select("doc_id", "item_id", matched.alias("matched_words"), "item_words", (matched / F.col("item_words")).alias("coverage"), "tiles")
            .where(F.col("matched_words") >= F.col("item_words") * min_coverage))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, stored, with a number each; ids can be NULL or repeated."""
    return rows.checkpoint().withColumn(name, F.monotonically_increasing_id())


def _schema(table: DataFrame, key: str, *lists: str) -> StructType:
    schema = StructType([table.schema[key]])
    for name in (*lists, "seeds"):
        schema = schema.add(name, ArrayType(LongType()))
    return schema


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).view(np.int64)))


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All words and seeds of every item that is long enough to have seeds."""
    for batch in batches:
        for part in text_slices(batch):
            hashes, bounds = word_hashes(part.column("text"), plain=True)
            rows = [k for k in range(part.num_rows) if bounds[k + 1] - bounds[k] >= SEED_WORDS]
            if rows:
                words = [hashes[bounds[k]:bounds[k + 1]] for k in rows]
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(rows)), _lists(words), _lists([run_hashes(w, SEED_WORDS) for w in words])],
                                                 ["item_id", "item_words", "seeds"])


def _listed_words(batches: Iterator[pa.RecordBatch], listed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words, with their places, and seeds of every document in runs that ``listed`` has."""
    for batch in batches:
        for part in text_slices(batch):
            hashes, bounds = word_hashes(part.column("text"), plain=True)
            if len(hashes) < SEED_WORDS:
                continue
            runs = run_hashes(hashes, SEED_WORDS)
            hits = np.flatnonzero(listed[runs >> np.uint64(64 - _BITMAP_BITS)])
            doc = np.searchsorted(bounds, hits, side="right") - 1
            within = hits + SEED_WORDS <= bounds[doc + 1]
            hits, doc = hits[within], doc[within]
            rows, firsts = np.unique(doc, return_index=True)
            found = []
            for k, own in zip(rows.tolist(), np.split(hits, firsts[1:])):
                covered = np.zeros(bounds[k + 1] - bounds[k], bool)
                for step in range(SEED_WORDS):
                    covered[own - bounds[k] + step] = True
                places = np.flatnonzero(covered)
                found.append((hashes[bounds[k] + places], places, np.unique(runs[own])))
            if found:
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *(_lists(list(c)) for c in zip(*found))],
                                                 ["doc_id", "words", "places", "seeds"])
    return_memory()


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of each pair of a document's listed words and an item."""
    tile_type = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
    for batch in batches:
        tiles, totals = [], []
        for k in range(batch.num_rows):
            item, words, places = (batch.column(c)[k].values.to_numpy() for c in ("item_words", "words", "places"))
            # Where words between two listed ones are left out, a word that is not free keeps passages apart.
            gaps = np.flatnonzero(np.diff(places) != 1) + 1
            free = np.insert(np.ones(len(words), bool), gaps, False)
            at = np.insert(places, gaps, -1)
            found = tile(np.insert(words, gaps, 0).view(np.uint64), item.view(np.uint64), free=free)
            tiles.append([{"doc_word": int(at[a]), "item_word": b, "words": n} for a, b, n in found])
            totals.append(len(item))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(totals, pa.int64()), pa.array(tiles, tile_type)],
                                         ["doc_id", "item_id", "item_words", "tiles"])
