"""Groups of documents whose word-run sets are nearly equal.

Every distinct set keeps its smallest hashes (a bottom-k sketch of one hash
function). Inverted lists of kept values, taken two by two as they follow each
other, bring likely pairs together, the sketch of two sets' union estimates
their similarity, and the full sets decide. Linked documents form groups.

Of the values kept of two sets' union, a link needs more in common than apart.
So two that follow each other are in both sets, and the sets meet in that list.
Unrelated texts have single word runs in common more and more as a corpus
grows, but hardly ever two neighbours.

No link is lost to a list's length: sets that share enough for a link meet in
the lists of their rarest neighbours. In short lists all members meet;
in a long one all meet its most typical member first. Long lists that then still
hold several groups are settled on the full sets, where only those meet that share one of their rarest word runs and
whose order of runs leaves room for a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, Window

from leaguebook.llm.words import mix, return_memory, run_hashes, text_slices, word_hashes
from leaguebook.session import shared_dir

SKETCH = 64
SIMILARITY = 0.8
MAX_BROADCAST_IDS = 2_000_000  # 16 MB; texts of more documents are found by a shuffle
_TOP_BIT = np.uint64(1 << 63)
_SLACK = 0.2  # four standard errors of a similarity estimated from a sketch


def _sets(part: pa.RecordBatch, run_words: int) -> list[np.ndarray]:
    words, bounds = word_hashes(part.column("text"))
    return [np.unique(run_hashes(words[a:b], run_words)) for a, b in zip(bounds, bounds[1:])]


def _sketched(docs: DataFrame, run_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, a checksum of the set in two parts, and its smallest hashes in ascending order.

    Kept hashes have their top bit flipped, so that Spark's signed order is the order they were picked in.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = _sets(part, run_words)
                signed = [s.view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum()) for s in signed], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([(s[:SKETCH] ^ _TOP_BIT).view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "sum", "xor", "kept"])
        return_memory()

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sketch, "doc_id long, text_hash long, n_shingles long, sum long, xor long, kept array<long>")


def _least_shared(size: Column) -> Column:
    """Neighbouring kept values that two linked sets have in common at least.

    Each value of one set alone parts two common ones at most. Small sets are
    kept whole, so their similarity is exact; for others the estimate's slack counts.
    """
    common = SIMILARITY - _SLACK
    return F.when(size <= int(SIMILARITY * SKETCH), F.greatest(F.ceil((2 * SIMILARITY - 1) * size - 1 - 1e-9), F.lit(1))
                  ).otherwise(math.ceil((2 * common - 1) * SKETCH - 1 - 1e-9))


def _listed(sets: DataFrame) -> DataFrame:
    """value, id, size and typical (neighbours shared with others) for each set's rarest neighbouring kept values.

    Sets that share too little for any link are left out.
    """
    neighbours = F.least("size", F.lit(SKETCH)) - 1
    length = neighbours.cast("int")
    pairs = F.zip_with(F.slice("kept", 1, length), F.slice("kept", 2, length), lambda one, next_: F.xxhash64(one, next_))
    values = sets.where("size > 1").select("id", "size", F.explode(pairs).alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    least = _least_shared(F.col("size"))
    return (values.join(shared, "value")
            .withColumn("typical", F.count("*").over(own)).withColumn("place", F.row_number().over(own.orderBy("sets", "value")))
            .where((F.col("typical") >= least) & (neighbours - F.col("typical") + F.col("place") <= neighbours - least + 1))
            .select("value", "id", "size", "typical", "sets"))


def _alike(one: Column, other: Column) -> Column:
    """Similarity of two sets from the smallest values of their union."""
    union = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(union, one), other)) / F.size(union)


def _similar_size(one: Column, other: Column) -> Column:
    return F.least(one, other) >= SIMILARITY * F.greatest(one, other)


def sent_to_texts(ids: DataFrame) -> DataFrame:
    """``ids`` computed once; a join sends them to the texts, which then need not move, unless there are too many."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _full_sets(docs: DataFrame, ids: DataFrame, run_words: int) -> DataFrame:
    """id and hashes (the whole set, packed) of the documents in ``ids`` (id), from their texts."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 22):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in _sets(part, run_words)], pa.binary())], ["id", "hashes"])

    wanted = sent_to_texts(ids.distinct().withColumnRenamed("id", "doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return texts.mapInArrow(full, "id long, hashes binary")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full ``sets`` (id, hashes) are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = [batch[c].str.len().to_numpy() // 8 for c in ("one", "other")]
            common = [len(np.intersect1d(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), assume_unique=True))
                      for one, other in zip(batch["one"], batch["other"])]
            yield batch.loc[_linked(*sizes, np.array(common, dtype=np.int64)), ["a", "b"]]

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("other")), "b")
            .mapInPandas(compare, "a long, b long").distinct().checkpoint())


def connected(links: DataFrame) -> DataFrame:
    """id and group (the smallest id within reach) of every end of ``links`` (a, b)."""
    both = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("group")).checkpoint()
    while True:
        near = (both.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("near")))
        moved = groups.join(near, "id").select("id", F.least("group", "near").alias("to"), F.col("group").alias("was"))
        ends = groups.select(F.col("id").alias("to"), F.col("group").alias("end"))
        jumped = moved.join(ends, "to").select("id", F.least("to", "end").alias("group"), "was").checkpoint()
        groups = jumped.select("id", "group")
        if jumped.where("group < was").isEmpty():
            return groups


def _linked(one_size: np.ndarray, other_size: np.ndarray, common: np.ndarray) -> np.ndarray:
    return 100 * common >= int(100 * SIMILARITY) * (one_size + other_size - common)


def _rare_runs(sets: DataFrame) -> DataFrame:
    """value, id, size, rest and short for the rarest word runs of every set of ``sets`` (id, hashes).

    Two linked sets share one of the rarest runs of each, and one of the even
    fewer marked ``short`` of the smaller set. Runs of one set alone come first
    in that order, so texts that share a frame but have their own content
    meet nowhere. ``rest`` counts the run and those after it: no more can be
    shared with a set where it is the first run in common.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, hashes in zip(batch.column("id").to_pylist(), batch.column("hashes").to_pylist()):
                found = np.frombuffer(hashes, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), id_)), pa.array(np.full(len(found), len(found))), pa.array(found)], ["id", "size", "value"])

    values = sets.mapInArrow(unpack, "id long, size long, value long")
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "value"))
    ranked = values.join(shared, "value").withColumn("place", place)
    both = 2 * SIMILARITY / (1 + SIMILARITY)  # share of the smaller set that a link needs at least
    return (ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9) + 1)
            .select("value", "id", "size", (F.col("size") - F.col("place") + 1).alias("rest"), (F.col("place") <= F.col("size") - F.ceil(F.col("size") * both - 1e-9) + 1).alias("short")))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, group) after ``links`` (a, b) have joined some; only groups that a link reaches are searched."""
    ends = groups.withColumnRenamed("group", "end")
    between = (links.join(ends.toDF("a", "one"), "a").join(ends.toDF("b", "other"), "b").where("one <> other")
               .select(F.col("one").alias("a"), F.col("other").alias("b")).distinct().checkpoint())
    if between.isEmpty():
        return groups
    return (groups.join(connected(between).toDF("group", "reached"), "group", "left")
            .select("id", F.coalesce("reached", "group").alias("group")).checkpoint())


def _divided(lists: DataFrame) -> DataFrame:
    """Those rows of ``lists`` (value, group) whose list holds several groups."""
    several = lists.groupBy("value").agg(F.min("group").alias("one"), F.max("group").alias("other")).where("one < other").select("value")
    return lists.join(several, "value", "left_semi")


def _late_groups(lists: DataFrame, groups: DataFrame, docs: DataFrame, run_words: int) -> DataFrame:
    """``groups`` after joining what belongs together, also members of long ``lists`` that have not met.

    Members of lists that still hold several groups are compared by their
    rarest word runs: first with one member of each such list, then the
    groups that remain with each other.
    """
    apart = _divided(lists.join(groups, "id")).select("id").distinct().checkpoint()
    if apart.isEmpty():
        return groups
    sets = _full_sets(docs, apart, run_words).checkpoint()
    rare = _rare_runs(sets).checkpoint()
    needed = F.ceil((F.col("size") + F.col("other_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    possible = (F.col("group") != F.col("other_group")) & (F.least("rest", "other_rest") >= needed)
    other = [F.col(c).alias(f"other_{c}") for c in ("group", "size", "rest")]
    left = _divided(rare.join(groups, "id")).checkpoint()
    heads = left.groupBy("value").agg(F.min(F.struct("group", "id", "size", "rest")).alias("head")).select("value", "head.*")
    near = left.join(heads.select("value", F.col("id").alias("other"), *other), "value").where(possible)
    groups = _merged(groups, _confirmed(_pairs(near), sets))
    left = _divided(rare.join(groups, "id")).checkpoint()
    smaller = left.where("short").select("value", F.col("id").alias("other"), *other)
    near = left.join(smaller, "value").where(possible & (F.col("other_size") <= F.col("size")))
    return _merged(groups, _confirmed(_pairs(near), sets))


def _pairs(near: DataFrame) -> DataFrame:
    return near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, run_words: int = 5, short_list: int = 7) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_hash (xxhash64) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``run_words``-word runs have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest doc_id
    within reach of links and ``kept`` marks that document. A text of fewer
    words is one run; one without words is linked with nothing. In lists of
    up to ``short_list`` sets all meet at once. Rows with
    a NULL doc_id are in no group and kept; of rows that share an id, each is
    judged by its own text, which ``text_hash`` tells apart.
    """
    shared_dir(docs.sparkSession)
    members = _sketched(docs, run_words).checkpoint()
    key = ["n_shingles", "sum", "xor"]
    sets = (members.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key)
            .agg(F.min("doc_id").alias("id"), F.any_value("kept").alias("kept")).withColumnRenamed("n_shingles", "size").checkpoint())
    lists = _listed(sets).checkpoint()
    first = F.row_number().over(Window.partitionBy("value").orderBy(F.desc("typical"), "id"))
    heads = lists.withColumn("rank", first).where((F.col("rank") == 1) | (F.col("sets") <= short_list)).select("value", F.col("id").alias("head"), F.col("size").alias("head_size"))
    met = (lists.join(heads, "value").where((F.col("id") != F.col("head")) & _similar_size(F.col("size"), F.col("head_size")))
           .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct())
    kept = sets.select("id", "kept")

    likely = (met.join(kept.toDF("a", "one"), "a").join(kept.toDF("b", "other"), "b")
              .where(_alike(F.col("one"), F.col("other")) >= SIMILARITY - _SLACK).select("a", "b").checkpoint())
    full = _full_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("id")), run_words).checkpoint()
    groups = _merged(sets.select("id", F.col("id").alias("group")), _confirmed(likely, full))
    groups = _late_groups(lists.where(F.col("sets") > short_list), groups, docs, run_words)
    rep = sets.select(*(F.col(c).alias(f"set_{c}") for c in ("size", "sum", "xor")), "id")
    found = members.join(rep, (F.col("n_shingles") == F.col("set_size")) & (F.col("sum") == F.col("set_sum")) & (F.col("xor") == F.col("set_xor")), "left")
    component = F.coalesce("group", "doc_id")
    return (found.join(groups, "id", "left").select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "text_hash"))
