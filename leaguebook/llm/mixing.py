"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the copies of it that the mix wants, as close as
possible to 1 in relative entropy while every source's words add up to its
target. The dual of that problem is convex with one multiplier a source, found
by Newton's method in passes over the documents' sizes; the best rates are
exponentials of multiplier times size, up to the most copies allowed. A source
that must shrink thus gives up its longest documents first, and one that must
grow repeats them. Rates are then rounded to whole copies so that each
source's total stays on target.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType

from leaguebook.session import shared_dir

MAX_COPIES = 3
NEWTON_STEPS = 60  # most often about ten are enough


def word_count(text: Column) -> Column:
    """Number of words between blanks, tabs and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: str = "source_size") -> DataFrame:
    """``sources`` (source, weight and size, one row each) with the words each may give as ``target``.

    All sizes together are shared out by weight. A target ends at 3 times its
    source's size; what is left goes to the others by weight, until none is
    above. That is the common level at which capped and free targets add up.
    """
    full = F.col(total) * float(MAX_COPIES)
    by_fullness = Window.orderBy("__fill", "source")
    earlier = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum(total).over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    return (sources.withColumn("__fill", full / F.col("weight")).withColumn("__level", level)
            .withColumn("__shared", F.min(F.when(F.col("__fill") >= F.col("__level"), F.struct("__fill", "__level"))).over(everything)["__level"])
            .withColumn("target", F.least(full, F.coalesce(F.col("__shared") * F.col("weight"), full)))
            .drop("__fill", "__level", "__shared"))


def tilted_rate(size: Column, multiplier: Column) -> Column:
    """Copies wanted of a document of ``size`` words."""
    return F.least(F.exp(size * multiplier), F.lit(float(MAX_COPIES)))


def balance(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` (of, source_size and target) with the ``multiplier`` at which each one's rates add up to its target.

    ``sizes`` has one row for each source and size with the number of ``rows``:
    documents of one size share their rate. Each step is one pass over it for
    all sources. The solution lies between the multipliers at which the longest
    and the shortest document reach the rate that all would share; a step that
    leaves what is known of that range is replaced by its geometric middle.
    """
    share = F.log(F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_COPIES))))
    state = (sources.withColumn("near", F.coalesce(share / F.col("longest"), F.lit(0.0)))
             .withColumn("far", F.coalesce(share / F.col("shortest"), F.lit(0.0)))
             .withColumn("multiplier", F.col("near")).checkpoint())
    rate = tilted_rate(F.col("size"), F.col("multiplier"))
    words = F.col("rows") * F.col("size") * rate
    missed = F.col("target") - F.col("words")
    for _ in range(NEWTON_STEPS):
        sums = (sizes.join(state.select("of", "multiplier"), F.col("source").eqNullSafe(F.col("of")))
                .groupBy(F.col("of").alias("summed")).agg(F.sum(words).alias("words"), F.sum(F.when(rate < MAX_COPIES, words * F.col("size"))).alias("slope")))
        # Short of the target: go up, which is away from 0 for a growing source and towards 0 for a shrinking one.
        outwards = (missed > 0) == (F.col("far") > 0)
        step = F.col("multiplier") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        middle = F.signum("far") * F.sqrt(F.col("near") * F.col("far"))
        inside = (F.abs(step) > F.abs("near")) & (F.abs(step) < F.abs("far")) & (F.signum(step) == F.signum("far"))
        state = (state.join(sums, F.col("of").eqNullSafe(F.col("summed")), "left")
                 .withColumn("open", F.coalesce(F.abs(missed) > 0.5 + 1e-9 * F.col("target"), F.lit(False)) & (F.col("near") != F.col("far")))
                 .withColumn("near", F.when(F.col("open") & outwards, F.col("multiplier")).otherwise(F.col("near")))
                 .withColumn("far", F.when(F.col("open") & ~outwards, F.col("multiplier")).otherwise(F.col("far")))
                 .withColumn("multiplier", F.when(F.col("open"), F.when(inside, step).otherwise(middle)).otherwise(F.col("multiplier")))
                 .select(*state.columns, "open").checkpoint())
        if state.where("open").isEmpty():
            break
        state = state.drop("open")
    return state.drop("near", "far", "open")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), group_rows: int = 20_000, marked: bool = False) -> DataFrame:
    """doc_id, size, source_size, target, rate, copies and taken for every row of ``docs`` (doc_id, text, source).

    Sources in code point order, NULL last, take the ``weights`` in turn.
    Copies are rounded up or down from the rate, longest documents first, so
    that the words taken follow the words wanted; a source is rounded in
    groups of about ``group_rows`` documents picked by a hash, each off by at
    most half of its longest document. The same rows give the same mix on every run.
    ``marked`` adds ``source`` and ``text_hash``, which tell rows apart whose ids are NULL or repeated.
    """
    shared_dir(docs.sparkSession)
    columns = [F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")]
    marks = ["source", "text_hash"] if marked else []
    sized = docs.select(*columns, *([F.xxhash64("text").alias("text_hash")] if marked else [])).checkpoint()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("source_rows"),
                                           F.max("size").alias("longest"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)))
    rates = (balance(sizes, source_targets(sources).withColumnRenamed("source", "of"))
             .withColumn("groups", F.ceil(F.col("source_rows") / group_rows)))

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, owed = None, 0.0
        for batch in batches:
            copies, sizes = [], batch.column("size").to_pylist()
            for *key, size, rate in zip(*(batch.column(c).to_pylist() for c in ("source", "part")), sizes, batch.column("rate").to_pylist()):
                if key != group:
                    group, owed = key, 0.0
                owed += rate * size
                few = int(rate)
                n = few if rate == few or abs(owed - few * size) <= abs(owed - (few + 1) * size) else few + 1
                owed -= n * size
                copies.append(n)
            taken = [n * size for n, size in zip(copies, sizes)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in given), pa.array(copies, pa.int32()), pa.array(taken, pa.int64())],
                                             [*given, "copies", "taken"])

    part = F.pmod(F.xxhash64("doc_id"), F.col("groups"))
    given = ["doc_id", "size", "source_size", "target", "rate", *marks]
    order = [F.desc("size"), F.xxhash64("doc_id"), "doc_id", *marks]
    placed = (sized.join(rates, sized["source"].eqNullSafe(rates["of"]))
              .withColumn("rate", tilted_rate(F.col("size"), F.col("multiplier")))
              .select(*dict.fromkeys(["source", *given]), part.alias("part")))
    return (placed.repartition("source", "part").sortWithinPartitions("source", "part", *order)
            .mapInArrow(rounded, placed.select(*given).schema.add("copies", IntegerType()).add("taken", LongType())))
