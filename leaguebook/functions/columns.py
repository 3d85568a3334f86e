"""Column helpers shared by the operators: key text, score labels, ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguebook.session import run_dir

# Scores equal after rounding to this many decimals tie in every ranking.
RANK_DIGITS = 6

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def reliable(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's shared folder.

    For intermediates that several branches of one plan read: later stages and
    retried tasks read the written table instead of recomputing it, even after
    losing the executors that made it. It is stored compressed, and its size
    tells Spark which joins can broadcast it.
    """
    path = run_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_text(col: Column, dtype: T.DataType) -> Column:
    """One key value as text: strings as stored, integers in decimal, timestamps to the microsecond."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    return col.cast("string")


def key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """Key values joined by '|', NULL as the empty string."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(as_text(F.col(c), types[c]), F.lit("")) for c in cols]
    return F.concat_ws("|", *parts)


def score_text(col: Column, digits: int = RANK_DIGITS) -> Column:
    """A score rounded to ``digits`` decimals with no exponent, trailing zeros or point; '' for NULL."""
    rounded = F.round(col, digits)
    # A decimal prints with a point and no exponent whatever the JVM's locale.
    fixed = rounded.try_cast(T.DecimalType(38, digits)).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")
    return (F.when(col.isNull(), F.lit(""))
            .when(rounded == 0, F.lit("0"))
            .otherwise(F.coalesce(trimmed, col.cast("string"))))  # too large for a decimal, or not a number


def tie_rank(df: DataFrame, by: Sequence[str], score: str, name: str,
             nulls_first: bool = True, digits: int = RANK_DIGITS) -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same ``by`` group that sort strictly before.

    Scores sort descending and tie when equal after rounding to ``digits``.
    With ``nulls_first`` NULL scores come before every number, else after.

    Rows are first counted per (group, rounded score), which a partial
    aggregate does map-side. The distinct scores are then cut into ranges, each
    added up by a task of its own from where the ranges before it end, so a
    tournament with many different scores never lands whole in one task. The
    ranks join back on (group, score), which also spreads a hot group.
    """
    # The rows are read twice (counts, then the join back); they are one per ranked entity,
    # so checkpointing them is cheap and keeps their upstream plan from running twice.
    keyed = (reliable(df).withColumn("_rank_null", F.col(score).isNull())
               .withColumn("_rank_score", F.coalesce(F.round(F.col(score), digits), F.lit(0.0))))
    null_order = F.col("_rank_null").desc() if nulls_first else F.col("_rank_null").asc()
    order = [null_order, F.col("_rank_score").desc()]
    counts = keyed.groupBy(*by, "_rank_null", "_rank_score").agg(F.count(F.lit(1)).alias("_rank_n"))
    # Stored, so that every reader sees the same ranges.
    counts = reliable(counts.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()))

    def before(column: str, within: Sequence[str], along: Sequence[Column | str]) -> Column:
        rows = Window.partitionBy(*within).orderBy(*along).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    ranges = (counts.groupBy(*by, "_range").agg(F.sum("_rank_n").alias("_range_n"))
              .select(*by, "_range", before("_range_n", by, ["_range"]).alias("_earlier")))
    ranks = (counts.withColumn("_within", before("_rank_n", [*by, "_range"], order)).join(ranges, [*by, "_range"])
             .select(*by, "_rank_null", "_rank_score", (F.col("_earlier") + F.col("_within") + 1).alias(name)))
    return keyed.join(ranks, [*by, "_rank_null", "_rank_score"]).drop("_rank_null", "_rank_score")
