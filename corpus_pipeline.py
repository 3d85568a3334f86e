"""From raw documents to a token table: each stage reads what the one before it wrote.

    from corpus_pipeline import run
    run(spark, "/data/corpus")   # boundaries of the written token table

A stage takes (spark, docs, folder) and returns the documents it keeps with
the columns of ``documents``; the last returns where each document's tokens are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leaguebook.llm import benchmarks, languages, mixing, near_duplicates, tokens
from leaguebook.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, judged from their text."""
    model = languages.fit_centroids(docs)
    return languages.keep_identified(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document that is stored repeatedly."""
    groups = near_duplicates.group_near_duplicates(docs)
    copies = near_duplicates.sent_to_texts(groups.where("NOT kept").select(F.col("doc_id").alias("copy"), "text_hash").distinct())
    kept = docs.join(copies, (docs["doc_id"] == copies["copy"]) & (F.xxhash64(docs["text"]) == copies["text_hash"]), "left_anti")
    again = near_duplicates.sent_to_texts(docs.groupBy(F.col("doc_id").alias("again")).count().where("count > 1"))
    same = kept["doc_id"].eqNullSafe(again["again"])
    repeated = kept.join(again, same, "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(again, same, "left_anti").union(repeated.select("row.*"))


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents into which no benchmark item has leaked."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))  # ids can be NULL or repeated
    leaks = benchmarks.find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = near_duplicates.sent_to_texts(leaks.select(F.col("doc_id.doc_id").alias("id"), F.col("doc_id.text").alias("hash")).distinct())
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["id"]) & (F.xxhash64(docs["text"]) == leaked["hash"]), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; some not at all, some up to three times."""
    mark = F.xxhash64("text_hash", "source").alias("mark")
    mix = (mixing.mix_sources(docs, marked=True).groupBy(F.col("doc_id").alias("id"), mark)
           .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).where("copies > 0"))
    mix = near_duplicates.sent_to_texts(mix)
    same = docs["doc_id"].eqNullSafe(mix["id"]) & (F.xxhash64(F.xxhash64(docs["text"]), docs["source"].cast("string")) == mix["mark"])
    single, repeated = (docs.join(mix.where(rows), same) for rows in ("rows = 1", "rows > 1"))
    # Rows alike in id, text and source have one rate, so their copies differ by one at most.
    turn = F.row_number().over(Window.partitionBy("id", "mark").orderBy(*docs.columns))
    repeated = repeated.withColumn("copies", F.floor((F.col("copies") + F.col("rows") - turn) / F.col("rows")))
    return (single.unionByName(repeated).where("copies > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy"))


def token_table(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document stands in the token table written from all of them."""
    return tokens.token_offsets(docs)


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("unseen documents", unseen_documents),
    ("mixed sources", mixed_sources),
    ("token table", token_table),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's documents are written and read again."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
