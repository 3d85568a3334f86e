"""One job for each operator: reads the Parquet tables of a corpus folder and returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguebook.llm import benchmarks, embedding_duplicates, languages, mixing, near_duplicates, pages, private_data, tokens, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    return languages.predict_held_out(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), run_words=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 in turn takes from every document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return benchmarks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return private_data.find_private_data(_table(spark, folder, "documents"))


def token_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the token table written from all documents."""
    return tokens.token_offsets(_table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in all documents, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.rate_severity(docs, toxicity.learn_severity(docs, _table(spark, folder, "labels")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors of one label that point in nearly the same direction."""
    return embedding_duplicates.link_similar_vectors(_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embedding vectors on their 16 leading components, scaled to equal variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
