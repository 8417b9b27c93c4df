"""Each operator applied to its whole table, as jobs of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import (lexical_search, line_dedup, packing, partition_search, personal_data, pieces, polytope,
                            quality, simhash, suffix_levels, token_files)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return partition_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among vectors of one label."""
    return polytope.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most three bits apart."""
    found = simhash.simhash_components(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_report(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, as the files give them back."""
    return token_files.token_file_documents(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Long repeated passages taken out of every document."""
    return suffix_levels.repeat_digests(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    return pieces.piece_digests(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that ten or more documents share, dropped from every document."""
    return line_dedup.line_digests(_table(spark, folder, "documents"))
