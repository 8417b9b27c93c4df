"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and works on all that the stage
before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm import packing, personal_data, quality, simhash, suffix_levels
from chargeflow.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality vote accepts; all of them if no labelled document is there to learn from."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~quality.held_out())
    if model is None:
        return docs
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id from each group of near-duplicates."""
    groups = simhash.simhash_components(docs)
    return docs.join(groups.where("id = component_id").select(F.col("id").alias("doc_id")), "doc_id", "left_semi")


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand before them; the first copy of each stays."""
    cut = suffix_levels.remove_repeats(_narrow(docs), whole_characters=True, keep_first=True)
    return _with_text(cut, F.col("cut.kept").cast("string"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = personal_data.personal_spans(_narrow(docs))
    return _with_text(found, personal_data.redact(F.coalesce("text", F.lit("")), F.col("spans")), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 token ids, each with its documents and a mask."""
    return packing.training_sequences(docs)


def _narrow(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all columns but the text as one, so that none meets an operator's own."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*(docs[c] for c in others)).alias("document"))


def _with_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a narrow table, with another text and its length."""
    changed = changed.select("document", text.alias("text"))
    length = F.length("text").cast(dict(docs.dtypes).get("n_chars", "int"))
    columns = {"text": F.col("text"), "n_chars": length}
    return changed.select(*(columns.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents``, each result written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
