"""Dropping lines that stand in many documents.

Only hashes of lines move, never the lines: they are partitioned by ranges and sorted by
document and position, so one pass over each range counts a line's documents and
knows its first occurrence.  A document gets back a keep map, a few numbers that say which
of its lines stay.  Lines so common that one range could not hold them are counted
with partial sums instead.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.columns import unused
from chargeflow.session import run_folder

SPACES = " \t\n\x0b\f\r"
HOT_SHARE = 1_000  # a line is hot if it is more than one in this many; there can be no more than that


def keep_maps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
              text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_map)`` for documents that lose lines: how many kept lines stand before
    each dropped one; all lines after the last are kept.

    A line goes if its key, the line without white space at its ends and with A-Z in lower
    case, has at least ``min_chars`` characters and stands in at least ``min_docs``
    documents.  ``keep_first`` spares its first occurrence, in the order of ``doc_id``, which
    is unique.  NULL texts count as one empty line."""
    spark = docs.sparkSession
    lines = F.split(F.translate(_text(text_col), ascii_uppercase, ascii_lowercase), "\n", -1)
    keys = docs.select("doc_id", F.posexplode(lines).alias("line", "key")) \
        .withColumn("key", F.btrim("key", F.lit(SPACES))).where(F.length("key") >= min_chars) \
        .select("doc_id", "line", F.xxhash64("key").alias("range"), F.hash("key").alias("rest"))
    folder = run_folder(spark, "line-keys")
    keys.write.parquet(folder)
    keys = spark.read.parquet(folder)

    common = keys.agg(F.expr(f"approx_top_k(range, {HOT_SHARE}, {10 * HOT_SHARE})").alias("top"),
                      F.count(F.lit(1)).alias("lines")).first()
    hot = F.col("range").isin([x["item"] for x in common["top"] if x["count"] * HOT_SHARE > common["lines"]])
    counted = _counted_in_order(keys.where(~hot)).unionByName(_counted_in_parts(keys.where(hot), min_docs))
    dropped = counted.where(F.col("docs") >= min_docs)
    if keep_first:
        dropped = dropped.where("not first")
    at = F.sort_array(F.collect_list("line"))
    return dropped.groupBy("doc_id").agg(at.alias("at")).select("doc_id", _gaps(F.col("at")).alias("keep_map"))


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _counted_in_order(keys: DataFrame) -> DataFrame:
    """Each occurrence with its line's number of documents, and whether it is the first."""
    line = Window.partitionBy("range", "rest")
    ordered = line.orderBy("doc_id", "line")
    new = F.lag("doc_id").over(ordered).isNull() | (F.lag("doc_id").over(ordered) != F.col("doc_id"))
    return keys.repartitionByRange("range").withColumn("new", new.cast("long")) \
        .withColumn("first", F.row_number().over(ordered) == 1) \
        .withColumn("docs", F.sum("new").over(line)).select("doc_id", "line", "docs", "first")


def _counted_in_parts(keys: DataFrame, min_docs: int) -> DataFrame:
    """The same for a bounded number of lines, each of any number of occurrences."""
    by_document = keys.groupBy("range", "rest", "doc_id").agg(F.min("line").alias("line"))
    found = by_document.groupBy("range", "rest").agg(
        F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "line")).alias("at")).where(F.col("docs") >= min_docs)
    return keys.join(F.broadcast(found), ["range", "rest"]).select(
        "doc_id", "line", "docs", (F.struct("doc_id", "line") == F.col("at")).alias("first"))


def _gaps(at: Column) -> Column:
    """From sorted line numbers, the lines between each and the one before."""
    pairs = F.arrays_zip(at.alias("this"), F.concat(F.array(F.lit(-1)), at).alias("last"))
    return F.transform(F.slice(pairs, 1, F.size(at)), lambda x: x["this"] - x["last"] - 1)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                      text_col: str = "text", out_col: str = "kept") -> DataFrame:
    """``docs`` with ``out_col``, a struct of ``text`` (the lines that stay), ``n_lines`` (before)
    and ``n_dropped``.  NULL and empty texts have one empty line.  A column named ``out_col`` is
    replaced; others stay."""
    of = unused("map", docs)
    maps = keep_maps(docs, min_docs, min_chars, keep_first, text_col).select(
        F.struct(F.col("doc_id").alias("doc"), "keep_map").alias(of))
    gaps = F.coalesce(F.col(f"{of}.keep_map"), F.array().cast("array<int>"))
    lines = F.split(_text(text_col), "\n", -1)
    stays = F.flatten(F.transform(gaps, lambda n: F.concat(F.array_repeat(F.lit(True), n), F.array(F.lit(False)))))
    kept = F.filter(F.arrays_zip(lines.alias("line"), stays.alias("stays")), lambda x: F.coalesce(x["stays"], F.lit(True)))
    text = F.when(F.size(gaps) == 0, _text(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    found = F.struct(text.alias("text"), F.size(lines).cast("long").alias("n_lines"),
                     F.size(gaps).cast("long").alias("n_dropped"))
    return docs.join(maps, docs["doc_id"] == F.col(f"{of}.doc"), "left").withColumn(out_col, found).drop(of)


def line_digests(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many are dropped, and a digest of what stays."""
    return drop_common_lines(docs.select("doc_id", "text")).select(
        "doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))
