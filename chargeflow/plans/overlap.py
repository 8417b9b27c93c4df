"""Operators whose networks cover largely the same grid cells (set-similarity join).

Comparing every pair of operators would grow with the square of their number.
Instead prefix filtering is used: order cells from rarest to most common; two
cell sets with Jaccard similarity >= t must share a cell among the first
``|A| - ceil(t * |A|) + 1`` cells of each set.  Only operators sharing such a
prefix cell become candidates, and candidates are verified with exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chargeflow.functions import grid_cell, valid_coordinates


def operator_cells(records: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Distinct (OperatorID, cell_lat, cell_lon) over records with valid coordinates."""
    lat, lon = F.col("AddressInfo.Latitude"), F.col("AddressInfo.Longitude")
    return records.where(F.col("OperatorID").isNotNull() & valid_coordinates(lat, lon)).select(
        "OperatorID", grid_cell(lat, cell_deg).alias("cell_lat"),
        grid_cell(lon, cell_deg).alias("cell_lon")).distinct()


def operator_cell_overlap(records: DataFrame, threshold: float = 0.5, min_cells: int = 5,
                          cell_deg: float = 0.5) -> DataFrame:
    """Pairs operator_a < operator_b with Jaccard similarity >= ``threshold``."""
    cells = operator_cells(records, cell_deg)
    sizes = cells.groupBy("OperatorID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_cells)
    cells = cells.join(sizes, "OperatorID")
    freq = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("df"))
    ranked = cells.join(freq, ["cell_lat", "cell_lon"])
    order = Window.partitionBy("OperatorID").orderBy("df", "cell_lat", "cell_lon")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    prefix = ranked.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= prefix_len)
    a = prefix.select(F.col("OperatorID").alias("operator_a"), F.col("n").alias("n_a"),
                      "cell_lat", "cell_lon")
    b = prefix.select(F.col("OperatorID").alias("operator_b"), F.col("n").alias("n_b"),
                      "cell_lat", "cell_lon")
    cand = a.join(b, ["cell_lat", "cell_lon"]).where(
        (F.col("operator_a") < F.col("operator_b"))
        & (F.col("n_b") >= F.col("n_a") * threshold) & (F.col("n_a") >= F.col("n_b") * threshold)
    ).select("operator_a", "operator_b", "n_a", "n_b").distinct()
    ca = cells.select(F.col("OperatorID").alias("operator_a"), "cell_lat", "cell_lon")
    cb = cells.select(F.col("OperatorID").alias("operator_b"), "cell_lat", "cell_lon")
    shared = cand.join(ca, "operator_a").join(cb, ["operator_b", "cell_lat", "cell_lon"]) \
        .groupBy("operator_a", "operator_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared_cells"))
    jac = F.col("shared_cells") / (F.col("n_a") + F.col("n_b") - F.col("shared_cells"))
    return shared.select("operator_a", "operator_b", "shared_cells", jac.alias("jaccard")) \
        .where(F.col("jaccard") >= threshold)
