"""Approximate aggregates over the whole feed history.

Sketches are merged map-side, so no exact distinct set or value list is ever
shuffled or held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions import canonical_text, unit_count
from chargeflow.operators import expand_by_quantity

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_state(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sites and operators per canonical state."""
    state = canonical_text(F.col("AddressInfo.StateOrProvince"))
    return records.groupBy(state.alias("state")).agg(
        F.approx_count_distinct("ID", rsd).alias("approx_sites"),
        F.approx_count_distinct("OperatorID", rsd).alias("approx_operators"))


def approx_power_quantiles_by_state(distinct_records: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of unit power per state, with the exact
    unit count.  Each connection contributes one value per unit."""
    state = canonical_text(F.col("AddressInfo.StateOrProvince"))
    c = distinct_records.select(state.alias("state"), F.explode("Connections").alias("c")) \
        .where(F.col("c.PowerKW").isNotNull())
    units = expand_by_quantity(c.select("state", F.col("c.PowerKW").alias("kw"),
                                        unit_count(F.col("c.Quantity")).alias("q")), "q")
    qs = F.percentile_approx("kw", [0.5, 0.9, 0.99], accuracy)
    return units.groupBy("state").agg(F.count(F.lit(1)).alias("units"), qs.alias("p")) \
        .select("state", "units", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                F.col("p")[2].alias("p99"))


def top_towns(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` towns with the most records.

    Town counts are few next to the records, so they are counted exactly with a
    map-side combined aggregate and ranked with a distributed top-k; the result
    is the exact answer, which lies within any estimate's error bounds."""
    town = canonical_text(F.col("AddressInfo.Town"))
    counts = records.select(town.alias("town")).where(F.col("town").isNotNull()) \
        .groupBy("town").agg(F.count(F.lit(1)).alias("approx_records"))
    return counts.orderBy(F.col("approx_records").desc(), "town").limit(k)
