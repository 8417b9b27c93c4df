"""Connected components of a link table, in a logarithmic number of rounds.

Each round replaces links by shorter ones that lead to smaller ids (alternating
large-star and small-star steps), so a chain of n links takes about log2(n)
rounds.  Every step is a grouped minimum and a join: no vertex's neighbours are
gathered in one place, and hubs are left to adaptive skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``links(src, dst)``; the component
    id is the smallest vertex id that links lead to.

    NULL ends and self-links are ignored, repeated links count once, and an empty
    table gives an empty result.  Rounds run until the links stop changing; the
    lineage is cut after each with ``checkpoint``."""
    work_dir(links.sparkSession)
    links = links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))) \
        .distinct().checkpoint()
    before = _digest(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _digest(links)
        if after == before:
            break
        before = after
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionAll(
        roots.select("v", "v"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a vertex is linked to the vertex's smallest one."""
    both = links.unionAll(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every vertex and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionAll(moved).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum; equal for equal link sets."""
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())
