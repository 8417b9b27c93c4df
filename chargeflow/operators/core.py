"""Generic operators: flattening, generators, enrichment joins and keyed selection.

Each takes and returns DataFrames and takes column names as arguments; the
charging model in :mod:`chargeflow.plans` is written in terms of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_fields(df: DataFrame, fields: Mapping[str, str | Column],
                   keep: Iterable[str] = ()) -> DataFrame:
    """Lift nested struct paths into top-level columns named by ``fields``' keys.

    A NULL parent struct yields NULL.  One path may feed several outputs."""
    cols = [F.col(c) for c in keep]
    cols += [(F.col(p) if isinstance(p, str) else p).alias(out) for out, p in fields.items()]
    return df.select(*cols)


def add_null_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add typed, always-NULL placeholder columns for data the feed does not carry."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in columns.items()})


def explode_children(df: DataFrame, array_col: str, alias: str, keep: Iterable[str] = (),
                     with_position: bool = False) -> DataFrame:
    """One row per array element alongside the parent's ``keep`` columns.

    Parents with a NULL or empty array produce no row (``explode``, not
    ``explode_outer``).  ``with_position`` adds the 0-based ``{alias}_pos``."""
    keep = list(keep)
    if with_position:
        return df.select(*keep, F.posexplode(array_col).alias(f"{alias}_pos", alias))
    return df.select(*keep, F.explode(array_col).alias(alias))


def expand_by_quantity(df: DataFrame, quantity: Column | str, ordinal: str = "ordinal") -> DataFrame:
    """Repeat each row once per unit, numbering the copies 1..q in ``ordinal``.

    A NULL quantity counts as one unit; zero or negative gives no row.  The
    generator stays inside the JVM (no Python), and ``sequence`` is avoided
    because ``sequence(1, 0)`` would yield two elements."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    reps = F.array_repeat(F.lit(True), F.greatest(F.coalesce(q, F.lit(1)), F.lit(0)).cast("int"))
    out = df.select("*", F.posexplode(reps).alias("_unit_pos", "_unit_flag"))
    return out.withColumn(ordinal, (F.col("_unit_pos") + 1).cast("int")).drop("_unit_pos", "_unit_flag")


def enrich(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
           columns: Iterable[str]) -> DataFrame:
    """Left join bringing ``columns`` from every ``right`` row with an equal key.

    NULL keys never match, unmatched rows get NULLs, and repeated right keys
    multiply left rows, exactly like a SQL left join.  No hint is given: the
    planner broadcasts a side only when its measured size allows it."""
    cols = list(columns)
    r = right.select(F.col(right_key).alias("_enrich_key"), *cols)
    clash = [c for c in cols if c in left.columns]
    if clash:
        raise ValueError(f"enrich would duplicate columns {clash}")
    return left.join(r, left[left_key] == r["_enrich_key"], "left").drop("_enrich_key")


def latest_per_key(df: DataFrame, keys: Iterable[str], order: Column | str,
                   columns: Iterable[str]) -> DataFrame:
    """Per key, the ``columns`` of the row with the greatest ``order`` value (NULL lowest).

    Implemented as one ``max_by`` aggregate over a struct, which Spark combines
    map-side; a hot key therefore never collects its rows into one task."""
    keys = list(keys)
    cols = list(columns)
    o = F.col(order) if isinstance(order, str) else order
    # Rank NULL below every value: (is-not-null flag, value).
    rank = F.struct(o.isNotNull().alias("_present"), o.alias("_value"))
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """One row per named DataFrame with its row count, computed as Spark jobs."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col)
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
