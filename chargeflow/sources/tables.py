"""Catalog tables replaced atomically, and views published over them.

A table's data lives in versioned folders ``<location>/<name>/v-<token>``.  A
run writes a complete new version, then points the catalog table at it with
one metadata change, so a reader by name sees the old rows or the new rows,
never a half-written folder.  Earlier versions are left in place for the
store's retention policy; this library removes only what it wrote itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chargeflow.sources import files


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def write_version(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name``, which no reader sees yet; returns its folder."""
    version = f"{location.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    try:
        df.write.format(fmt).mode("errorifexists").save(version)
    except Exception:
        files.remove_own(df.sparkSession, version)
        raise
    return version


def switch_table(spark: SparkSession, name: str, version: str, fmt: str = "parquet") -> None:
    """Point table ``name`` at a written version.

    Where a field has changed its type, the catalog entry itself is replaced, since no old
    type may be left to read new files with; readers miss the table for that moment."""
    written = spark.read.format(fmt).load(version).schema
    if spark.catalog.tableExists(name):
        known = {f.name.lower(): f.dataType for f in spark.table(name).schema}
        if any(known.get(f.name.lower(), f.dataType) != f.dataType for f in written):
            spark.sql(f"DROP TABLE {_quote(name)}")  # its files lie outside the warehouse and stay
        else:
            # Fields new in this version come first, empty in the old one, so no reader misses any.
            new = [f"`{f.name}` {f.dataType.simpleString()}" for f in written if f.name.lower() not in known]
            if new:
                spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({', '.join(new)})")
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
            spark.sql(f"REFRESH TABLE {_quote(name)}")
            return
    spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} LOCATION '{version}'")


def replace_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and switch the catalog to it."""
    version = write_version(df, name, location, fmt)
    switch_table(df.sparkSession, name, version, fmt)
    return version


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a catalog view; it re-reads its tables on every query."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
