"""Writing landing snapshots: stage, then publish under the run's time stamp."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.columns import SNAPSHOT_NAME_FORMAT
from chargeflow.sources import files
from chargeflow.sources.landing import read_json_snapshot


def snapshot_name(run_at: datetime) -> str:
    """``YYYY-MM-DDTHH_MM_SSZ`` in UTC; underscores, since a colon breaks Hadoop paths."""
    if run_at.tzinfo is not None:
        run_at = run_at.astimezone(timezone.utc)
    return run_at.strftime(SNAPSHOT_NAME_FORMAT)


def write_snapshot(site_texts: DataFrame, landing_folder: str, run_at: datetime) -> str:
    """Write site objects (one JSON text per row in ``value``) as a JSON Lines
    snapshot ``<landing>/<stamp>.json/`` and return its path.

    The parts are first written under a name starting with ``_``, which
    listings skip, and the folder is renamed into place only after Spark has
    committed every part, so a failed run leaves no visible snapshot.  An
    existing snapshot of the same name is moved aside under a hidden name
    (never deleted) before the new one is published."""
    landing = landing_folder.rstrip("/")
    name = snapshot_name(run_at)
    target = f"{landing}/{name}.json"
    token = uuid.uuid4().hex[:12]
    staging = f"{landing}/_{name}.json.staging-{token}"
    try:
        site_texts.select("value").write.mode("errorifexists").text(staging)
    except Exception:
        files.remove_own(site_texts.sparkSession, staging)
        raise
    spark = site_texts.sparkSession
    if files.exists(spark, target):
        files.rename(spark, target, f"{landing}/_{name}.json.replaced-{token}")
    files.rename(spark, staging, target)
    return target


def snapshot_report(spark, path: str) -> DataFrame:
    """Read a written snapshot back and report its name, records and distinct IDs."""
    back = read_json_snapshot(spark, path)
    name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".json")
    return back.agg(F.count(F.lit(1)).alias("record_count"),
                    F.count_distinct("ID").alias("distinct_ids")).select(
        F.lit(name).alias("snapshot_name"), "record_count", "distinct_ids")
