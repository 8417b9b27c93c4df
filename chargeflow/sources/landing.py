"""The landing folder: listing snapshot files, choosing the newest, reading it.

A listing is a DataFrame ``(path, modification_time, size_bytes)``.  It comes
from :func:`list_folder` for a real folder (Spark's ``binaryFile`` source,
never reading file contents) or from a stored listing table.  The rules that
decide which entries are snapshots work on either.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions.columns import utc_datetime
from chargeflow.schemas import SITE


class NoSnapshotError(RuntimeError):
    """Raised when the landing folder holds no snapshot file to ingest."""


@dataclass(frozen=True)
class Snapshot:
    path: str
    modification_time: datetime


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)"


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def list_snapshots(listing: DataFrame, folder: str) -> DataFrame:
    """Entries directly inside ``folder`` whose name ends in lower-case ``.json``.

    Sub-folders and their files, ``.JSON``, ``.json.tmp`` and ``.json.bak`` are
    left out; zero-length files stay in.  Columns are copied unchanged.  ``folder``
    may be a plain path although the listing names a file system, as Spark's does."""
    folder = _folder(folder)
    path = F.col("path") if re.match(_SCHEME, folder) else F.regexp_replace("path", _SCHEME, "")
    rest = F.substring(path, len(folder) + 1, 1 << 30)
    return listing.where(
        path.startswith(folder) & ~rest.contains("/") & rest.endswith(".json")
    ).select("path", "modification_time", "size_bytes")


def latest_snapshot(snapshots: DataFrame) -> Snapshot:
    """The snapshot to ingest: greatest modification time, ties to the greatest path.

    The file name's embedded time plays no part, so a re-uploaded older file can
    win.  A single aggregate row reaches the driver; raises
    :class:`NoSnapshotError` when nothing is listed."""
    order = F.struct("modification_time", "path")
    found = F.struct("path", F.unix_micros("modification_time").alias("micros"))
    row = snapshots.agg(F.max_by(found, order).alias("s")).first()
    if row is None or row["s"] is None:
        raise NoSnapshotError("no snapshot file (*.json) is listed in the landing folder")
    return Snapshot(row["s"]["path"], utc_datetime(row["s"]["micros"]))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a real folder and those in it as ``(path, modification_time, size_bytes)``.

    A snapshot written in parts is one entry: its own folder, with the newest
    part's time and the size of all.

    Uses the ``binaryFile`` source without selecting ``content``, so no file is
    read.  Spark's listing skips names starting with ``_`` or ``.``, which is
    what keeps staged, unpublished snapshots invisible."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    path = F.regexp_replace("path", r"(\.json)/part-[^/]*$", "$1")
    return found.groupBy(path.alias("path")).agg(
        F.max("modificationTime").alias("modification_time"), F.sum("length").alias("size_bytes"))


def snapshot_records(records: DataFrame, path: str) -> DataFrame:
    """The landed records of one snapshot file; the equality filter reaches the scan."""
    return records.where(F.col("source_file") == F.lit(path))


def read_json_snapshot(spark: SparkSession, path: str, multi_line: bool | None = None,
                       mode: str = "FAILFAST", keep_undeclared: bool = True) -> DataFrame:
    """Read snapshot JSON with the declared site types, adding ``source_file``.

    ``multi_line=True`` reads one JSON array per file (as a feed dump is saved),
    ``False`` JSON Lines parts, which Spark splits across tasks; by default the
    first character tells them apart.  Every row is stamped with ``path``.
    ``FAILFAST`` turns a truncated or malformed file into an error instead of a
    silent all-NULL row.  With ``keep_undeclared`` a first pass infers the
    file's schema, and top-level fields the declared schema lacks are read too
    (with their inferred types), so bronze keeps every source field while the
    declared fields keep their declared types even when a snapshot leaves them
    all NULL.  Without it the read is a single declared-schema pass."""
    if multi_line is None:
        start = spark.read.text(path).where(F.trim("value") != "").first()
        multi_line = start is not None and start["value"].lstrip("\ufeff \t").startswith("[")
    schema = SITE
    if keep_undeclared:
        inferred = (spark.read.option("multiLine", multi_line).option("mode", mode)
                    .json(path).schema)
        extra = [f for f in inferred.fields
                 if f.name not in SITE.fieldNames() and f.name != "_corrupt_record"]
        schema = T.StructType(list(SITE.fields) + extra)
    df = (spark.read.schema(schema).option("multiLine", multi_line).option("mode", mode)
          .json(path))
    return df.select(F.lit(path).alias("source_file"), *schema.fieldNames())
