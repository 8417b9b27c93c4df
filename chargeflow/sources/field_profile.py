"""Which JSON fields and types the raw feed holds.

JSON of any depth is walked where it lies; only counts per field and type leave a task.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPES = {type(None): "null", bool: "boolean", int: "integer", float: "decimal", str: "string", list: "array", dict: "object"}


def _seen(value, path: str, found: Counter) -> None:
    """Count the value and all in it by path and type."""
    open_ = [(path, value)]
    while open_:
        path, value = open_.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_ += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]


def declared_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of a schema's fields, nested ones and array elements included."""
    inner = []
    if isinstance(kind, T.StructType):
        inner = [p for f in kind for p in declared_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    elif isinstance(kind, T.ArrayType):
        inner = declared_paths(kind.elementType, f"{path}[]")
    return [path, *inner]


def profile_fields(bodies: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per path and JSON type in the elements of ``bodies.body``, JSON arrays: how often it
    occurs, in how many elements (``sites``), and whether ``schema`` declares the path."""
    def count(batches):
        values, sites = Counter(), Counter()
        for batch in batches:
            for body in batch.column(0):
                for site in json.loads(body.as_py()):
                    found = Counter()
                    _seen(site, "", found)
                    values.update(found)
                    sites.update(found.keys())
        rows = [(path, kind, n, sites[path, kind]) for (path, kind), n in values.items()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
            names=["path", "json_type", "occurrences", "sites"])

    counted = bodies.select("body").mapInArrow(count, "path string, json_type string, occurrences bigint, sites bigint")
    return counted.groupBy("path", "json_type").agg(F.sum("occurrences").alias("occurrences"), F.sum("sites").alias("sites")) \
        .withColumn("declared", F.col("path").isin(declared_paths(schema)))
