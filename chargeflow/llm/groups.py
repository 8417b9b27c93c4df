"""Comparing all rows that share a bucket, without holding a whole bucket or writing all pairs.

Rows are shuffled and sorted by bucket and read as a stream.  A bucket of at most
``block_rows`` rows is compared in place.  A larger one is cut into blocks, and a
second shuffle gives every pair of blocks a task of its own, so a hot bucket is
spread over the cluster and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargeflow.session import work_dir

Visit = Callable[[dict[str, np.ndarray], Callable[[], Iterator[tuple[np.ndarray, np.ndarray]]]], pa.Table]


def compare_in_buckets(rows: DataFrame, visit: Visit, schema: str, block_rows: int) -> DataFrame:
    """What ``visit`` returns for all rows that share a ``bucket`` (a long).

    ``visit(columns, pairs)`` gets a stretch of rows as arrays; ``pairs()`` yields
    index arrays ``(i, j)`` that together hold each pair of rows of one bucket
    once.  Its table has the columns of ``schema`` and should stay linear in the
    rows.  The result is written once to the shared checkpoint folder."""
    work_dir(rows.sparkSession)
    payload = [c for c in rows.columns if c != "bucket"]
    types = dict(rows.dtypes)
    later = ", ".join(f"{c} {types[c]}" for c in payload)
    full = f"{schema}, bucket bigint, block int, {later}"
    fields = to_arrow_schema(StructType.fromDDL(full))
    first = _by_bucket(rows).mapInArrow(_reader(visit, payload, fields, block_rows), full).checkpoint()
    names = [f.split()[0] for f in schema.split(",")]
    cut = first.where("block is not null").select("bucket", "block", *payload)
    blocks = cut.groupBy("bucket").agg(F.max("block").alias("last"))
    meet = cut.join(blocks, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    meet = meet.select(F.xxhash64("bucket", low, high).alias("bucket"), "block",
                       (low != high).alias("crossed"), *payload)
    second = _by_bucket(meet).mapInArrow(_reader(visit, payload, fields, None), full)
    return first.where("block is null").select(*names).unionAll(second.select(*names))


def _by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket")


def _reader(visit: Visit, payload: list[str], fields: pa.Schema, block_rows: int | None):
    """Feeds whole buckets to ``visit``; with ``block_rows``, passes on larger ones in blocks."""

    def read(batches):
        held, key, block = None, None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows:
                buckets = held["bucket"].to_numpy()
                if block and buckets[0] == key:  # the rest of a bucket whose blocks went ahead
                    end = min(int(np.searchsorted(buckets, key, "right")), block_rows)
                    if end == held.num_rows and end < block_rows:
                        break
                    yield from _pass_on(held.slice(0, end), block)
                    held, block = held.slice(end), block + 1
                    continue
                block = 0
                last = int(np.searchsorted(buckets, buckets[-1]))
                if last:
                    yield from _visited(held.slice(0, last))
                    held = held.slice(last)
                if block_rows is None or held.num_rows <= block_rows:
                    break
                key = held["bucket"][0].as_py()
                yield from _pass_on(held.slice(0, block_rows), 0)
                held, block = held.slice(block_rows), 1
        if held is not None and held.num_rows:
            if block and held["bucket"][0].as_py() == key:
                yield from _pass_on(held, block)
            else:
                yield from _visited(held)

    def _pass_on(rows: pa.Table, block: int):
        rows = rows.append_column("block", pa.array(np.full(rows.num_rows, block, np.int32)))
        yield from _padded(rows)

    def _visited(rows: pa.Table):
        columns = {c: rows[c].combine_chunks() for c in payload}
        columns = {c: a.to_numpy(zero_copy_only=False) if not pa.types.is_list(a.type) else _matrix(a)
                   for c, a in columns.items()}
        buckets = rows["bucket"].to_numpy()
        if "crossed" in rows.column_names:
            blocks, crossed = rows["block"].to_numpy(), rows["crossed"].to_numpy()
        else:
            blocks, crossed = buckets, np.zeros(len(buckets), bool)

        def pairs():
            i = np.flatnonzero(buckets[:-1] == buckets[1:])
            step = 1
            while i.size:
                keep = ~crossed[i] | (blocks[i] != blocks[i + step])
                yield i[keep], i[keep] + step
                step += 1
                i = i[i + step < len(buckets)]
                i = i[buckets[i] == buckets[i + step]]

        yield from _padded(visit(columns, pairs))

    def _padded(rows: pa.Table):
        columns = [rows[f.name].cast(f.type) if f.name in rows.column_names else pa.nulls(rows.num_rows, f.type)
                   for f in fields]
        yield from pa.table(columns, schema=fields).to_batches(max_chunksize=20_000)

    return read


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Equal-length lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class Forest:
    """Joins rows into groups and keeps only the links that joined two of them, at
    most one fewer than there are rows, however many pairs match."""

    def __init__(self, rows: int):
        self.root, self.links = np.arange(rows), []

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        new = self.root[i] != self.root[j]
        if not new.any():
            return
        for a, b in zip(i[new].tolist(), j[new].tolist()):
            ra, rb = self._find(a), self._find(b)
            if ra != rb:
                self.root[max(ra, rb)] = min(ra, rb)
                self.links.append((a, b))
        while (self.root != (up := self.root[self.root])).any():
            self.root = up

    def _find(self, a: int) -> int:
        while self.root[a] != a:
            a = self.root[a]
        return a

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        links = np.array(self.links, dtype=np.int64).reshape(-1, 2)
        return links[:, 0], links[:, 1]
