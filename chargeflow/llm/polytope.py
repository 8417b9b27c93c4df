"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the
signed axis it then lies closest to.  A table joins two such hashes, and a vector
also looks into the buckets of the runner-up axes.  Pairs that meet in a bucket are
checked with their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.groups import Forest, compare_in_buckets
from chargeflow.llm.vectors import cosines, matrix, usable
from chargeflow.operators.components import connected_components

PROBES = 3  # buckets a vector looks into per table: its own and two runner-ups


def polytope_codes(vectors: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """For each vector and table, its own bucket and the ``PROBES - 1`` next best."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, size))
    codes = np.empty((len(vectors), tables, PROBES), np.int32)
    rows = np.arange(len(vectors))
    for t in range(tables):
        best, next_, loss = [], [], []
        for flips in signs[t]:
            x = padded
            for s in flips:
                x = hadamard(x * s)
            x = np.concatenate([x, -x], axis=1)
            top = np.argpartition(-x, 1, axis=1)[:, :2]
            swap = x[rows, top[:, 0]] < x[rows, top[:, 1]]
            top[swap] = top[swap, ::-1]
            best.append(top[:, 0])
            next_.append(top[:, 1])
        for p, (a, b) in enumerate(((best[0], best[1]), (next_[0], best[1]), (best[0], next_[1]))):
            codes[:, t, p] = a * 2 * size + b
    return codes


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, size // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, size) / np.sqrt(size)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, tables: int = 6,
                           block_rows: int = 4096) -> DataFrame:
    """One row per row of ``vectors(vec_id, embedding, label)``: ``vec_id``, ``n_links``,
    ``component_id`` and ``kept``.

    Vectors of one label are linked from ``least_cosine`` on.  ``n_links`` counts the
    linked rows, ``component_id`` is the smallest id links lead to, and ``kept`` marks
    it.  Vectors without a direction, and rows without a label, link with nothing.
    Equal vectors are hashed once.  Ids must be unique and not NULL."""
    vectors = vectors.select("vec_id", "embedding", "label")
    distinct = usable(vectors.where("label is not null")).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    def hashed(batches):
        for batch in batches:
            codes = polytope_codes(matrix(batch.column("embedding")), tables)
            flat = pa.array(codes.reshape(-1))
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, tables * PROBES, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    coded = distinct.mapInArrow(hashed, ", ".join(f"{c} {t}" for c, t in distinct.dtypes) + ", codes array<int>")
    entries = coded.select("*", F.posexplode("codes").alias("place", "code")).select(
        F.xxhash64("label", F.floor(F.col("place") / PROBES), "code").alias("bucket"),
        "place", "first", "copies", "embedding", "codes")

    def visit(rows, pairs):
        ids, copies, codes = rows["first"], rows["copies"], rows["codes"].reshape(len(rows["first"]), tables, PROBES)
        vectors, own = rows["embedding"].astype(np.float64), rows["place"] % PROBES == 0
        table = (rows["place"] // PROBES).astype(np.int64)
        code = codes.reshape(len(ids), -1)[np.arange(len(ids)), rows["place"]]
        forest, links = Forest(len(ids)), np.zeros(len(ids), np.int64)
        for i, j in pairs():
            meets = own[i] | own[j]
            i, j = i[meets], j[meets]
            near = cosines(vectors[i], vectors[j]) >= least_cosine
            i, j = i[near], j[near]
            first = _first_meeting(codes[i], codes[j]) == table[i] * (1 << 32) + code[i]
            i, j = i[first], j[first]  # a pair counts in one bucket only
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            forest.join(i, j)
        i, j = forest.ends()
        some = np.flatnonzero(links)
        return pa.table({
            "src": np.concatenate([ids[i], ids[some]]), "links": np.concatenate([np.zeros(len(i), np.int64), links[some]]),
            "dst": pa.array(np.concatenate([ids[j], ids[some]]), mask=np.arange(len(i) + len(some)) >= len(i))})

    found = compare_in_buckets(entries, visit, "src bigint, dst bigint, links bigint", block_rows).checkpoint()
    links = found.groupBy("src").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("dst is not null").select("src", "dst"))
    known = distinct.join(links, distinct["first"] == links["src"], "left") \
        .join(groups, distinct["first"] == groups["id"], "left").select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first").alias("component_id"))
    own = F.coalesce("component_id", "vec_id")
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first table, and the smallest code in it, where one vector's own bucket is
    among the other's probes; as ``table * 2**32 + code``."""
    none = np.int64(1) << 62
    a, b = a.astype(np.int64), b.astype(np.int64)
    own_a, own_b = a[:, :, 0], b[:, :, 0]
    met = np.minimum(np.where((own_a[:, :, None] == b).any(axis=2), own_a, none),
                     np.where((own_b[:, :, None] == a).any(axis=2), own_b, none))
    table = np.argmax(met < none, axis=1)
    return table * (1 << 32) + met[np.arange(len(met)), table]
