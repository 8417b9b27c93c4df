"""Nearest neighbours through learned partitions.

A bounded sample's neighbour graph is cut into balanced parts, and a small
classifier learns in which parts a vector's neighbours lie.  Every row goes to its
most probable part.  A query is sent to its most probable parts, as many as the
sample shows are needed, and ranked there by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.vectors import cosines, matrix, usable


@dataclass
class PartitionModel:
    """Routes vectors: ``weights`` scores parts, ``probes`` is how many a query visits."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(_features(vectors) @ self.weights), axis=1, kind="stable")


def _features(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.concatenate([unit, np.ones((len(unit), 1))], axis=1)


def learn_partitions(sample: np.ndarray, parts: int, recall: float, neighbours: int = 10) -> PartitionModel:
    """Cut the sample's neighbour graph, fit the classifier, and choose the probes that
    find the share ``recall`` of held-out rows' neighbours."""
    unit = _features(sample)[:, :-1]
    near = np.empty((len(unit), min(neighbours, max(1, len(unit) - 1))), np.int64)
    for at in range(0, len(unit), 1024):
        close = unit[at:at + 1024] @ unit.T
        close[np.arange(len(close)), at + np.arange(len(close))] = -2
        near[at:at + 1024] = np.argpartition(-close, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    part = np.zeros(len(unit), np.int64)
    for _ in range(parts.bit_length() - 1):  # every part is halved in turn
        part = 2 * part + _halves(part, near)
    wanted = np.zeros((len(unit), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(unit)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    fit = np.arange(len(unit)) % 5 > 0
    model = PartitionModel(_fit(_features(sample[fit]), wanted[fit]), parts)
    order = model.ranked(sample)
    held = order[~fit] if (~fit).any() else order
    homes = order[:, 0][near[~fit] if (~fit).any() else near]
    rank = np.argmax(held[:, None, :] == homes[:, :, None], axis=2)
    model.probes = int(np.quantile(rank, recall, method="higher")) + 1
    return model


def _halves(part: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Which half of its part each row falls in: the slowest-mixing direction of the
    neighbour graph within the part, cut at the median."""
    value, same = np.random.default_rng(1).normal(size=len(part)), part[near] == part[:, None]
    for _ in range(60):
        value = value + (value[near] * same).sum(axis=1) / np.maximum(same.sum(axis=1), 1)
        for p in np.unique(part):
            value[part == p] -= value[part == p].mean()
        value /= np.abs(value).max() + 1e-300
    upper = np.zeros(len(part), np.int64)
    for p in np.unique(part):
        rows = np.flatnonzero(part == p)
        upper[rows[np.argsort(value[rows], kind="stable")[len(rows) // 2:]]] = 1
    return upper


def _fit(features: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Softmax regression on shares of neighbours, by Adam."""
    weights = np.zeros((features.shape[1], wanted.shape[1]))
    mean, square = weights.copy(), weights.copy()
    for step in range(1, steps + 1):
        score = features @ weights
        share = np.exp(score - score.max(axis=1, keepdims=True))
        slope = features.T @ (share / share.sum(axis=1, keepdims=True) - wanted) / len(features)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, parts: int = 16, sample_rows: int = 8192,
                    recall: float = 0.97, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest rows found for each query row of ``vectors(vec_id, embedding)``:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision.

    Ties go to the smaller id; a query is never its own neighbour.  Vectors without a
    direction take no part.  ``parts`` is a power of two; the model is fitted on
    ``sample_rows`` rows at most, and every row is indexed.  Parts are searched in
    blocks of about ``block_rows`` rows, so a part may hold any share of the rows."""
    spark = vectors.sparkSession
    rows = usable(vectors.select("vec_id", "embedding", is_query.alias("asks")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    model = learn_partitions(matrix(sample["embedding"]), parts, recall)

    def route(batches):
        for batch in batches:
            order = model.ranked(matrix(batch.column("embedding")))[:, :model.probes].astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(0, order.size + 1, model.probes, dtype=np.int32),
                                             pa.array(order.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "parts"])

    kind = dict(rows.dtypes)["embedding"]
    routed = rows.mapInArrow(route, f"vec_id bigint, embedding {kind}, asks boolean, parts array<int>").checkpoint()
    stored = routed.select("vec_id", "embedding", F.lit(False).alias("asks"), F.col("parts")[0].alias("part"))
    held = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}  # one row per part
    # Where the chosen parts hold fewer than k other vectors, the query visits all parts.
    sizes, every = F.array(*(F.lit(held.get(p, 0)).cast("long") for p in range(parts))), F.array(*map(F.lit, range(parts)))
    reached = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.get(sizes, p))
    asked = routed.where("asks").select("vec_id", "embedding", "asks", F.explode(
        F.when(reached > k, F.col("parts")).otherwise(every)).alias("part"))
    asking = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    blocks = {asks: {p: -(-n // block_rows) for p, n in rows.items()} for asks, rows in ((False, held), (True, asking))}
    counts = [(p, blocks[False].get(p, 0), blocks[True].get(p, 0)) for p in range(parts)]
    counts = F.broadcast(spark.createDataFrame(counts, "part int, stored int, asked int"))  # one row per part
    both = stored.unionAll(asked).join(counts, "part").where("stored > 0 and asked > 0")
    # Each block of stored rows meets each block of queries of its part in a task of its own.
    own, others = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("asked", "stored"), ("stored", "asked")))
    own = F.pmod(F.xxhash64("vec_id"), own)
    both = both.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    low, high = F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")), F.when(
        F.col("asks"), F.col("own")).otherwise(F.col("other"))
    tasks = both.select("part", low.alias("stored"), high.alias("asked"), "vec_id", "embedding", "asks")

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, all_rows = table["vec_id"].to_numpy(), matrix(table["embedding"])
        order = np.argsort(ids[~asks], kind="stable")
        stored_ids, stored_rows = ids[~asks][order], all_rows[~asks][order]
        unit = stored_rows / np.linalg.norm(stored_rows, axis=1, keepdims=True)
        found = []
        for query, row in zip(ids[asks].tolist(), all_rows[asks]):
            close = unit @ (row / np.linalg.norm(row))
            close[stored_ids == query] = -np.inf
            least = np.partition(close, -k)[-k] if len(close) > k else -2.0
            best = np.flatnonzero(close >= max(least - 1e-9, -2.0))  # rounding must not settle ties
            score = cosines(stored_rows[best], np.broadcast_to(row, (len(best), len(row))))
            for b in np.argsort(-score, kind="stable")[:k].tolist():
                found.append((query, int(stored_ids[best[b]]), float(score[b])))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    found = tasks.groupBy("part", "stored", "asked").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
