"""Packing documents into training sequences as a cutting-stock problem.

Documents are tokenised once.  The histogram of their lengths, which stays small
however many there are, is what the driver sees.  Column generation finds
patterns, each a set of lengths that fills a sequence: a linear program says how
often to use each pattern, and its prices steer a knapsack towards a better one
until none is left.  The rounded patterns then go out to documents by their rank
within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import encode_words, id_type, model_file, send, slices
from chargeflow.session import run_folder

GRAINS = (16, 8, 4)  # lengths are planned in steps of this many tokens, finer ones for short documents
GAP = 0.002  # the plan is final when it is this close to the fewest sequences possible
PADDING = 0.01  # share of padding above which documents are cut into shorter pieces


def token_table(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n`` and ``ids`` of every document, written once to the shared folder.

    ``ids`` holds the token ids and ``end_id`` as little-endian integers of the smallest
    type that fits.  NULL and empty texts hold just the end id."""
    spark = docs.sparkSession
    content = send(spark, model_file("word_bpe_49k.json", tokenizer))

    def encode(batches):
        kind = id_type(content.value)
        for batch in batches:
            for part in slices(batch, 1):
                ids, bounds = encode_words(part.column(1), content.value)
                ids = np.insert(ids, bounds[1:], end_id).astype(kind)
                bounds = bounds + np.arange(len(bounds))
                packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((bounds * kind.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch([part.column(0), pa.array(np.diff(bounds)), packed],
                                      names=["doc_id", "n", "ids"])

    folder = run_folder(spark, "tokens")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id bigint, n bigint, ids binary").write.parquet(folder)
    return spark.read.parquet(folder)


def cuts(n: np.ndarray | int, size: int, longest: int) -> list[int]:
    """Piece lengths of a document of ``n`` tokens: full sequences, then for a remainder
    above ``longest`` halves, quarters and so on of a sequence, then what is left."""
    pieces, left = [size] * (n // size), n % size
    half = size // 2
    while half >= longest:
        if left >= half:
            pieces.append(half)
            left -= half
        half //= 2
    return pieces + [left] * (left > 0)


class PatternPlan:
    """Patterns for a histogram of piece lengths: ``patterns`` is a list of (copies,
    {length class: pieces}), a class being a length in steps of ``grain``, rounded up."""

    def __init__(self, counts: dict[int, int], size: int):
        used = sum(length * count for length, count in counts.items())
        for self.grain in GRAINS:
            units = Counter()
            for length, count in counts.items():
                units[-(-length // self.grain)] += count
            # Rounding lengths up to whole steps wastes room that no pattern can win back.
            if self.grain * sum(unit * count for unit, count in units.items()) <= used * (1 + PADDING - GAP):
                break
        self.patterns = _patterns(units, size // self.grain)
        self.sequences = sum(copies for copies, _ in self.patterns)
        self.padding = 1 - used / (self.sequences * size) if self.sequences else 0.0
        self.fewest = self.sequences * size - used < size  # no cut can save a sequence


def _patterns(demand: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Gilmore-Gomory column generation, rounded down, then best-fit for what is left."""
    sizes = np.array(sorted(demand), dtype=np.int64)
    wanted = np.array([demand[s] for s in sizes], dtype=float)
    if not len(sizes):
        return []
    columns = np.diag((room // sizes).astype(float))  # to begin with, each pattern holds one size
    inverse = np.diag(1 / np.diag(columns))
    use, bound = inverse @ wanted, 0.0
    fitting = np.searchsorted(sizes, np.arange(room + 1), side="right").tolist()
    while True:
        prices = inverse.sum(axis=0)  # every sequence costs 1
        column, value = _knapsack(sizes, prices, fitting)
        bound = max(bound, use.sum() / max(value, 1.0))  # no plan needs fewer sequences
        if use.sum() <= bound * (1 + GAP):
            break
        step = inverse @ column
        able = step > 1e-9
        ratio = np.where(able, use / np.where(able, step, 1), np.inf)
        out = int(np.argmin(ratio))
        use = np.maximum(use - ratio[out] * step, 0)
        use[out] = ratio[out]
        columns[:, out] = column
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    copies = np.floor(use + 1e-6).astype(np.int64)
    left = wanted.astype(np.int64)
    plan = []
    for k in np.flatnonzero(copies):
        fits = int(min(copies[k], *(left[columns[:, k] > 0] // columns[columns[:, k] > 0, k]).astype(int)))
        if fits:
            left = left - fits * columns[:, k].astype(np.int64)
            plan.append((fits, {int(s): int(c) for s, c in zip(sizes, columns[:, k]) if c}))
    return plan + _best_fit({int(s): int(n) for s, n in zip(sizes, left) if n}, room)


def _knapsack(sizes: np.ndarray, prices: np.ndarray, fitting: list[int]) -> tuple[np.ndarray, float]:
    """The most valuable pattern at these prices, by dynamic programming over the room;
    ``fitting[r]`` is how many of the sizes fit into room r."""
    best, pick = np.zeros(len(fitting)), [-1] * len(fitting)
    for space in range(1, len(fitting)):
        most = best[space - 1]
        if n := fitting[space]:
            value = best[space - sizes[:n]] + prices[:n]
            k = int(value.argmax())
            if value[k] > most + 1e-12:
                most, pick[space] = value[k], k
        best[space] = most
    column, space = np.zeros(len(sizes)), len(fitting) - 1
    while space > 0:
        if pick[space] < 0:
            space -= 1
        else:
            column[pick[space]] += 1
            space -= int(sizes[pick[space]])
    return column, float(best[-1])


def _best_fit(left: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Fills sequences one at a time, largest pieces first; there are at most a few per pattern."""
    plan = []
    while left:
        space, pattern = room, Counter()
        for size in sorted(left, reverse=True):
            take = min(left[size], space // size)
            if take:
                pattern[size] += take
                space -= take * size
        copies = min(left[s] // n for s, n in pattern.items())
        plan.append((copies, dict(pattern)))
        for s, n in pattern.items():
            left[s] -= copies * n
            if not left[s]:
                del left[s]
    return plan


def pack_documents(docs: DataFrame, size: int = 4096, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` (tokens within its document),
    ``ids_crc32``, ``doc_tokens``, and its place: ``sequence_id`` and ``offset``.

    ``size`` is a power of two.  Every token lies in exactly one piece, sequences
    hold at most ``size`` tokens without gaps, and documents stay whole unless they
    are longer than a sequence or whole ones would leave over 1 % padding and more
    sequences than their tokens need.  An empty table gives an empty result; other
    columns are ignored."""
    return _packed(token_table(docs, end_id, tokenizer), size, tokenizer)[0]


def training_sequences(docs: DataFrame, size: int = 4096, end_id: int = 2, pad_id: int = 0,
                       tokenizer: str | None = None) -> DataFrame:
    """One row per sequence, packed as by :func:`pack_documents`: ``sequence_id``, ``doc_ids`` (one
    for each piece in it, in order), ``ids`` and ``segments``.

    ``ids`` holds ``size`` token ids, filled up with ``pad_id``.  ``segments`` is its mask: 1 for
    tokens of the first piece, 2 for the second and so on, and 0 for padding, so that attention can be
    kept within a document and loss to real tokens."""
    tokens = token_table(docs, end_id, tokenizer)
    content = send(docs.sparkSession, model_file("word_bpe_49k.json", tokenizer))
    placed, longest = _packed(tokens, size, tokenizer)

    def cut(batches):
        kind = id_type(content.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_buffer(), kind)
                starts = np.cumsum([0, *cuts(len(ids), size, longest)]).tolist()
                rows += [(doc_id, a, ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "start", "ids"])

    parts = tokens.select("doc_id", "ids").mapInArrow(cut, "doc_id bigint, start bigint, ids binary")
    pieces = placed.select("doc_id", "start", "sequence_id", "offset").join(parts, ["doc_id", "start"])

    def fill(batches):
        kind = id_type(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids, segments = np.full((rows.num_rows, size), pad_id, np.int32), np.zeros((rows.num_rows, size), np.int32)
                for row, pieces in enumerate(rows.column("ids").to_pylist()):
                    said = np.frombuffer(b"".join(pieces), kind)
                    ids[row, :len(said)] = said
                    lengths = [len(p) // kind.itemsize for p in pieces]
                    segments[row, :len(said)] = np.repeat(np.arange(1, len(pieces) + 1), lengths)
                bounds = np.arange(rows.num_rows + 1, dtype=np.int32) * size
                lists = [pa.ListArray.from_arrays(bounds, x.ravel()) for x in (ids, segments)]
                yield pa.record_batch([*rows.columns[:2], *lists], names=["sequence_id", "doc_ids", "ids", "segments"])

    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most ``size`` tokens
    return pieces.groupBy("sequence_id").agg(in_order.alias("parts")) \
        .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.ids").alias("ids")) \
        .mapInArrow(fill, "sequence_id bigint, doc_ids array<bigint>, ids array<int>, segments array<int>")


def _packed(tokens: DataFrame, size: int, tokenizer: str | None) -> tuple[DataFrame, int]:
    """The placed pieces, and above which length the rest of a document is cut."""
    content = send(tokens.sparkSession, model_file("word_bpe_49k.json", tokenizer))
    lengths = tokens.groupBy(F.expr(f"n div {size}").alias("full"), (F.col("n") % size).alias("rest")).count()
    lengths = lengths.groupBy("rest").agg(F.sum("count").alias("docs"), F.sum(F.expr("full * count")).alias("full"))
    rows = lengths.collect()  # at most ``size`` rows
    longest = size
    while True:
        counts = Counter({size: sum(r["full"] for r in rows)})
        for r in rows:
            for piece in cuts(r["rest"], size, longest):
                counts[piece] += r["docs"]
        plan = PatternPlan({k: v for k, v in counts.items() if v}, size)
        if plan.padding <= PADDING or plan.fewest or longest <= 256:
            break
        longest //= 2
    pieces = _pieces(tokens, content, size, longest)
    return _placed(pieces, plan), longest


def _pieces(tokens: DataFrame, content, size: int, longest: int) -> DataFrame:
    def cut(batches):
        kind = id_type(content.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, at = np.frombuffer(ids.as_buffer(), kind).astype("<u4"), 0
                for length in cuts(len(ids), size, longest):
                    rows.append((doc_id, at, length, zlib.crc32(ids[at:at + length]), len(ids)))
                    at += length
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return tokens.select("doc_id", "ids").mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint").checkpoint()


def _placed(pieces: DataFrame, plan: PatternPlan) -> DataFrame:
    """Pieces of each length class, ranked, take the class's places in the patterns in turn."""
    spark = pieces.sparkSession
    places, used, first = [], Counter(), 0
    for copies, pattern in plan.patterns:
        slot = 0
        for unit, count in pattern.items():
            places.append((unit, used[unit], used[unit] + copies * count, count, first, slot))
            used[unit] += copies * count
            slot += count
        first += copies
    places = spark.createDataFrame(places, "unit bigint, low bigint, high bigint, per bigint, first bigint, slot bigint")
    # A class may hold most pieces: ranks are counted in slices of it, then shifted.
    slices_ = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = pieces.withColumn("unit", F.ceil(F.col("length") / plan.grain)) \
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices_)))
    before = Window.partitionBy("unit").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sliced.groupBy("unit", "slice").count().select(
        "unit", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("unit", "slice").orderBy("doc_id", "start")
    ranked = sliced.withColumn("rank", F.row_number().over(within) - 1).join(shifts, ["unit", "slice"]) \
        .withColumn("rank", F.col("rank") + F.col("shift"))
    # The plan has at most a few places for each class of lengths.
    placed = ranked.join(F.broadcast(places), "unit").where("rank >= low and rank < high")
    at = F.col("rank") - F.col("low")
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor(at / F.col("per"))) \
        .withColumn("slot", F.col("slot") + at % F.col("per"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
