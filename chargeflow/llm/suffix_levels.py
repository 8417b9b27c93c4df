"""Removing long repeated passages with a logarithmic family of suffix arrays.

Only some suffixes are indexed.  Every window of ``match_bytes`` bytes is filed under
the smallest hash of the short strings in it, so equal windows meet under one key,
and neighbouring windows with the same key form one entry, about one per 80 bytes.
The sorted keys of a batch's entries are its sparse suffix array.  Arrays form levels: a new
batch is scanned against all stored ones and merged with those of its size, so n batches
leave about log2(n) levels.  These tell which entries share a key with others; only such
entries are looked at further.  Those whose text matches only in part are compared window by
window.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.columns import unused
from chargeflow.llm.vocabulary import slices
from chargeflow.session import run_folder

SEED_BYTES = 48  # length of the short strings whose hashes become keys; shorter ones make fewer entries
STRETCH = 1 << 18  # bytes hashed at once; a worker holds some 100 bytes for each
KEY_ENTRIES = 8_000  # entries of a key whose windows one task compares; larger keys get more tasks
COMMON_SHARE = 0.001  # of all entries: keys and texts above it are counted apart
ENTRY = "key bigint, context bigint, doc_id bigint, first bigint, last bigint, loops boolean"


class WindowHasher:
    """Hashes of any substring of a text in constant time, from running sums modulo 2**64."""

    def __init__(self, seed: int = 3):
        base = 0x9E3779B97F4A7C15
        self.bytes = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = self._powers(base)
        self.down = self._powers(pow(base, -1, 1 << 64))

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        steps = np.full(STRETCH + 1, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    def sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[text] * self.up[:len(text)])])

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def text_entries(text: bytes, match_bytes: int, hasher: WindowHasher) -> tuple[np.ndarray, ...]:
    """Entries of one text: key, hash of all text its windows cover, first and last window
    start, and whether the text around it repeats itself within an entry's length."""
    most = match_bytes - SEED_BYTES + 1  # windows in an entry: fewer than a window has bytes
    parts = []
    for at in range(0, max(len(text) - match_bytes + 1, 0), STRETCH - match_bytes + 1):
        piece = np.frombuffer(text, np.uint8, min(STRETCH, len(text) - at), at)
        sums, starts = hasher.sums(piece), np.arange(len(piece) - SEED_BYTES + 1)
        seeds = hasher.of(sums, starts, starts + SEED_BYTES)
        keys = _least(seeds, most)
        change = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(change)
        if (np.diff(np.append(first, len(keys))) > most).any():  # only where seeds repeat
            run = np.maximum.accumulate(np.where(change, np.arange(len(keys)), 0))
            first = np.flatnonzero((np.arange(len(keys)) - run) % most == 0)
        last = np.append(first[1:], len(keys)) - 1
        context = hasher.of(sums, first, last + match_bytes) + (last - first).astype(np.uint64)
        parts.append((keys[first], context, first + at, last + at, _loops(seeds, most)[first // SEED_BYTES]))
    return tuple(np.concatenate(c) for c in zip(*parts)) if parts else tuple(
        np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))


def _loops(seeds: np.ndarray, most: int) -> np.ndarray:
    """For each stretch of SEED_BYTES starts, whether a seed near it recurs within ``most``.

    Two equal windows that close together make every seed of the first recur, so
    looking at one seed in SEED_BYTES is enough."""
    padded = np.concatenate([seeds, np.arange(most, dtype=np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, most)[:len(seeds):SEED_BYTES]
    recurs = (ahead[:, 1:] == ahead[:, :1]).any(axis=1)
    reach = -(-2 * most // SEED_BYTES)
    for _ in range(reach if recurs.any() else 0):
        recurs[:-1] |= recurs[1:]
    return recurs


class SuffixLevels:
    """The family: ``add`` takes a batch's entries, ``repeated`` gives those that may repeat."""

    def __init__(self, spark):
        self.spark = spark
        self.batches: list[DataFrame] = []  # entries as they came
        self.levels: list[tuple[int, DataFrame]] = []  # number of batches, and their array: the largest level first

    def add(self, entries: DataFrame) -> None:
        """Scan a batch against every stored level, and merge it with those no larger than itself.

        One pass over the sorted keys does both.  An array has each key of its batches once: ``own`` counts
        its entries there, ``near`` those in all batches up to the newest of the array."""
        self.batches.append(self._store(entries))
        size, merged = 1, []
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        parts = [self.batches[-1].select("key", one.alias("own"), one.alias("near")),
                 *(array.select("key", "own", F.col("own").alias("near")) for array in merged),
                 *(array.select("key", none.alias("own"), F.col("own").alias("near")) for _, array in self.levels)]
        array = reduce(DataFrame.unionAll, parts).groupBy("key").agg(F.sum("own").alias("own"), F.sum("near").alias("near"))
        self.levels.append((size, self._store(array.where("own > 0").sortWithinPartitions("key"))))

    def _store(self, rows: DataFrame) -> DataFrame:
        folder = run_folder(self.spark, "suffix-level")
        rows.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def repeated(self) -> DataFrame:
        """Entries that may repeat, their key being there more than once: ``alike`` counts
        entries with the same text, ``near`` those with the same key, and ``shown`` marks
        one of those alike."""
        entries = reduce(DataFrame.unionAll, self.batches)
        arrays = reduce(DataFrame.unionAll, (array for _, array in self.levels))
        # The newest array with a key has seen all its entries.
        near = self._store(arrays.where("near > 1").groupBy("key").agg(F.max("near").alias("near")))
        # Keys and texts with a large share of all entries are counted with partial sums; a join or window would
        # bring each of them into one task.  There are at most 1 / COMMON_SHARE of either.
        many = COMMON_SHARE * (arrays.agg(F.sum("own")).first()[0] or 0)
        common_keys = F.broadcast(near.where(F.col("near") > many))
        rare = entries.join(common_keys, "key", "left_anti").join(near, "key", "left").fillna(1, ["near"])
        common = entries.join(common_keys, "key")
        texts = common.groupBy("key", "context").agg(F.count(F.lit(1)).alias("alike"), F.min(F.struct("doc_id", "first")).alias("earliest"))
        common = common.join(F.broadcast(texts.where(F.col("alike") > many)), ["key", "context"], "left")
        shown = F.struct("doc_id", "first") == F.col("earliest")
        # Each part is counted by text before the union, so that rare keys are shuffled once.
        return self._by_text(rare).unionByName(self._by_text(common.where("alike is null").drop("earliest"))) \
            .unionByName(common.where("alike is not null").withColumn("shown", shown).drop("earliest"))

    @staticmethod
    def _by_text(entries: DataFrame) -> DataFrame:
        text = Window.partitionBy("key", "context")
        return entries.where("near > 1 or loops").withColumn("alike", F.count(F.lit(1)).over(text)) \
            .withColumn("shown", F.row_number().over(text.orderBy("doc_id", "first")) == 1)


def repeated_spans(docs: DataFrame, match_bytes: int = 200, batches: int = 3) -> DataFrame:
    """``(doc_id, spans)`` for documents with repeats: byte ranges (start, end, first) that
    strings of ``match_bytes`` bytes cover which also start elsewhere in any text.  ``first``
    marks where such strings stand for the first time, by ``doc_id`` and place."""
    spark = docs.sparkSession
    long_texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")) \
        .where(F.octet_length("text") >= match_bytes)

    def index(batches_):
        hasher = WindowHasher()
        for batch in batches_:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = [text_entries(t.as_py(), match_bytes, hasher) for t in some.column(1)]
                key, context, first, last, loops = (np.concatenate(c) for c in zip(*found))
                ids = np.repeat(some.column(0).to_numpy(), [len(f[0]) for f in found])
                yield pa.record_batch([key.view(np.int64), context.view(np.int64), ids, first, last, loops],
                                      names=["key", "context", "doc_id", "first", "last", "loops"])

    family = SuffixLevels(spark)
    for number in range(batches):
        batch = long_texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number)
        family.add(batch.mapInArrow(index, ENTRY))
    folder = run_folder(spark, "repeats")
    family.repeated().write.parquet(folder)
    found = spark.read.parquet(folder)
    compared = F.expr("shown and (alike < near or loops)")
    whole = found.where("alike > 1").select("doc_id", F.col("first").alias("low"), F.col("last").alias("high"),
                                            F.expr("if(shown and (alike < near or loops), null, shown)").alias("new"))
    # Of an entry that is also compared, only the comparison tells which windows are new.
    partly = _partly_repeated(docs, found.where(compared), match_bytes)
    covered = F.struct(F.col("low").alias("start"), (F.col("high") + match_bytes).alias("end"), F.col("new").alias("first"))
    return whole.unionAll(partly).groupBy("doc_id").agg(F.collect_list(covered).alias("spans"))


def _partly_repeated(docs: DataFrame, entries: DataFrame, match_bytes: int) -> DataFrame:
    """The first and last repeated window of each entry that has one, apart for windows that
    stand there for the first time (``new``) and others.  An entry has fewer windows than
    a window has bytes, so all bytes between the two are covered."""
    shares = F.ceil(F.col("near") / KEY_ENTRIES).cast("int")
    wanted = entries.groupBy("doc_id").agg(F.collect_list(F.struct(
        "key", "first", "last", shares.alias("shares"), (F.col("alike") > 1).alias("copied"))).alias("entries"))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 1):
                part = part.filter(part.column(2).is_valid())
                rows = [(e["key"], doc_id, e["first"], e["shares"], e["copied"], text[e["first"]:e["last"] + match_bytes])
                        for doc_id, text, some in zip(*(c.to_pylist() for c in part.columns)) for e in some]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                          names=["key", "doc_id", "first", "shares", "copied", "text"])

    # A left join of unfiltered texts, like the one that cuts the repeats out: Spark then shuffles the texts once for both.
    text = F.when(F.col("entries").isNotNull(), F.col("text").cast("binary"))
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left") \
        .select(F.col("doc_id").cast("long"), text.alias("text"), "entries") \
        .mapInArrow(cut, "key bigint, doc_id bigint, first bigint, shares bigint, copied boolean, text binary")
    # Each task of a large key reads all its entries and keeps a share of their windows.
    dealt = texts.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares").cast("int") - 1))) \
        .select(F.xxhash64("key", "share").alias("group"), "share", "shares", "doc_id", "first",
                F.col("copied").cast("int"), "text")
    compared = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        _window_comparer(match_bytes), "doc_id bigint, entry bigint, low bigint, high bigint, new boolean")
    return compared.groupBy("doc_id", "entry", "new").agg(F.min("low").alias("low"), F.max("high").alias("high")) \
        .select("doc_id", "low", "high", "new")


def _window_comparer(match_bytes: int):
    def windows(part: pa.RecordBatch, hasher: WindowHasher) -> np.ndarray:
        """Group, hash, document and start of every window in this task's share, then its entry
        and whether that has copies."""
        group, share, shares, doc, entry, copied = (part.column(k).to_numpy() for k in range(6))
        sizes = pc.binary_length(part.column(6)).to_numpy().astype(np.int64)
        text = np.frombuffer(b"".join(part.column(6).to_pylist()), np.uint8)
        counts = sizes - match_bytes + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = start + np.repeat(np.cumsum(sizes) - sizes, counts)
        code = hasher.of(hasher.sums(text), at, at + match_bytes)
        mine = code % shares[row].astype(np.uint64) == share[row].astype(np.uint64)
        row = row[mine]
        return np.stack([group[row], code[mine].view(np.int64), doc[row], entry[row] + start[mine], entry[row], copied[row]])

    def repeated(held: np.ndarray) -> pa.RecordBatch:
        held = held[:, np.lexsort(held[3::-1])]
        again = np.append(False, (held[:2, 1:] == held[:2, :-1]).all(axis=0))  # the same text as the window before
        found = again | np.append(again[1:], False) | (held[5] > 0)
        _, _, doc, start, entry, _ = held[:, found]
        new = ~again[found]
        order = np.lexsort((start, new, entry, doc))
        doc, start, entry, new = doc[order], start[order], entry[order], new[order]
        change = (np.diff(doc, prepend=-1) != 0) | (np.diff(entry, prepend=-1) != 0) | np.append(True, new[1:] != new[:-1])[:len(new)]
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(doc))[:len(first)] - 1
        return pa.record_batch([doc[first], entry[first], start[first], start[last], pa.array(new[first])],
                               names=["doc_id", "entry", "low", "high", "new"])

    def compare(batches):
        hasher, held = WindowHasher(), np.zeros((6, 0), np.int64)
        for batch in batches:
            for part in slices(batch, 6, STRETCH // 2):
                held = np.concatenate([held, windows(part, hasher)], axis=1)
                if held.shape[1]:
                    open_ = int(np.argmax(held[0] == held[0, -1]))  # the last group may go on
                    if open_:
                        yield repeated(held[:, :open_])
                        held = held[:, open_:]
        if held.shape[1]:
            yield repeated(held)

    return compare


CUT = "struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>"


def _covered(size: int, spans: list[dict]) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes some span covers."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, [s["start"] for s in spans], 1)
    np.add.at(depth, [s["end"] for s in spans], -1)
    return np.cumsum(depth)[:-1] > 0


def _loop_starts(text: bytes, spans: list[dict], match_bytes: int) -> list[dict]:
    """Strings that stand for the first time and start again before they end, as in a row of equal words."""
    starts = {s["end"] - match_bytes for s in spans if s["first"]}
    return [{"start": a, "end": a + match_bytes} for a in starts
            if text.find(text[a:a + match_bytes], a + 1, a + 2 * match_bytes - 1) >= 0]


def _cut_out(text: bytes, spans: list[dict] | None, match_bytes: int, keep_first: bool, whole_characters: bool) -> dict:
    if not spans:
        return {"kept": text, "removed": []}
    if keep_first:
        gone = _covered(len(text), [s for s in spans if s["first"] is False])
        gone &= ~_covered(len(text), _loop_starts(text, spans, match_bytes))
    else:
        gone = _covered(len(text), spans)
    rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
    if whole_characters:
        rest = rest.decode(errors="ignore").encode()
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    return {"kept": rest, "removed": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]}


def remove_repeats(docs: DataFrame, match_bytes: int = 200, out_col: str = "cut",
                   whole_characters: bool = False, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``out_col``: ``kept``, the bytes that stay, and ``removed``, the maximal
    byte ranges taken out.

    A byte goes if a string of ``match_bytes`` bytes around it also starts anywhere
    else, in any text; strings are judged on the input.  With ``keep_first`` it goes
    only if such a string stood before, by ``doc_id`` and place; of text that repeats itself without a
    break, one string stays.  NULL texts count as empty,
    shorter texts stay whole.  ``doc_id`` is unique.  A column named ``out_col`` is replaced;
    others stay.  ``whole_characters`` also drops what is left of a character cut in two."""
    of = unused("repeats", docs)
    spans = repeated_spans(docs, match_bytes).select(F.struct("doc_id", "spans").alias(of))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    kind = pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_cut_out(t.as_py(), s.as_py(), match_bytes, keep_first, whole_characters) for t, s in zip(texts, spans)), kind)

    return docs.join(spans, docs["doc_id"] == F.col(f"{of}.doc_id"), "left") \
        .withColumn(out_col, F.arrow_udf(cut_out, CUT)(text, F.col(f"{of}.spans"))).drop(of)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and ranges removed, and a digest of what stays."""
    cut = remove_repeats(docs.select("doc_id", "text")).select("doc_id", "cut.*")
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + taken).alias("n_bytes"), taken.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
