"""SimHash near-duplicates found through per-segment bit counts.

Two fingerprints that differ in d bits have segment bit counts at Manhattan
distance d or less.  A fingerprint is therefore mapped to the bit counts of its
32 two-bit segments, a point on a small grid.  Points within Manhattan distance
d differ in at most d of a few coordinate groups, so they share a grid cell over
all the other groups.  Rows meet by cell; the Manhattan distance of their bytes' bit
counts, a lower bound too, drops most meetings, and an exact bit comparison settles the rest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.groups import Forest, compare_in_buckets
from chargeflow.operators.components import connected_components

HASH_SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555  # the low bit of each two-bit segment


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed long.

    A-Z are lower-cased, words are split at ASCII white space, and each run of
    ``shingle_words`` words votes on 64 bits with its XXH64 hash.  Texts with fewer
    words vote once, with all of them; NULL and empty texts give 0."""

    def run(batches):
        for batch in batches:
            prints = [_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint bigint")


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), HASH_SEED) for r in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def grid_cells(fingerprint: Column, max_bits: int) -> Column:
    """The grid cells of a fingerprint: one for each choice of all but ``max_bits`` of
    ``max_bits + 3`` groups of segments, holding those segments' bit counts."""
    high, low = F.shiftrightunsigned(fingerprint, 1), F.lit(LOW_BITS)  # both bits set: 2; one: 1
    counts = F.shiftleft(fingerprint.bitwiseAND(high).bitwiseAND(low), 1) \
        .bitwiseOR(fingerprint.bitwiseXOR(high).bitwiseAND(low))
    groups = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    cells = []
    for number, chosen in enumerate(combinations(groups, 3)):
        mask = sum(3 << (2 * int(s)) for g in chosen for s in g)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        cells.append(F.xxhash64(F.lit(number), counts.bitwiseAND(F.lit(signed))))
    return F.array(*cells)


def byte_counts(prints: np.ndarray) -> np.ndarray:
    """The number of set bits in each of the eight bytes of every fingerprint."""
    return np.bitwise_count(np.ascontiguousarray(prints).view(np.uint8)).reshape(-1, 8).astype(np.int8)


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                       text_col: str = "text", block_rows: int = 20_000) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own included.
    Equal fingerprints are compared once, through their smallest id.  Ids must not
    be NULL; an empty table gives an empty result; other columns are ignored."""
    prints = simhash_fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    cells = distinct.select(F.explode(grid_cells(F.col("fingerprint"), max_bits)).alias("bucket"),
                            "fingerprint", "first")

    def visit(rows, pairs):
        prints, forest = rows["fingerprint"].view(np.uint64), Forest(len(rows["first"]))
        counts = byte_counts(prints)
        for i, j in pairs():
            close = np.abs(counts[i] - counts[j]).sum(axis=1) <= max_bits
            i, j = i[close], j[close]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
            forest.join(i[near], j[near])
        i, j = forest.ends()
        return pa.table({"src": rows["first"][i], "dst": rows["first"][j]})

    links = compare_in_buckets(cells, visit, "src bigint, dst bigint", block_rows)
    found = connected_components(links)
    groups = distinct.join(found, distinct["first"] == found["id"], "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
