"""Document quality by a vote of the most similar labelled documents.

A text becomes a latent-semantic vector: its words, their shapes (which kinds of
characters they string together) and how often words repeat at once, weighted by how rare they are in the corpus, on
the main axes of a labelled sample.  The sample's vectors are broadcast; every
document is compared with all of them, and the nearest vote with their similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import slices

TERMS = 1 << 12  # words and shapes are hashed to this many terms
LABELLED = 4_000  # labelled documents the model is fitted on, at most
AXES = 64
ROWS = 1_000  # texts counted at once
BLOCK = 64  # texts turned into vectors at once
VOTERS = 25
THRESHOLD = 0.7

_KINDS = ((re.compile(r"[^\W\d_a-z]+"), "A"), (re.compile(r"[a-z]+"), "a"), (re.compile(r"\d+"), "0"))

_REPEATS = np.array([zlib.crc32(b"repeats %d" % eighths) % TERMS for eighths in range(9)])


@lru_cache(maxsize=1 << 16)
def _term(word: str) -> tuple[int, int]:
    shape = word
    for kind, mark in _KINDS:
        shape = kind.sub(mark, shape)
    shape = "".join(dict.fromkeys(shape))  # each kind once, so that long codes are alike
    return zlib.crc32(word.lower().encode()) % TERMS, zlib.crc32(b"shape " + shape.encode()) % TERMS


def _parts(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batch, text_column):
        yield from (part.slice(at, ROWS) for at in range(0, part.num_rows, ROWS))


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each text: row, term and count, sorted by row."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    terms = np.array([_term(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.int64).reshape(-1, 2)
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    word = coded.indices.to_numpy()
    said = coded.dictionary.to_numpy(zero_copy_only=False) != ""  # white space at an end leaves an empty word
    row, word = row[said[word]], word[said[word]]
    used = terms[word] + row[:, None] * TERMS
    counts = np.bincount(used.ravel(), minlength=1)
    counts = np.concatenate([counts, np.zeros(len(texts) * TERMS - len(counts), np.int64)])
    again = row[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])]
    length, repeats = np.bincount(row, minlength=len(texts)), np.bincount(again, minlength=len(texts))
    some = np.flatnonzero(repeats)  # a word said twice in a row: a term for how often, as heavy as the text is long
    counts[some * TERMS + _REPEATS[-(-8 * repeats[some] // length[some])]] += length[some]
    cells = np.flatnonzero(counts)
    return cells // TERMS, cells % TERMS, counts[cells]


@dataclass
class QualityModel:
    """``rarity`` weighs terms, ``axes`` maps them to vectors, and ``voters`` are the
    labelled documents' unit vectors with their ``labels``."""

    rarity: np.ndarray
    axes: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    def vectors(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
        """Unit vectors of ``rows`` texts; zero for those without words."""
        out = np.zeros((rows, self.axes.shape[1]), np.float32)
        weight = ((1 + np.log(count)) * self.rarity[term]).astype(np.float32)
        bounds = np.searchsorted(row, np.arange(0, rows + BLOCK, BLOCK))
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                first = np.flatnonzero(np.diff(row[a:b], prepend=-1))
                out[row[a + first]] = np.add.reduceat(self.axes[term[a:b]] * weight[a:b, None], first, axis=0)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of good labels among each vector's nearest voters:
        all that are at least as near as the one in place ``VOTERS``, ties included."""
        share = np.empty(len(vectors))
        for at in range(0, len(vectors), 512):
            near = np.maximum(vectors[at:at + 512] @ self.voters.T, 0)
            place = max(near.shape[1] - VOTERS, 0)
            least = np.partition(near, place, axis=1)[:, place, None]
            weight = np.where(near >= least, near, 0) ** 2
            weight = weight * weight + (near >= least) * np.float32(1e-9)
            share[at:at + 512] = weight @ self.labels / weight.sum(axis=1)
        return np.clip(share, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel | None:
    """Fit on at most ``LABELLED`` documents of ``labels(doc_id, quality)`` whose ``doc_id``
    satisfies ``usable``.  How rare terms are is counted over all of ``docs``.

    Returns None if no labelled document is there."""

    def document_counts(batches):
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for part in _parts(batch, 0):
                seen[:TERMS] += np.bincount(term_counts(part.column(0))[1], minlength=TERMS)
                seen[TERMS] += part.num_rows
        yield pa.record_batch([np.arange(TERMS + 1), seen], names=["term", "docs"])

    counted = docs.select("text").mapInArrow(document_counts, "term bigint, docs bigint")
    rows = counted.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()  # one row per term
    seen = np.zeros(TERMS + 1)
    seen[rows["term"].to_numpy()] = rows["docs"].to_numpy()

    def terms(batches):
        for batch in batches:
            for part in _parts(batch, 2):
                row, term, count = term_counts(part.column(2))
                at = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x.astype(np.int32))) for x in (term, count)]
                yield pa.record_batch([*part.columns[:2], *lists], names=["doc_id", "quality", "terms", "counts"])

    chosen = labels.where(usable & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text") \
        .mapInArrow(terms, f"doc_id {dict(docs.dtypes)['doc_id']}, quality int, terms array<int>, counts array<int>") \
        .toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return None
    flat = [sample[c].combine_chunks() for c in ("terms", "counts")]
    row = np.repeat(np.arange(sample.num_rows), pc.list_value_length(flat[0]).to_numpy())
    term, count = (x.flatten().to_numpy() for x in flat)
    rarity = np.log((1 + seen[TERMS]) / (1 + seen[:TERMS])) + 1
    weights = np.zeros((sample.num_rows, TERMS), np.float32)
    weights[row, term] = (1 + np.log(count)) * rarity[term]
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    model = QualityModel(rarity, _main_axes(weights), np.zeros(0), sample["quality"].to_numpy().astype(np.float32))
    model.voters = model.vectors(row, term, count, sample.num_rows)
    return model


def _main_axes(weights: np.ndarray) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration."""
    rank = min(AXES, *weights.shape)
    basis = np.random.default_rng(5).normal(size=(weights.shape[1], rank)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(weights.T @ (weights @ basis))
    return np.ascontiguousarray(basis)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """From 0 to 1; higher means that the label 1 is likelier.  Texts without words (NULL,
    empty) get the whole sample's share of good labels, all voters being equally far; without
    a model every score is 0.5."""
    if model is None:
        return F.lit(0.5)

    def score(texts: pa.Array) -> pa.Array:
        parts = _parts(pa.record_batch([texts], names=["text"]), 0)
        return pa.array(np.concatenate([
            model.scores(model.vectors(*term_counts(p.column(0)), p.num_rows)) for p in parts] or [np.zeros(0)]))

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept from training for measuring the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document."""
    model = fit_quality(docs, labels, ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
