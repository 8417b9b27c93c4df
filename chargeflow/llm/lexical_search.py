"""Ranking documents for queries by the words they share.

Documents of equal length count, the normaliser in the score, form a stratum.  A stratum's
postings are sorted by term and occurrences, so the score of one occurrence count is worked
out once, and its highest scores bound what any of its documents can reach.  Strata are
visited from the highest bound down, each only for the queries it can still serve.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import slices
from chargeflow.session import run_folder

ITEMS = 1_000  # queries served in one pass over the index, about
HELD = 4_000_000  # postings held at once in a task
CELLS = 4_000_000  # scores or weights worked out at once

# Bytes as terms see them: ASCII letters (in lower case), digits and all of other characters.
_AS_TERM = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_AS_TERM[ord("A"):ord("Z") + 1] += 32


def terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The terms of all texts (NULL has none), and the text of each."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    size = pc.binary_length(texts).to_numpy()
    said = _AS_TERM[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
    bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(said))
    split = pc.ascii_split_whitespace(plain)
    words = split.flatten()
    some = pc.not_equal(words, "")
    text_of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    return text_of[some.to_numpy(zero_copy_only=False)], words.filter(some)


def _counted(text_of: np.ndarray, words: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, term number and occurrences of the terms that ``vocabulary`` holds."""
    coded = words.dictionary_encode()
    number = pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1).to_numpy()[coded.indices.to_numpy()]
    known = number >= 0
    cells, count = np.unique(text_of[known] * np.int64(len(vocabulary)) + number[known], return_counts=True)
    return cells // max(len(vocabulary), 1), cells % max(len(vocabulary), 1), count


def build_index(docs: DataFrame, vocabulary: pa.Array, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats), ``terms`` (numbers in ``vocabulary``) and ``counts``
    (occurrences) of every document, stored in the shared folder."""
    words = docs.sparkSession.sparkContext.broadcast(vocabulary.to_pylist())  # terms of about ITEMS queries

    def index(batches):
        known = pa.array(words.value, pa.string())
        for batch in batches:
            for part in slices(batch, 1):
                text_of, said = terms(part.column(1))
                text, term, count = _counted(text_of, said, known)
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, count)]
                n = pa.array(np.bincount(text_of, minlength=part.num_rows))
                yield pa.record_batch([part.column(0), n, *lists], names=["doc_id", "n", "terms", "counts"])

    folder = run_folder(docs.sparkSession, "lexical-index")
    docs.select(F.col("doc_id").cast("long"), text_col).mapInArrow(
        index, "doc_id bigint, n bigint, terms array<int>, counts array<int>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Best:
    """The best documents so far of each query, highest score first, then by id."""

    queries: int
    keep: int

    def __post_init__(self):
        self.rows = np.zeros((3, 0), np.int64)  # query, negative score, document
        self.least = np.ones(self.queries, np.int64)  # a lower score has no place left

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, -score, doc])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], np.arange(self.queries))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        self.rows = rows[:, place < self.keep]
        last = place == self.keep - 1
        self.least[rows[0, last]] = -rows[1, last]


class Strata:
    """A stretch of the index, grouped by normaliser, and the queries' weights: one row per
    term, one column per query."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(float)  # all sums are whole numbers far below 2**53, so exact

    def search(self, norm: np.ndarray, doc: np.ndarray, size: np.ndarray, term: np.ndarray, count: np.ndarray,
               best: Best) -> None:
        row = np.repeat(np.arange(len(doc)), size)
        order = np.lexsort((-count, term, norm[row]))
        row, term, count = row[order], term[order], count[order]
        norms, first_doc = np.unique(norm, return_index=True)  # documents come sorted by norm
        first = np.append(np.searchsorted(norm[row], norms), len(row))
        strata = []
        for k, m in enumerate(norms.tolist()):
            a, b = first[k], first[k + 1]
            said, which = np.unique(count[a:b], return_inverse=True)
            impact = (1_000_000_000 * said // (1000 * said + 8 * m))[which]
            top = a + np.flatnonzero(np.diff(term[a:b], prepend=-1))
            bound = impact[top - a] @ self.weights[term[top]]
            strata.append((bound.max(initial=0), bound, impact, a, b, first_doc[k]))
        ends = np.append(first_doc[1:], len(doc))
        for k in sorted(range(len(norms)), key=lambda k: -strata[k][0]):
            _, bound, impact, a, b, start = strata[k]
            open_ = np.flatnonzero(bound >= best.least)
            if len(open_):
                self._score(row[a:b] - start, term[a:b], impact, doc[start:ends[k]], open_, best)

    def _score(self, row, term, impact, doc, queries, best: Best) -> None:
        used, column = np.unique(term, return_inverse=True)
        weights = self.weights[np.ix_(used, queries)]
        wanted = weights.any(axis=1)
        column, weights = (np.cumsum(wanted) - 1)[column], weights[wanted]
        on = wanted[np.searchsorted(used, term)]
        order = np.argsort(row[on], kind="stable")
        row, column, impact = row[on][order], column[on][order], impact[on][order]
        step = max(CELLS // max(len(weights), len(queries)), 1)
        for at in range(0, len(doc), step):
            a, b = np.searchsorted(row, [at, at + step])
            cells = np.zeros((min(step, len(doc) - at), len(weights)))
            cells[row[a:b] - at, column[a:b]] = impact[a:b]
            scores = cells @ weights
            least = best.least[queries]
            if len(scores) > best.keep:
                least = np.maximum(least, np.partition(scores, -best.keep, axis=0)[-best.keep])
            found, query = np.nonzero(scores >= least)
            if len(found):
                best.add(queries[query], scores[found, query].astype(np.int64), doc[at + found])


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 10, text_col: str = "text") -> DataFrame:
    """The ``keep`` highest-scoring documents for each item: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``.

    Rare terms weigh more, repeated ones add less each time, and long documents need
    more of them.  Only scores above 0 count, equal ones rank by ``doc_id``, which is
    unique.  An item's terms count once; rows of one ``item_id`` are one item.  NULL and empty texts
    have no terms.  Items are served in blocks of about ``ITEMS``."""
    blocks = max(math.ceil(items.count() / ITEMS), 1)
    found = [_ranked(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), keep, text_col)
             for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionAll(more)
    return ranked


def _ranked(docs: DataFrame, items: DataFrame, keep: int, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    asked = items.select("item_id", "text").toArrow()  # one block of items
    ids = asked["item_id"].combine_chunks().dictionary_encode("encode")
    item_of, words = terms(asked["text"].combine_chunks())
    coded = words.dictionary_encode()
    vocabulary, names = coded.dictionary, ids.dictionary.to_pylist()
    index = build_index(docs, vocabulary, text_col)

    whole = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per known term
    df = np.zeros(len(vocabulary))
    df[held["term"].to_numpy()] = held["count"].to_numpy()
    rarity = np.floor(1000 * np.log((2 * whole["docs"] + 2) / (2 * df + 1)))
    weights = np.zeros((len(vocabulary), len(names)))
    weights[coded.indices.to_numpy(), ids.indices.to_numpy()[item_of]] = 1
    weights = spark.sparkContext.broadcast((weights * rarity[:, None]).astype(np.int32))

    def search(batches):
        strata, best = Strata(weights.value), Best(len(names), keep)
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column(2).flatten())
            if postings > HELD:
                _search(held, strata, best)
                held, postings = [], 0
        if held:
            _search(held, strata, best)
        query, score, doc = best.rows
        yield pa.record_batch([query.astype(np.int32), doc, -score], names=["item", "doc_id", "score"])

    norm = F.expr(f"10 + (cast(90 * n as decimal(20, 0)) * {whole['docs']}) div {whole['terms'] or 1}")
    # Ranges over both columns also part a stratum that holds most documents.
    grouped = index.where(F.size("terms") > 0).select(norm.alias("norm"), "doc_id", "terms", "counts") \
        .repartitionByRange("norm", "doc_id").sortWithinPartitions("norm", "doc_id")
    top = grouped.mapInArrow(search, "item int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    item_ids = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {dict(items.dtypes)['item_id']}")
    return top.withColumn("rank", place).where(F.col("rank") <= keep).join(F.broadcast(item_ids), "item") \
        .select("item_id", "rank", "doc_id", "score")


def _search(batches: list[pa.RecordBatch], strata: Strata, best: Best) -> None:
    table = pa.Table.from_batches(batches).combine_chunks()
    norm, doc = table["norm"].to_numpy(), table["doc_id"].to_numpy()
    said, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
    strata.search(norm, doc, pc.list_value_length(said).to_numpy(), said.flatten().to_numpy(),
                  counts.flatten().to_numpy().astype(np.int64), best)
