"""Runs of words that repeat with a period, such as a sentence said ten times over.

For each period p, equal words at the points 0, p, 2p, ... of a grid show where a run of
that period may lie.  How far two stretches of words agree is then looked up: suffixes
starting at the points of a difference cover are sorted, any two places reach such a
pair after comparing a few words, and a sparse table over the sorted suffixes holds the
rest of the answer.  Only texts with likely runs are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import slices

MODULUS, COVER = 13, (0, 1, 3, 9)  # every difference modulo 13 is one of two members of the cover
REPEATS = 4  # a run holds its period at least this often
SHORTEST = 6  # words in a run, at least
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"

# For two remainders, how many words on both places lie on the cover.
_AHEAD = np.array([[next(d for d in range(MODULUS) if {(a + d) % MODULUS, (b + d) % MODULUS} <= set(COVER))
                    for b in range(MODULUS)] for a in range(MODULUS)])


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs numbered in their order, equal ones alike."""
    return np.unique(first.astype(np.int64) * (int(second.max()) + 1) + second, return_inverse=True)[1]


class CommonLengths:
    """How many words two suffixes of ``words`` have in common at their start.

    Each text in ``words`` ends with a number found nowhere else."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // MODULUS + 2
        fill = np.arange(blocks * MODULUS + MODULUS - len(words)) + int(words.max(initial=0)) + 1
        self.words = np.concatenate([words, fill])
        self.at = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        self.place = np.zeros(MODULUS, np.int64)
        self.place[list(COVER)] = np.arange(len(COVER))
        ranks = [self._blocks()]
        while ranks[-1].max() + 1 < len(self.at):  # suffixes are sorted by twice as many words each time
            step = len(COVER) << (len(ranks) - 1)
            ranks.append(_numbered(ranks[-1], np.append(ranks[-1][step:] + 1, np.zeros(min(step, len(self.at)), int))))
        self.rank = ranks[-1]
        self.table = self._table(ranks)

    def _blocks(self) -> np.ndarray:
        """A number for the ``MODULUS`` words from each place on the cover on."""
        part, size, taken, out = self.words, 1, 0, None
        while taken < MODULUS:
            if MODULUS & size:
                here = part[self.at + taken]
                out, taken = here if out is None else _numbered(out, here), taken + size
            if taken < MODULUS:
                part, size = _numbered(part, np.append(part[size:], np.zeros(size, int))), size * 2
        return out

    def _table(self, ranks: list[np.ndarray]) -> list[np.ndarray]:
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        same = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            step = len(COVER) << level
            equal = ranks[level][np.minimum(a, len(order) - 1)] == ranks[level][np.minimum(b, len(order) - 1)]
            same += equal * (MODULUS << level)
            a, b = a + equal * step, b + equal * step
        same += self._compared(self.at[a], self.at[b], np.full(len(a), MODULUS))
        table, width = [same], 1
        while 2 * width <= len(same):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, up to ``most``, one by one."""
        length, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(MODULUS):
            open_ = open_[most[open_] > k]
            open_ = open_[self.words[i[open_] + k] == self.words[j[open_] + k]]
            length[open_] += 1
        return length

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = _AHEAD[i % MODULUS, j % MODULUS]
        length = self._compared(i, j, ahead)
        on = np.flatnonzero(length == ahead)  # these reach a pair of sorted suffixes
        i, j = i[on] + ahead[on], j[on] + ahead[on]
        ranks = [self.rank[x // MODULUS * len(COVER) + self.place[x % MODULUS]] for x in (i, j)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            some = level == k
            row = self.table[k]
            length[on[some]] += np.minimum(row[low[some]], row[high[some] - (1 << k)])
        return length


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts of ``sizes`` words each, in ``words`` as numbers one after another.

    Rows of text, start, length and period, in this order; a run's period is its smallest."""
    texts = np.argsort(-sizes, kind="stable")  # the longest first, so long periods look at few texts
    bounds, first = np.concatenate([[0], np.cumsum(sizes[texts] + 1)]), np.cumsum(sizes) - sizes
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes[texts] + 1)
    last = within == np.repeat(sizes[texts], sizes[texts] + 1)
    line = np.empty(bounds[-1], np.int64)
    line[~last] = words[(within + np.repeat(first[texts], sizes[texts] + 1))[~last]]
    line[last] = int(words.max(initial=0)) + 1 + np.arange(len(texts))

    longer = -sizes[texts]
    points, periods = [], []
    for p in range(1, int(sizes.max(initial=0)) // REPEATS + 1):
        grid = line[:bounds[np.searchsorted(longer, -max(SHORTEST, REPEATS * p), "right")]:p]
        equal = grid[1:] == grid[:-1]
        # A run reaches over at least three pairs of neighbouring points.
        likely = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:])
        points.append(likely * p)
        periods.append(np.full(len(likely), p))
    point, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (points, periods))
    if not len(point):
        return np.zeros((4, 0), np.int64)

    # Only texts with likely runs go on, moved together.
    text = np.searchsorted(bounds, point, "right") - 1
    wanted = np.unique(text)
    moved = np.concatenate([[0], np.cumsum(bounds[wanted + 1] - bounds[wanted])])
    common = CommonLengths(np.concatenate([line[bounds[t]:bounds[t + 1]] for t in wanted]))
    shift = (moved[:-1] - bounds[wanted])[np.searchsorted(wanted, text)]
    point, start_of = point + shift, bounds[text] + shift

    inside = point + period < start_of + sizes[texts[text]]
    point, period, start_of, text = point[inside], period[inside], start_of[inside], text[inside]
    ahead = common(point, point + period)
    same = np.append(False, (period[1:] == period[:-1]) & (np.diff(point) == period[1:])
                     & (ahead[:-1] >= period[1:]))  # in the run of the point before
    long_ = (ahead > (REPEATS - 2) * period) & ~same
    point, period, start_of, text, ahead = (x[long_] for x in (point, period, start_of, text, ahead))
    low, high = np.maximum(point - period + 1, start_of), point.copy()
    while (low < high).any():  # the first word from which the period holds up to the point
        middle = (low + high) // 2
        holds = common(middle, middle + period) >= point - middle
        low, high = np.where(holds, low, np.minimum(middle + 1, high)), np.where(holds, middle, high)
    length = point + ahead + period - high
    found = np.stack([texts[text], high - start_of, length, period])
    found = found[:, length >= np.maximum(SHORTEST, REPEATS * period)]
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    # The same stretch also repeats with multiples of its smallest period.
    found = found[:, (np.diff(found[:3], axis=1, prepend=-1) != 0).any(axis=0)]
    return found[:, np.lexsort((found[3], found[1], found[0]))]


def _runs_and_text(texts: pa.Array) -> pa.StructArray:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text_of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    words = split.flatten()
    said = pc.not_equal(words, "")  # white space at an end leaves an empty word
    words, text_of = words.filter(said), text_of[said.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(text_of, minlength=len(texts))
    text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(), sizes)

    at = (np.cumsum(sizes) - sizes)[text] + start
    again = np.zeros(len(words) + 1, np.int64)  # in how many runs a word repeats an earlier one
    np.add.at(again, at + period, 1)
    np.add.at(again, at + length, -1)
    kept = np.cumsum(again)[:-1] == 0
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text_of[kept], minlength=len(texts)))]).astype(np.int32)
    rest = pc.binary_join(pa.ListArray.from_arrays(bounds, words.filter(pa.array(kept))), " ")
    runs = pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, rest], names=["runs", "text"])


def periodic_runs(docs: DataFrame, text_col: str = "text", out_col: str = "found") -> DataFrame:
    """``docs`` with ``out_col``, a struct of ``runs`` and ``text``.

    A run is a stretch of at least six words that holds its smallest period at least four times and
    that no neighbouring word extends: its first word's number, its length in words and
    its period, in order of start, then period.  ``text`` is what remains, joined by
    single spaces, when each run keeps only its first period.  Words are parted by ASCII
    white space and compared exactly.  NULL and empty texts have no runs and an empty rest.  A
    column named ``out_col`` is replaced; others stay."""
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], names=["text"])
        return pa.concat_arrays([_runs_and_text(s.column(0)) for s in slices(batch, 0)])

    return docs.withColumn(out_col, find(text_col))


def _strongest(runs: Column) -> Column:
    """The run with the most repeats of its period, the first of those equal."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of
    the text without repeats."""
    found = periodic_runs(docs.select("doc_id", "text")).select("doc_id", "found.*")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", _strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
