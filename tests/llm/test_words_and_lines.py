"""Common lines, periodic runs and lexical ranking against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow.llm import lexical_search, line_dedup, periodic_runs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


@pytest.fixture(scope="module")
def lined(spark):
    draw = random.Random(8)
    lines = ["Terms of use", " terms OF use\t", "Über uns", "über uns", "", " ", "a", "\x0bb\r", "日本", "x\x85"]
    texts = ["\n".join(draw.choice(lines) if draw.random() < 0.3 else f"own {draw.randint(0, 400)}"
                       for _ in range(draw.randint(1, 12))) for _ in range(120)]
    texts += [None, "", "\n", "Terms of use\n" * 3000, *["same\ntext"] * 12]
    return spark.createDataFrame([(i, t, "m", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, map string, line int")


@pytest.mark.parametrize("share", [1, 1_000])  # with 1 no line is hot, with 1,000 the common ones are
@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_of_many_documents_go(lined, monkeypatch, share, keep_first):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", share)
    texts = {r.doc_id: r.text or "" for r in lined.collect()}
    docs = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")} if k)
    seen = set()
    found = line_dedup.drop_common_lines(lined, keep_first=keep_first)
    assert found.columns == [*lined.columns, "kept"]
    rows = {r.doc_id: r for r in found.collect()}
    assert rows.keys() == texts.keys()
    for i in sorted(texts):
        lines, kept = texts[i].split("\n"), []
        for line in lines:
            k = key(line)
            if docs[k] < 10 or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        r = rows[i]
        assert r.kept.text == "\n".join(kept), i
        assert (r.kept.n_lines, r.kept.n_dropped, r.map, r.line) == (len(lines), len(lines) - len(kept), "m", i)


def test_no_lines(lined):
    assert line_dedup.line_digests(lined.where("false")).count() == 0
    blank = lined.withColumn("text", F.lit(None).cast("string"))
    assert {tuple(r)[1:] for r in line_dedup.line_digests(blank).collect()} == {(1, 0, hashlib.sha256().hexdigest())}


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(6, 4 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((start, p, length) for (start, length), p in found.items())


def repeating(draw, count):
    """Invented texts of blocks of words said several times."""
    for _ in range(count):
        kinds, words = draw.choice([1, 2, 3, 60]), []
        while len(words) < draw.choice([0, 5, 30, 200]):
            block = [f"w{draw.randrange(kinds)}" for _ in range(draw.randint(1, 15))]
            words += (block * draw.randint(1, 9))[:draw.randint(1, 90)]
        yield words


def test_runs_are_those_of_all_periods(spark):
    draw = random.Random(9)
    said = list(repeating(draw, 500)) + [["a"] * 3000, ["a", "b"] * 900, ["é", "É"] * 4, []]
    texts = [draw.choice(["", " ", "\n"]) + draw.choice([" ", "\t ", "\x0b"]).join(w) for w in said] + [None]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for r in periodic_runs.periodic_runs(docs).collect():
        words = [*said, []][r.doc_id]
        want = plain_runs(words)
        assert [(x.start, x.period, x.length) for x in r.found.runs] == want, words
        gone = {i for a, p, n in want for i in range(a + p, a + n)}
        assert r.found.text == " ".join(w for i, w in enumerate(words) if i not in gone) and r.runs == "r"
        d = digests[r.doc_id]
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, p, n in want).encode()).hexdigest()
        best = max(want, key=lambda x: (x[2] / x[1], -x[0], -x[1]), default=None)
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *((best[0], best[2], best[1]) if best else [None] * 3))
        assert d.exponent_milli == (1000 * best[2] // best[1] if best else None)
    assert periodic_runs.run_digests(docs.where("false")).count() == 0


def test_common_lengths():
    draw = np.random.default_rng(3)
    for high in (1, 2, 9):
        words = np.append(draw.integers(0, high, 90), 99)
        common = periodic_runs.CommonLengths(words)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(91), np.arange(91)))
        i, j = i[i != j], j[i != j]
        plain = [next(k for k in range(92) if max(a, b) + k > 90 or words[a + k] != words[b + k]) for a, b in zip(i, j)]
        assert common(i, j).tolist() == plain


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranks(docs, items, keep):
    said = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    size = {i: sum(c.values()) for i, c in said.items()}
    n, total = sum(1 for s in size.values() if s), sum(size.values())
    df, asked, out = Counter(t for c in said.values() for t in c), {}, set()
    for i, t in items:
        asked.setdefault(i, set()).update(TERM.findall((t or "").translate(LOWER)))
    for item, wanted in asked.items():
        scores = []
        for i, c in said.items():
            m = 10 + 90 * size[i] * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:keep])}
    return out


@pytest.mark.parametrize("block", [4, 1_000])  # items in one pass
@pytest.mark.parametrize("held", [50, 4_000_000])  # postings held at once
def test_ranks_are_those_of_all_scores(spark, monkeypatch, block, held):
    monkeypatch.setattr(lexical_search, "ITEMS", block)
    draw = random.Random(11)
    words = ["The", "sea", "SEA", "x1", "é", "É", "日本", "42", *(f"w{i}" for i in range(60))]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choice(words) for _ in range(draw.choice([1, 3, 9, 9, 9, 200])))
             for _ in range(300)]
    texts += [None, "", "...", *[texts[0]] * 25, "sea " * 5000]
    docs = list(enumerate(texts))
    items = [(i, " ".join(draw.choice(words) for _ in range(6))) for i in range(12)]
    items += [items[0], (1, "the same item again"), (50, None), (51, "nowhere"), (None, "sea")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, norm int")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "HELD", held)
    found = lexical_search.rank_documents(table, wanted, keep=7).collect()
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert {tuple(r) for r in found} == plain_ranks(docs, items, 7)
    assert lexical_search.rank_documents(table.where("false"), wanted).count() == 0
    assert lexical_search.rank_documents(table, wanted.where("false")).count() == 0
