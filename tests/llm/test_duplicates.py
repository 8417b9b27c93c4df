"""Near-duplicate and search operators against plain versions that compare everything."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chargeflow.llm import partition_search, polytope, simhash, suffix_levels


def components(ids, links):
    root = {i: i for i in ids}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 12))
    rows = [(i, (base[i % 60] * (1 + i % 3) + draw.normal(size=12) * (0.1 if i % 2 else 0.3)).tolist(), int(i % 60 % 3))
            for i in range(600)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(70)]  # copies
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, []]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[5][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(rows):
    return [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)
            and any(r.embedding)]


@pytest.mark.parametrize("block_rows", [4096, 16])  # the second cuts buckets into blocks
def test_vector_links_are_those_of_all_pairs(vectors, block_rows):
    rows = vectors.collect()
    good = usable(rows)
    unit = np.array([r.embedding for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.93, 1)).tolist()
    links = [(good[a].vec_id, good[b].vec_id) for a, b in near
             if good[a].label == good[b].label and good[a].label is not None]
    groups = components([r.vec_id for r in rows], links)
    degree = dict.fromkeys(groups, 0)
    for pair in links:
        for i in pair:
            degree[i] += 1
    found = polytope.near_duplicate_vectors(vectors, block_rows=block_rows).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {
        (i, degree[i], g, i == g) for i, g in groups.items()}
    assert len(found) == len(rows)


def test_partition_search_finds_nearest_vectors(vectors):
    good = usable(vectors.collect())
    ids = np.array([r.vec_id for r in good])
    unit = np.array([r.embedding for r in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {}
    result = partition_search.nearest_vectors(vectors, F.col("vec_id") % 10 == 0, parts=8, block_rows=64)
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == {int(i) for i in ids if i % 10 == 0}
    hits = 0
    for query, got in found.items():
        score = unit @ unit[ids == query][0]
        order = [int(i) for i in ids[np.lexsort((ids, -score.round(12)))] if i != query][:5]
        assert len(got) == 5 and query not in got
        hits += len(set(order) & set(got))
    assert hits >= 0.9 * 5 * len(found)


@pytest.mark.parametrize("count", [4, 7, 10])
def test_few_vectors_still_find_all_their_neighbours(spark, count):
    draw = np.random.default_rng(count)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(count)]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = partition_search.nearest_vectors(few, F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(count), min(5, count - 1))


@pytest.mark.parametrize("block_rows", [20_000, 8])
def test_simhash_components(spark, block_rows):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "One", "one", "two words", "A b C"]
    for _ in range(40):
        text = [draw.choice(words) for _ in range(draw.randint(3, 400))]
        texts.append(" ".join(text))
        for _ in range(draw.randint(0, 8)):
            text[draw.randrange(len(text))] = draw.choice(words)
            texts.append("\t".join(text).upper())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = {}
    for i, text in enumerate(texts):
        said = (text or "").encode().lower().split()
        runs = [b" ".join(said[k:k + 3]) for k in range(max(len(said) - 2, 1))] if said else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = components(prints, links)
    found = simhash.simhash_components(docs, block_rows=block_rows).collect()
    assert {(r.id, r.fingerprint % 2**64, r.component_id) for r in found} == {(i, prints[i], groups[i]) for i in prints}
    assert simhash.simhash_components(docs.where("false")).count() == 0


# Five batches merge levels; with the smaller share all keys of so few texts count as common.
@pytest.mark.parametrize("batches,common_share", [(1, 0.001), (5, 0.2)])
def test_repeats_are_those_of_all_windows(spark, monkeypatch, batches, common_share):
    monkeypatch.setattr(suffix_levels, "COMMON_SHARE", common_share)
    draw = random.Random(2)
    shared = ["".join(draw.choice("abcdefgh ijé") for _ in range(n)) for n in (230, 200, 199)]
    texts = [None, "", "a" * 1000, "a" * 200, "a" * 199, "ab" * 130, "abcdefghij" * 25, "é" * 300,
             "".join("x" * 70 + str(k) for k in range(9))]
    for k in range(60):
        own = ["".join(draw.choice("0123456789") for _ in range(draw.randint(0, 300))) for _ in range(2)]
        texts.append(own[0] + shared[k % 3][draw.randint(0, 15):] + own[1])
    texts += [texts[-1]] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sources = [(t or "").encode() for t in texts]
    count = {}
    for s in sources:
        for k in range(len(s) - 199):
            count[s[k:k + 200]] = count.get(s[k:k + 200], 0) + 1
    spans = {r.doc_id: r.spans for r in suffix_levels.repeated_spans(docs, batches=batches).collect()}
    for i, s in enumerate(sources):
        gone = np.zeros(len(s), bool)
        for k in range(len(s) - 199):
            if count[s[k:k + 200]] > 1:
                gone[k:k + 200] = True
        found = np.zeros(len(s), bool)
        for span in spans.get(i, []):
            found[span.start:span.end] = True
        assert (gone == found).all(), i
    if batches == 1:
        rows = suffix_levels.repeat_digests(docs).collect()
        assert sum(r.n_bytes for r in rows) == sum(map(len, sources)) and len(rows) == len(texts)
        empty = next(r for r in rows if r.doc_id == 0)
        assert empty.kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_new_batches_are_scanned_against_stored_levels(spark):
    family = suffix_levels.SuffixLevels(spark)
    batches = [[1, 2, 2], [3, 1], [4, 5], [6], [1, 4, 7]]
    sizes = []
    for number, keys in enumerate(batches):
        rows = [(key, 10 * key + number % 2, number, place, place, False) for place, key in enumerate(keys)]
        family.add(spark.createDataFrame(rows, suffix_levels.ENTRY))
        sizes.append([size for size, _ in family.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]
    merged, newest = ({r.key: (r.own, r.near) for r in array.collect()} for _, array in family.levels)
    assert merged == {1: (2, 2), 2: (2, 2), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (1, 1)}
    assert newest == {1: (1, 3), 4: (1, 2), 7: (1, 1)}
    found = {(r.doc_id, r.first): (r.key, r.near, r.alike) for r in family.repeated().collect()}
    assert found == {(0, 0): (1, 3, 2), (1, 1): (1, 3, 1), (4, 0): (1, 3, 2), (0, 1): (2, 2, 2), (0, 2): (2, 2, 2),
                     (2, 0): (4, 2, 2), (4, 1): (4, 2, 2)}


def test_first_copies_of_passages_can_stay(spark):
    draw = random.Random(5)
    passage, other = ("".join(draw.choice("abcdefgh ij") for _ in range(n)) for n in (700, 300))

    accents = "".join(draw.choice("éèàüöß") for _ in range(150))

    def own():
        return "".join(draw.choice("0123456789") for _ in range(draw.randint(0, 300)))

    texts = [own() + other + own(), own() + passage + own(), own() + other + passage[:250] + own(), own() + passage,
             passage[100:600], "z" * 1000, None, own() + accents + own(), accents]
    texts += [texts[2], texts[1]]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, repeats int, cut string")
    kept = {r.doc_id: r for r in suffix_levels.remove_repeats(docs, keep_first=True).collect()}
    assert [kept[i].cut.kept.decode() for i in (0, 1, 7)] == [texts[i] for i in (0, 1, 7)]  # first copies
    before = set()
    for i, text in enumerate((t or "").encode() for t in texts):  # exactly what stood before goes, also beside the new seam in text 2
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            gone[k:k + 200] |= text[k:k + 200] in before
            before.add(text[k:k + 200])
        assert i == 5 or kept[i].cut.kept == np.frombuffer(text, np.uint8)[~gone].tobytes(), i
    for i in (2, 3, 4, 8, 9, 10):
        assert not any(c.isalpha() for c in kept[i].cut.kept.decode()), i
    assert kept[5].cut.kept == b"z" * 200 and kept[6].cut.kept == b"" and kept[0].repeats == 7
    own_text = "".join(c for c in texts[3] if c.isdigit())
    assert kept[3].cut.kept.decode() == own_text
