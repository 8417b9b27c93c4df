"""Chat formatting, personal data and quality."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

import corpus_pipeline
from chargeflow.llm import chat, personal_data, quality
from chargeflow.session import run_folder

# Invented fragments of control strings and escapes.
CONTROL = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]", "\\", "[", "<", "|end|>", "[/INST]", " ok ", "é", "\n", "$1"]


def test_chats_read_back_whole(spark):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant", "system", None, "tool<|text|>"]),
             None if draw.random() < 0.05 else "".join(draw.choice(CONTROL) for _ in range(draw.randint(0, 9))), "x")
            for c in range(150) for t in range(draw.randint(1, 6))]
    rows += [(900, 0, "user", "hi", "x"), (900, 1, "assistant", "yes", "x"), (901, 0, "assistant", "hi", "x")]
    rows += [rows[0], rows[0]]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    chats = {}
    for c, t, role, text, _ in rows:
        chats.setdefault(c, []).append((t, role or "", text or ""))
    found = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert found.keys() == chats.keys()
    for c, said in chats.items():
        said.sort()
        loss = "".join(text for _, role, text in said if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for _, role, text in said)
        r = found[c]
        assert (r.n_turns, r.loss_chars) == (len(said), len(loss))
        assert r.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found[900].valid_order and not found[901].valid_order
    assert chat.chat_digests(turns.where("false")).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
# Invented contact data; the card numbers are public test numbers.
PERSONAL = ["1", "4111 1111 1111 1111", "a@b.co", "@", ".", "+1 ", "+1 (555) 123-4567", "10.0.0.1", " ", "-", "🙂", "x", "_",
            "2.3.4", "999.1.1.1", "é", "c@d", "\n", "(", ")", "5500005555555559", "00"]


def holds(kind, said):
    digits = [int(c) for c in said if c in "0123456789"]
    doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in said.split(".")),
            "card": 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]


def test_strict_formats_are_all_found(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choice(PERSONAL) for _ in range(draw.randint(1, 25))) for _ in range(900)]
    texts += [None, "", "1" * 30_000, "a@b" + ".c" * 20_000, "+1" + "(" * 30_000, "call me on 555 123-4567 today",
              "write to jane.roe (at) example (dot) org soon"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: r for r in personal_data.span_report(docs).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items())
                       for m in re.finditer(p, text or "") if holds(kind, m[0]))
        listed = [f"{kind}:{a}:{b}" for a, _, b, kind in spans]
        assert found[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text[:80]
        assert set(listed) <= set(found[i].spans.split(",")) | {""}
    assert found[len(texts) - 2].spans.startswith("phone:") and found[len(texts) - 1].spans.startswith("email:")


def test_common_loose_forms_are_found_where_the_words_before_tell(spark):
    # Invented addresses and numbers.
    personal = ["write to jane (at) example.com", "mail sam99 [at] post.example.org", "call me on 030 12345678",
                "mobile: 0151 23456789", "phone 555-1234", "tel. 5551234567", "call me on 555 123-4567"]
    other = ["contact us at example.com", "more at example.com", "in contact 1999-2003", "order 5551234567",
             "invoice no. 030 12345678", "total 555-1234"]
    docs = spark.createDataFrame([(i, f"{t} today") for i, t in enumerate(personal + other)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.span_report(docs).collect()}
    said = [t for i, t in enumerate(personal + other) if found[i]]
    assert said == personal
    assert all(found[i].endswith(f":{len(t)}") for i, t in enumerate(personal))


def test_keys_are_secret_where_the_words_before_tell(spark):
    # Invented keys.
    key = "9c1185a5c5e9fc54612808977ee8f548b2258d31"
    secret = [f'then token = "{key}', f'TOKEN = "{key.upper()}', f"the password: {key[:32]}", f"api_key={key}"]
    other = [f"see commit {key}", f"checksum: {key[:32]}", "internationalisation_of_words", "token 12345678901234567890123", "the token is short1"]
    docs = spark.createDataFrame([(i, f'{t}" so') for i, t in enumerate(secret + other)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.span_report(docs).collect()}
    assert [found[i].n_spans for i in range(len(found))] == [1] * len(secret) + [0] * len(other)
    assert all(found[i].spans.startswith("secret:") and found[i].spans.endswith(f":{len(t)}") for i, t in enumerate(secret))


def test_redaction_replaces_only_spans(spark):
    docs = spark.createDataFrame([("é a@b.co, 10.0.0.1.",), ("order 555 123-4567",), (None,)], "text string")
    found = personal_data.personal_spans(docs).select(personal_data.redact(docs.text, "spans").alias("t"))
    assert [r.t for r in found.collect()] == ["é [EMAIL], [IP].", "order 555 123-4567", None]


def test_quality_vote_tells_held_out_documents_apart(spark):
    draw = random.Random(6)
    words = ["the", "sea", "was", "calm", "and", "boats", "lay", "near", "port"]
    good = [" ".join(draw.choice(words) for _ in range(60)).capitalize() + "." for _ in range(200)]
    junk = [" ".join(draw.choice(words).upper() + "!!" for _ in range(60)) for _ in range(200)]
    rows = [*enumerate([*good, *junk]), (900, None), (901, ""), (902, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    found = quality.score_documents(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == (r.doc_id < 200) for r in held)
    assert {r.score for r in quality.score_documents(docs, labels.where("false")).collect()} == {0.5}
    assert quality.score_documents(docs.where("false"), labels).count() == 0


def test_corpus_is_kept_without_usable_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = docs.where(quality.held_out()).selectExpr("doc_id", "1 AS quality")
    assert labels.count()
    for name, usable in (("held-out", labels), ("empty", labels.where("false"))):
        folder = run_folder(spark, f"{name}-labels")
        usable.write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, docs, folder).count() == 20


def test_repeats_make_a_term_of_their_own():
    row, _, count = quality.term_counts(pa.array(["", None, " a b a b a b ", "a a a b b b"]))
    assert set(row.tolist()) == {2, 3}
    assert sum(count[row == 2]) == 12 and sum(count[row == 3]) == 18


def test_vote_counts_the_nearest_and_all_ties():
    draw = np.random.default_rng(4)
    voters = draw.integers(-1, 2, (200, 4)).astype(np.float32)
    voters = np.concatenate([voters[voters.any(axis=1)], voters[:3]])
    voters /= np.maximum(np.linalg.norm(voters, axis=1, keepdims=True), 1e-12)
    labels = draw.integers(0, 2, len(voters)).astype(np.float32)
    model = quality.QualityModel(np.zeros(0), np.zeros((0, 4)), voters, labels)
    texts = np.concatenate([draw.normal(size=(600, 4)), np.zeros((1, 4))]).astype(np.float32)  # the last has no words
    texts /= np.maximum(np.linalg.norm(texts, axis=1, keepdims=True), 1e-12)
    for text, score in zip(texts, model.scores(texts)):
        near = [max(float(np.dot(text, v)), 0.0) for v in voters]
        least = sorted(near, reverse=True)[quality.VOTERS - 1] - 1e-6
        votes = [(n**4 + 1e-9, y) for n, y in zip(near, labels) if n >= least]
        assert abs(score - sum(w * y for w, y in votes) / sum(w for w, _ in votes)) < 1e-3
    order = draw.permutation(len(voters))
    other = quality.QualityModel(np.zeros(0), np.zeros((0, 4)), voters[order], labels[order])
    assert np.allclose(model.scores(texts), other.scores(texts), atol=1e-3)


def test_vectors_do_not_depend_on_blocks():
    texts = pa.array([" ".join(f"w{k * n % 50}" for k in range(n)) for n in range(300)])
    axes = np.random.default_rng(5).normal(size=(quality.TERMS, 8)).astype(np.float32)
    model = quality.QualityModel(np.ones(quality.TERMS), axes, np.zeros(0), np.zeros(0))
    row, term, count = quality.term_counts(texts)
    weights = np.zeros((300, quality.TERMS))
    weights[row, term] = 1 + np.log(count)
    plain = weights @ axes
    plain /= np.maximum(np.linalg.norm(plain, axis=1, keepdims=True), 1e-12)
    assert np.allclose(model.vectors(row, term, count, 300), plain, atol=1e-4)
