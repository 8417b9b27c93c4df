"""Tokenising, token files, packing and SentencePiece against the libraries themselves."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from chargeflow.llm import packing, pieces, token_files
from chargeflow.llm.vocabulary import encode_words, model_file

# Invented fragments: odd spaces, accents set after a letter, control strings, long signs.
PARTS = ["a", "Be", "the", "é", " ", "  ", "\n", "▁", "\0", "日本", "🙂", "x1", "</s>", "\t", "\x85", "H̱", "İ", "Σ",
         "'s", "it's", "<|endoftext|>", "\x1c", "or,", "end.***", "A&&&", "'t!'re"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    mixed = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(800)]
    return [*mixed, *(" ".join(draw.choice(PARTS).strip() or "q" for _ in range(40)) for _ in range(200)), None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate([*texts, "one word more " * 3000, *(["same text"] * 5)])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def wanted(docs):
    tokenizer = Tokenizer.from_str(model_file("word_bpe_49k.json").decode())
    return {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
            for r in docs.collect()}


def test_words_are_encoded_as_by_the_library(texts):
    content = model_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content.decode())
    for text in texts:  # one at a time, so that plain texts take the way for plain texts
        ids, bounds = encode_words(pa.array([text], pa.string()), content)
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text
        assert bounds.tolist() == [0, len(ids)]


def test_token_files_give_back_every_document(docs, wanted):
    start = 0
    rows = sorted(token_files.token_file_documents(docs).collect())
    assert [r.doc_id for r in rows] == sorted(wanted)
    for r in rows:
        ids = wanted[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_packing_places_every_token_once(docs, wanted):
    rows = packing.pack_documents(docs, size=1024).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == wanted.keys()
    for doc_id, ids in wanted.items():
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for placed in by_sequence.values():
        at = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_training_sequences_hold_all_tokens(docs, wanted):
    parts = {}
    for r in packing.training_sequences(docs, size=1024, pad_id=9).collect():
        ids, segments = np.array(r.ids, "<u4"), np.array(r.segments)
        assert len(ids) == len(segments) == 1024 and (ids[segments == 0] == 9).all()
        assert (np.diff(segments[segments > 0]) >= 0).all() and segments[0] == 1
        for k, doc_id in enumerate(r.doc_ids):
            parts.setdefault(doc_id, []).append(ids[segments == k + 1].tolist())
    assert parts.keys() == wanted.keys()
    for doc_id, ids in wanted.items():
        assert sorted(i for part in parts[doc_id] for i in part) == sorted(ids.tolist())
        if len(parts[doc_id]) == 1:
            assert parts[doc_id][0] == ids.tolist()
    assert packing.training_sequences(docs.where("false")).count() == 0


def test_few_documents_are_cut_only_where_that_saves_sequences(spark):
    def sequences(words):
        docs = spark.createDataFrame([(i, "one " * n) for i, n in enumerate(words)], "doc_id long, text string")
        rows = packing.pack_documents(docs, size=1024).collect()
        assert len({r.sequence_id for r in rows}) == -(-sum(r.length for r in rows) // 1024)
        return rows

    assert len(sequences([530] * 60)) > 60
    assert len(sequences([700])) == 1


def test_column_generation_comes_close_to_no_padding():
    draw = random.Random(2)
    counts = {n: draw.randint(1, 40) for n in range(16, 2500, 16)}
    assert packing.PatternPlan(counts, 4096).padding < 0.01


def test_empty_tables(docs):
    none = docs.where("false")
    assert token_files.token_file_documents(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert pieces.piece_digests(none).count() == 0


def test_pieces_match_the_library_and_tile_the_source(texts):
    codec = pieces.piece_codec(model_file("piece_bpe_32k.model"))
    for text, found in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        source = (text or "").encode()
        assert found["ids"] == codec.processor.encode(text or "")
        assert (found["ends"] or [0])[-1] == len(source)
        for k, (a, b) in enumerate(zip([0, *found["ends"]], found["ends"])):
            piece = codec.processor.id_to_piece(found["ids"][k])
            if not codec.processor.is_byte(found["ids"][k]):
                said = source[a:b].decode().replace(" ", "▁")
                assert said == piece or k == 0 and "▁" + said == piece


def test_character_map_normalises_as_the_library_does(texts):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    compiled = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file("piece_bpe_32k.model"))
    model.normalizer_spec.precompiled_charsmap = compiled
    model.normalizer_spec.remove_extra_whitespaces = True
    codec = pieces.PieceCodec(model.SerializeToString())
    for text in [*texts, "ﬁne ½ ㌔  ＡＢＣ "]:
        assert codec.normalise(text or "")[0].decode() == codec.processor.normalize(text or "")


def test_piece_digests(docs):
    codec = pieces.piece_codec(model_file("piece_bpe_32k.model"))
    library = codec.processor
    said = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in pieces.piece_digests(docs).collect():
        ids = library.encode(said[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        ends = codec.encode(pa.array([said[r.doc_id]])).to_pylist()[0]["ends"]
        assert r.ends_sha256 == hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


def test_any_ids_decode_as_by_the_library():
    codec = pieces.piece_codec(model_file("piece_bpe_32k.model"))
    draw = random.Random(7)
    rows = [[draw.choice([29871, 259, 13, 200, 230, 1000, 15043, *range(3, 30)]) for _ in range(draw.randint(0, 12))]
            for _ in range(300)]
    for some in (rows, [*rows, [1, 15043, 0, 2]]):  # the last holds control and unknown ids
        lists = pa.array([[], *some], pa.list_(pa.int32())).slice(1)
        assert codec.decode(lists).to_pylist() == codec.processor.decode(some)


def test_short_documents_are_planned_in_finer_steps():
    plan = packing.PatternPlan({length: 1000 for length in range(101, 700, 7)}, 4096)
    assert plan.grain < packing.GRAINS[0] and plan.padding < packing.PADDING
    for _, pattern in plan.patterns:
        assert sum(unit * count for unit, count in pattern.items()) * plan.grain <= 4096
