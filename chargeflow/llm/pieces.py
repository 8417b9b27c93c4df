"""SentencePiece encoding that keeps each piece's place in the source, and decoding.

The model's character map is applied by longest prefix, and every byte it writes
remembers the source byte it came from.  Pieces tile the normalised text, so their
lengths give their ends there, and the record gives their byte ends in the source.
"""

from __future__ import annotations

import hashlib
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import ChunkEncoder, Memory, model_file, send, slices

SPACE = "▁"  # how pieces write a space
ENCODED = "struct<ids: array<int>, ends: array<int>>"
DIGESTS = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string, ends_sha256: string>"
SLICE_BYTES = 1_000_000  # text encoded at once


class CharacterMap:
    """The compiled character map of a SentencePiece model: a double-array trie of
    source strings, each pointing at its replacement."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, source: bytes, at: int) -> tuple[bytes, int]:
        """The replacement at ``at`` and the source bytes it takes; one unchanged
        character where no entry matches."""
        best, length = None, 0
        if self.units:
            node = self._child(0)
            for k in range(at, len(source)):
                node ^= source[k]
                unit = self.units[node]
                if unit & 0x800000FF != source[k]:  # another character's node, or a value
                    break
                node ^= self._offset(unit)
                if unit >> 8 & 1:
                    best, length = self.units[node] & 0x7FFFFFFF, k + 1 - at
        if best is not None:
            return self.replacements[best:self.replacements.index(b"\0", best)], length
        lead = source[at]
        length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        return source[at:at + length], length

    def _offset(self, unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def _child(self, node: int) -> int:
        return node ^ self._offset(self.units[node])


class PieceCodec:
    """One model on one worker."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.processor = SentencePieceProcessor(model_proto=content)
        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        spec = model.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trims = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        pieces = [p.piece for p in model.pieces]
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = model.trainer_spec.unk_id
        # Chunks can be encoded on their own if no piece holds a space after a letter.
        self.by_chunk = (not self.map.units and self.prefix and not self.trims and spec.escape_whitespaces
                         and not any(SPACE in p.lstrip(SPACE) for p in pieces)
                         and model.trainer_spec.byte_fallback)
        self.opens = np.array([p.startswith(SPACE) for p in pieces])
        self.says = np.array([p.type in (p.NORMAL, p.BYTE) for p in model.pieces])  # others depend on their place
        self.chunks = ChunkEncoder(lambda chunks: (array("i", x).tobytes() for x in self._encode(chunks)))
        self.said = Memory(lambda chunks: self._decode([array("i", x).tolist() for x in chunks]))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Ids and source byte ends of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_chunk:
            return self._whole(texts.to_pylist())
        odd = pc.or_(pc.match_substring_regex(texts, f"^ |  | $|{SPACE}"), pc.equal(texts, ""))
        if not pc.any(odd).as_py():
            return self._tiled(texts, *self.chunks(pc.split_pattern(texts, " ")))
        plain = texts.filter(pc.invert(odd))
        encoded = self._encode(texts.filter(odd).to_pylist())
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32)
        bounds = np.cumsum([0, *map(len, encoded)])
        both = pa.concat_arrays([self._tiled(plain, *self.chunks(pc.split_pattern(plain, " "))),
                                 self._tiled(texts.filter(odd), flat, bounds)])
        order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
        return both.take(pa.array(np.argsort(order)))

    def _tiled(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.StructArray:
        """Source ends for a model that changes nothing but spaces, which become three-byte marks."""
        source = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        sizes = pc.binary_length(texts).to_numpy()
        first = np.cumsum(sizes) - sizes  # where each text starts in source
        written = np.cumsum(np.where(source == 0x20, 3, 1))  # normalised bytes up to each source byte
        before = np.concatenate([[0], written])[first]
        ends = np.cumsum(self.lengths[ids])
        ends -= np.repeat(np.concatenate([[0], ends])[bounds[:-1]], np.diff(bounds))  # within the text
        ends += np.repeat(before, np.diff(bounds)) - len(SPACE.encode())  # without the mark set in front
        at = np.searchsorted(written, ends, side="right") - np.repeat(first, np.diff(bounds))
        return _struct(ids, bounds, np.maximum(at, 0))

    def _whole(self, texts: list[str]) -> pa.StructArray:
        encoded = self._encode(texts)
        ends = [self._source_ends(t, ids) for t, ids in zip(texts, encoded)]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int64)
        flat = np.concatenate([*map(np.asarray, encoded), []]).astype(np.int32)
        return _struct(flat, bounds, np.concatenate([*ends, []]))

    def _source_ends(self, text: str, ids: list[int]) -> np.ndarray:
        written, origin = self.normalise(text)
        lengths, at = self.lengths[ids].copy() if ids else np.zeros(0, int), 0
        if self.unknown in ids:  # an unknown piece stands for the characters up to the next known one
            pieces = self.processor.encode(text, out_type=str)
            lengths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        at = np.cumsum(lengths)
        return np.array(origin)[np.minimum(at, len(written))].astype(np.int64)

    def normalise(self, text: str) -> tuple[bytes, list[int]]:
        """The normalised text, and for each byte bound in it the matching source bound."""
        source, at, written, origin = text.encode(), 0, bytearray(), []
        mark = SPACE.encode()
        steps = []
        while at < len(source):
            new, length = self.map.longest_prefix(source, at)
            steps.append((new.replace(b" ", mark), at, at + length))
            at += length
        if self.trims:
            steps = _trimmed(steps, mark)
        if self.prefix and steps:
            steps.insert(0, (mark, steps[0][1], steps[0][1]))
        for new, start, end in steps:
            origin += [start] * len(new)
            written += new
        return bytes(written), [*origin, steps[-1][2] if steps else 0]

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1) if ids else []

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; each distinct chunk goes to the library once."""
        flat, bounds = ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        if not self.by_chunk or not self.says[flat].all():
            return pa.array(self._decode(ids.to_pylist()), pa.string())
        bounds -= bounds[0]
        opens = np.append(self.opens[flat], False)
        opens[bounds[:-1]] = True
        starts = np.flatnonzero(opens[:-1])
        cuts = np.append(starts, len(flat)).astype(np.int32) * 4
        chunks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(
            np.ascontiguousarray(flat, np.int32))]).dictionary_encode()
        said = pa.array(self.said(chunks.dictionary.to_pylist()), pa.string()).take(chunks.indices)
        within = pa.array(np.searchsorted(starts, bounds).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(within, said), " ")

    def digests(self, texts: pa.Array) -> pa.StructArray:
        """How many pieces each text has, and SHA-256 digests of its ids, of the text decoded
        from them and of its source ends; numbers are written in decimal, joined by commas."""
        coded = self.encode(texts)
        ids, ends = coded.field("ids"), coded.field("ends")
        said, placed = (pc.binary_join(x.cast(pa.list_(pa.string())), ",") for x in (ids, ends))
        digests = [pa.array([hashlib.sha256(x).hexdigest() for x in column.cast(pa.binary()).to_pylist()], pa.string())
                   for column in (said, self.decode(ids), placed)]
        return pa.StructArray.from_arrays(
            [pc.list_value_length(ids).cast(pa.int64()), *digests],
            names=["n_tokens", "ids_sha256", "decoded_sha256", "ends_sha256"])


def _trimmed(steps: list, mark: bytes) -> list:
    """Without spaces at either end, and one space for each run of them."""
    kept = []
    for new, start, end in steps:
        while new.startswith(mark) and (not kept or kept[-1][0].endswith(mark)):
            new = new[len(mark):]
        if new:
            kept.append((new, start, end))
    while kept and kept[-1][0].endswith(mark):
        new, start, end = kept.pop()
        if new := new[:-len(mark)]:
            kept.append((new, start, end))
    return kept


def _struct(ids: np.ndarray, bounds: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    offsets = pa.array(bounds.astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, ends)]
    return pa.StructArray.from_arrays(lists, names=["ids", "ends"])


@lru_cache(maxsize=2)
def piece_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)


def encode_pieces(docs: DataFrame, text_col: str = "text", out_col: str = "pieces",
                  model: str | None = None) -> DataFrame:
    """``docs`` with ``out_col``: the ids the sentencepiece library gives for each whole
    text, and ``ends``, the UTF-8 byte of the source at which each piece ends.

    A piece starts where the one before it ends.  NULL and empty texts have no
    pieces; other columns stay."""
    content = send(docs.sparkSession, model_file("piece_bpe_32k.model", model))

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        codec = piece_codec(content.value)
        batch = pa.record_batch([texts], names=["text"])
        return pa.concat_arrays([codec.encode(s.column(0)) for s in slices(batch, 0, SLICE_BYTES)])

    return docs.withColumn(out_col, encode(text_col))


def decode_pieces(ids: Column, content) -> Column:
    """The text the library's ``decode`` gives for each list of ids; ``content`` is the
    model file as a broadcast variable."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = piece_codec(content.value)
        return pa.concat_arrays([codec.decode(ids.slice(at, 500)) for at in range(0, len(ids), 500)])

    return decode(ids)


def piece_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document: how many pieces it has, and digests of its ids, of the text decoded
    from them and of the source byte at which each piece ends.  NULL counts as empty."""
    content = send(docs.sparkSession, model_file("piece_bpe_32k.model", model))

    @F.arrow_udf(DIGESTS)
    def digest(texts: pa.Array) -> pa.Array:
        # Ids and decoded text stay within a slice, so a batch of long texts needs little memory.
        codec = piece_codec(content.value)
        batch = pa.record_batch([texts], names=["text"])
        return pa.concat_arrays([codec.digests(s.column(0)) for s in slices(batch, 0, SLICE_BYTES)])

    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")
