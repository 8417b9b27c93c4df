"""Token ids in Arrow files of equal-length sequences, for training readers.

Documents are laid end to end in id order and cut into sequences of one length.
A file holds record batches of ``tokens`` and ``mask``, both fixed-size lists, so
sequence i of a file is row ``i % rows`` of batch ``i // rows`` and a memory-mapped
reader touches nothing else.  ``documents`` lists the documents that end in each
sequence.  Files are named by a manifest; what a lost task left is not in it.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.llm.vocabulary import encode_words, id_type, model_file, send, slices
from chargeflow.session import run_folder

DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("length", pa.int64())]))
MANIFEST = "path string, first_doc bigint, n_docs bigint, n_tokens bigint, n_sequences bigint"


class SequenceWriter:
    """Writes one file; whole batches go out as soon as they are full."""

    def __init__(self, path: str, length: int, rows: int, kind: np.dtype):
        system, name = fs.FileSystem.from_uri(path)
        self.length, self.rows, self.kind = length, rows, kind
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(self.kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("documents", DOCUMENTS)])
        self.sink = system.open_output_stream(name)
        self.file = ipc.new_file(self.sink, self.schema)
        self.ids, self.docs, self.sizes = [], [], []  # not yet written
        self.held = self.cut = 0  # tokens not yet written; those of an unended document before them
        self.n_tokens = self.n_docs = self.n_sequences = 0

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.ids.append(ids.astype(self.kind))
        self.docs.append(doc_ids)
        self.sizes.append(sizes)
        self.held += len(ids)
        self.n_tokens += len(ids)
        self.n_docs += len(doc_ids)
        if self.held >= self.length * self.rows:
            self._write(self.held // (self.length * self.rows) * self.rows)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()
        self.sink.close()

    def _write(self, sequences: int) -> None:
        ids, docs, sizes = (np.concatenate(x) for x in (self.ids, self.docs, self.sizes))
        room = sequences * self.length
        out, rest = ids[:room], ids[room:]
        ends = np.cumsum(sizes) - self.cut
        done = int(np.searchsorted(ends, len(out), side="right"))
        row = (ends[:done] - 1) // self.length  # the sequence that holds a document's last token
        offsets = np.searchsorted(row, np.arange(sequences + 1)).astype(np.int32)
        documents = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(docs[:done], pa.int64()), pa.array(sizes[:done], pa.int64())], names=["doc_id", "length"]))
        tokens = np.zeros(room, self.kind)
        tokens[:len(out)] = out
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                 for x in (tokens, np.arange(room) < len(out))]
        table = pa.table([*lists, documents], schema=self.schema)
        for batch in table.to_batches(max_chunksize=self.rows):
            self.file.write_batch(batch)
        self.cut = len(out) - (int(ends[done - 1]) if done else -self.cut)
        self.ids, self.docs, self.sizes, self.held = [rest], [docs[done:]], [sizes[done:]], len(rest)
        self.n_sequences += sequences


def write_token_files(docs: DataFrame, folder: str, length: int = 2048, rows: int = 128, end_id: int = 2,
                      tokenizer: str | None = None) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` to each and write them in ``doc_id`` order.

    Returns the manifest: one row per file with its path, first document, counts of
    documents, tokens and sequences.  ``folder`` must be shared by all executors.
    NULL and empty texts hold just the end id; an empty table writes no file."""
    spark = docs.sparkSession
    content = send(spark, model_file("word_bpe_49k.json", tokenizer))

    def write(batches):
        path, out, first = f"{folder}/{uuid.uuid4().hex}.arrow", None, None
        for batch in batches:
            for part in slices(batch, 1):
                ids, bounds = encode_words(part.column(1), content.value)
                doc_ids = part.column(0).to_numpy()
                if out is None:
                    system, name = fs.FileSystem.from_uri(folder)
                    system.create_dir(name)
                    out, first = SequenceWriter(path, length, rows, id_type(content.value)), int(doc_ids[0])
                out.add(doc_ids, np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id))
        if out:
            out.close()
            yield pa.record_batch([[path], [first], [out.n_docs], [out.n_tokens], [out.n_sequences]],
                                  names=["path", "first_doc", "n_docs", "n_tokens", "n_sequences"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each document as its files hold it: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    32-bit integers."""
    before = F.sum("n_tokens").over(Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    yield from _documents(ipc.open_file(source), start)

    spread = files.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(file: ipc.RecordBatchFileReader, start: int):
    crc = begun = 0  # of a document that the last batch left open
    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        used = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        ids = batch.column("tokens").flatten().to_numpy()[used].astype("<u4")
        ended = batch.column("documents").flatten()
        at, rows = 0, []
        for doc_id, size in zip(*(ended.field(c).to_pylist() for c in ("doc_id", "length"))):
            rest = size - begun
            rows.append((doc_id, start, size, zlib.crc32(ids[at:at + rest], crc)))
            at, start, crc, begun = at + rest, start + size, 0, 0
        crc, begun = zlib.crc32(ids[at:], crc), begun + len(ids) - at
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new folder and list the documents read back."""
    folder = run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer=tokenizer))
