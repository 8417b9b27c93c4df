"""Fast exact tokenising: each distinct chunk of a batch is encoded once.

Tokenizers whose merges never cross white space give the same ids for a text as
for its chunks in turn.  A batch is split into chunks and dictionary-encoded in
Arrow; only chunks not seen before go to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

KNOWN_BYTES = 40_000_000  # about the memory of known chunks after which a worker begins to forget
SLICE_BYTES = 4_000_000  # text handled at once


def model_file(name: str, path: str | None = None) -> bytes:
    """A tokenizer file's content, from ``path`` or else from the folder in TOKENIZER_DIR.

    It is read where the job is submitted and sent to the executors, which need
    no copy of their own."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def send(spark: SparkSession, content: bytes):
    """A tokenizer file (a few MB, whatever the data) as a broadcast variable."""
    return spark.sparkContext.broadcast(content)


class Memory:
    """Remembers what ``make`` gives for keys (strings or bytes), up to a bound in bytes.

    Keys not met for a while are forgotten."""

    def __init__(self, make: Callable[[list], Iterable]):
        self.make, self.known, self.older, self.held = make, {}, {}, 0

    def __call__(self, keys: list) -> list:
        if self.held > KNOWN_BYTES:
            self.known, self.older, self.held = {}, self.known, 0
        known, older = self.known, self.older
        if missed := [k for k in keys if k not in known]:
            self.held += sum(map(len, missed)) + 200 * len(missed)  # a dictionary entry takes about 200 bytes
            known.update((k, older[k]) for k in missed if k in older)
            new = [k for k in missed if k not in older]
            known.update(zip(new, self.make(new)))
        return [known[k] for k in keys]


class ChunkEncoder:
    """Token ids of lists of chunks, remembering those of earlier chunks.

    ``encode`` turns new chunks into their ids, each as the bytes of 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.recall = Memory(encode)

    def __call__(self, chunks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and where each list's ids start and end in it."""
        words = chunks.flatten().dictionary_encode()
        parts = self.recall(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts, ids = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), np.int32)
        which = words.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(starts[which] - ends[:-1], lengths) + np.arange(ends[-1])
        bounds = chunks.offsets.to_numpy().astype(np.int64)
        return ids[at], ends[bounds - bounds[0]]


@lru_cache(maxsize=2)
def _tokenizer(content: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode())


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> ChunkEncoder:
    """For a tokenizers file that lower-cases, drops white space and never merges across it."""
    tokenizer = _tokenizer(content)

    def encode(words: list[str]) -> Iterator[bytes]:
        """Many words in one call, told apart by where their tokens stand."""
        for at in range(0, len(words), 500):
            some = words[at:at + 500]
            found = tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0, *(len(w) + 1 for w in some)])
            bounds = np.searchsorted([a for a, _ in found.offsets], starts).tolist()
            ids = np.array(found.ids, np.int32).tobytes()
            yield from (ids[4 * a:4 * b] for a, b in zip(bounds, bounds[1:]))

    return ChunkEncoder(encode)


def id_type(content: bytes) -> np.dtype:
    """The smallest unsigned type that holds every id."""
    return np.min_scalar_type(_tokenizer(content).get_vocab_size() - 1)


def encode_words(texts: pa.Array, content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts (NULL: empty), flat, and each text's bounds among them."""
    texts = pc.fill_null(texts, "")
    # The tokenizer lower-cases and parts letters from signs itself.  Doing so first makes
    # many chunks equal; accents set after a letter and special tokens would not survive it.
    if not pc.any(pc.match_substring_regex(texts, r"\p{M}|<\|")).as_py():
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,!*#$%&|])", r"\1 \2")
    return word_encoder(content)(pc.ascii_split_whitespace(texts))


def slices(batch: pa.RecordBatch, text_column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in stretches of about ``most_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    stretch = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
