"""Pack token sequences of documents into fixed-length training sequences.

Harmonic packing: a piece of length n belongs to class k when k pieces of its
length fit one sequence but k + 1 don't, and every sequence of class k holds
exactly k pieces.  A piece therefore needs to know nothing about other
pieces, so every task packs its own documents without a shuffle, in one pass
and with a bounded number of waiting pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from postlens.llm.words import slices, words_of

#: Token ids of words remembered by a worker before it starts again.
REMEMBERED_IDS = 4_000_000

#: A word of its own to any such tokenizer, and hardly ever in a text.
_MARK = "\x01"

PIECES = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class WordEncoder:
    """Token ids of texts, encoding every distinct word once.

    For tokenizers that split at white space before anything else, so that a
    text's ids are those of its words in order.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()
        self.mark_id = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[-1]

    def forget(self) -> None:
        # Hashes of known words in order, and where each one's ids lie.
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words and remember them; ``keys`` are their hashes in order."""
        coded = self.encode_words(words)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), "<u4")])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word; they go to the tokenizer as one text with marks between them."""
        if any(_MARK in w for w in words):
            return [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
        out = []
        for i in range(0, len(words), 200):
            text = f" {_MARK} ".join([*words[i : i + 200], ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
            raw = ids.tobytes()
            out += [raw[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the n + 1 offsets of the texts."""
        words = words_of(texts, lower=False)
        distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        at_or_after = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at_or_after] != distinct)
        starts, ends, raw = words.starts[at[new]].tolist(), words.ends[at[new]].tolist(), words.data.tobytes()
        self.learn(distinct[new], [raw[a:b].decode("utf-8") for a, b in zip(starts, ends)])
        known = np.searchsorted(self.keys, distinct)
        begin, per_word = self.starts[known], self.sizes[known][which]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        ids = self.ids[np.repeat(begin[which] - ends[:-1], per_word) + np.arange(ends[-1])]
        return ids, ends[words.first]


@cache
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(definition)


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cut n tokens into pieces that fill their class's share of a sequence but for capacity / 128 tokens."""
    out = [capacity] * (n // capacity)
    n %= capacity
    while n:
        k = capacity // n
        if capacity // k - n <= capacity // 128:
            out.append(n)
            break
        out.append(capacity // (k + 1))
        n -= out[-1]
    return out


class HarmonicPacker:
    """Deals pieces to sequences; ``closed`` collects finished rows (piece..., sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def add(self, piece: tuple, length: int) -> None:
        k = self.capacity // length
        group = self.waiting.setdefault(k, [])
        group.append((length, piece))
        if len(group) == k:
            self._close(self.waiting.pop(k))

    def _close(self, group: list[tuple]) -> None:
        offset = 0
        for length, piece in group:
            self.closed.append((*piece, self.sequence, offset))
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        """Put the pieces of unfilled sequences together, longest first, each where it first fits."""
        rest = sorted((x for g in self.waiting.values() for x in g), key=lambda x: -x[0])
        self.waiting.clear()
        bins: list[list] = []
        for length, piece in rest:
            home = next((b for b in bins if b[0] >= length), None)
            if home is None:
                bins.append(home := [self.capacity, []])
            home[0] -= length
            home[1].append((length, piece))
        for _, group in bins:
            self._close(group)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of every document's token ids with their place in a training sequence.

    One row per piece: the id column, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (the document's ids with the closing ``end_id``), ``sequence_id`` and
    ``offset``.  Every id lies in exactly one piece, and pieces follow each
    other in a sequence without gaps.

    A NULL or empty text has the end id alone.  Repeated rows are packed each
    on their own; a NULL id is kept; an empty table gives no rows.  Columns
    other than the two named are not read.  ``tokenizer_path`` is a tokenizer
    definition that splits at white space first; the driver reads it once.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.schema[id_column].dataType
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        kinds = None

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.closed)) or [()] * len(names)
            packer.closed = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in slices(batches, "text"):
            kinds = [batch.column("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            ids, at = encoder.encode(batch.column("text"))
            for i, doc in enumerate(batch.column("id").to_pylist()):
                own = np.append(ids[at[i] : at[i + 1]], np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(own), capacity):
                    packer.add((doc, start, length, own[start : start + length].tobytes(), len(own)), length)
                    start += length
            yield rows()
        packer.finish()
        if kinds:
            yield rows()

    columns = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(pack, f"`{id_column}` {id_type.simpleString()}, {PIECES}")
