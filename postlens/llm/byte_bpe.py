"""Byte-level BPE: texts to token ids by a table of merge ranks, and back.

The merges of one split-pattern match run over a segment tree whose leaves are
the byte positions.  A leaf holds the rank of the pair that starts there, each
inner node the leftmost minimum below it, so the root names the next merge.
A merge changes three leaves at most and costs a logarithmic number of steps,
also in a text that is a single match of many thousand bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from postlens.llm.words import slices

#: Contractions, then letters, digits or other signs with an optional space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded matches remembered by a task before it starts again.
REMEMBERED_PIECES = 400_000

_NO_PAIR = 1 << 62


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class PieceMerger:
    """Merges many split-pattern matches side by side, one merge of each at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs, self.joined = np.array(sorted(pairs), np.int64).T.copy()

    def _keys(self, left: np.ndarray, right: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
        """rank * width + position of each pair: the least key is the leftmost pair of the lowest rank."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.joined[found] * width + at, _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of every piece, 32 bits each."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(i)
        for width, group in by_width.items():
            for first in range(0, len(group), step := max(1, (1 << 19) // width)):
                part = group[first : first + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        rows, place = np.arange(len(pieces)), np.arange(width)
        n = np.fromiter(map(len, pieces), np.int64, len(pieces))[:, None]
        ids = np.full((len(pieces), width), -1)
        ids[place < n] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(place < n - 1, place + 1, width) + 0 * n
        before = np.tile(place - 1, (len(pieces), 1))
        tree = np.full((len(pieces), 2 * width), _NO_PAIR)
        tree[:, width:-1] = np.where(place[:-1] < n - 1, self._keys(ids[:, :-1], ids[:, 1:], width, place[:-1]), _NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        ids, after, before, tree = (x.reshape(-1) for x in (ids, after, before, tree))

        def put(rows: np.ndarray, at: np.ndarray, keys: np.ndarray | int) -> None:
            base, node = rows * (2 * width), at + width
            tree[base + node] = keys
            while node[0] > 1:
                node = node >> 1
                low = base + 2 * node
                tree[base + node] = np.minimum(tree[low], tree[low + 1])

        while len(rows := rows[tree[rows * (2 * width) + 1] != _NO_PAIR]):
            rank, i = np.divmod(tree[rows * (2 * width) + 1], width)
            base = rows * width
            j = after[base + i]
            k = after[base + j]
            h = before[base + i]
            ids[base + i], ids[base + j], after[base + i] = rank, -1, k
            put(rows, j, _NO_PAIR)
            inner = k < width
            keys = np.full(len(rows), _NO_PAIR)
            before[(base + k)[inner]] = i[inner]
            keys[inner] = self._keys(rank[inner], ids[(base + k)[inner]], width, i[inner])
            put(rows, i, keys)
            if len(inner := np.flatnonzero(h >= 0)):
                h = h[inner]
                put(rows[inner], h, self._keys(ids[base[inner] + h], rank[inner], width, h))
        flat = ids[ids >= 0].astype(np.int32).tobytes()
        ends = (4 * np.cumsum((ids.reshape(-1, width) >= 0).sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class ByteEncoder:
    """Encodes texts; equal matches are merged once as long as they are remembered."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merger = PieceMerger(ranks)
        self.whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.Array:
        """A list of token ids for every text."""
        split = [self.split(t) for t in texts]
        pieces = set().union(*split)
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        known = self.known
        new = [p for p in pieces if p not in known]
        raw = [p.encode("utf-8") for p in new]
        whole = list(map(self.whole.get, raw))
        known.update((p, i) for p, i in zip(new, whole) if i is not None)
        parts = [k for k, i in enumerate(whole) if i is None]
        known.update(zip([new[k] for k in parts], self.merger.merge([raw[k] for k in parts])))
        ids = [b"".join(map(known.__getitem__, own)) for own in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@cache
def _encoder(rank_lines: bytes) -> ByteEncoder:
    """One encoder for all tasks of a worker process."""
    return ByteEncoder(parse_ranks(rank_lines))


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text", output: str = "ids") -> DataFrame:
    """``docs`` with the text column replaced by ``output``, an array of token ids.

    The whole text is encoded; special tokens' names in it are ordinary text.
    NULL and empty texts have no ids.  Rows are independent of each other, so
    repeated rows and NULLs elsewhere change nothing, and an empty table gives
    an empty one.  A column already named as ``output`` is replaced.
    """
    ranks = _read(rank_file)
    kept = docs.drop(text_column, output)
    keep = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in slices(batches, text_column):
            texts = [t or "" for t in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), encoder.encode(texts)], [*keep, output])

    return docs.mapInArrow(encode, StructType([*kept.schema, StructField(output, ArrayType(IntegerType()))]))


def decode_ids(docs: DataFrame, rank_file: str, ids_column: str = "ids", output: str = "decoded") -> DataFrame:
    """``docs`` with ``output``, the bytes that the token ids stand for; NULL ids give no bytes.

    An id that the rank file lacks is an error.
    """
    by_rank = {rank: token for token, rank in parse_ranks(_read(rank_file)).items()}
    tokens = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.large_binary())
    columns = docs.drop(output)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(ids_column)
            found = tokens.take(ids.flatten())
            if found.null_count:
                raise ValueError("token id without a rank")
            # Tokens lie one after the other, so a text's bytes go from its first token's start to its last one's end.
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            at = np.frombuffer(found.buffers()[1], np.int64)[ends] if len(found) else ends
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at.astype(np.int64)), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], [*batch.schema.names, output])

    return columns.mapInArrow(decode, StructType([*columns.schema, StructField(output, BinaryType())]))
