"""Which word follows the two words before it, over all texts of any size.

Texts are kept in blocks.  A block names each pair of (two previous words, next
word) that it holds once, with how often training texts have it there, and
sends these codes to the bucket of their two previous words.  There all counts
of a context meet: the word seen most often after it is the guess for the next
one.  Every block gets back how well each of its pairs was guessed.

Counts of training texts never include the occurrence that is being guessed.
A context is told apart by 46 bits of its hash and a next word by 18.  Very
common contexts send one code per block and next word, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import Words, mixed, slices, words_of

BLOCKS_PER_BUCKET = 3

_NEXT_BITS = np.uint64(18)
_NEXT = np.uint64((1 << 18) - 1)
_END = np.uint64(0x5851F42D4C957F2D)

#: States of a guess: nothing to go by, or how often the context was seen and the share of its best next word.
_SEEN, _SHARES = 7, 5
STATES = 1 + _SEEN * _SHARES


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` as ``block`` and ``rows``, a compressed Arrow stream of at most SLICE_BYTES of text or one row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
        for part in slices(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as stream:
                stream.write_batch(part)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["rows"])

    return docs.mapInArrow(pack, "rows binary").select(F.monotonically_increasing_id().alias("block"), "rows")


def block_rows(rows: pa.Scalar) -> pa.RecordBatch:
    """The batch that ``text_blocks`` packed."""
    with pa.ipc.open_stream(rows.as_buffer()) as stream:
        return stream.read_next_batch()


def _codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Code of context and next word for every token, each text's end included, and the text it belongs to."""
    n_texts = len(words.first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(words.first) + 1)
    tokens = np.full(len(text), _END)
    tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(n_texts), np.diff(words.first))] = words.hashes
    last, before = np.full((2, len(tokens)), _END)
    last[1:], before[2:] = tokens[:-1], tokens[:-2]
    before[words.first[:-1] + np.arange(n_texts)] = _END
    context = mixed(last * np.uint64(3) + mixed(before))
    return context & ~_NEXT | mixed(tokens) & _NEXT, text


def _planes(values: np.ndarray) -> bytes:
    """Compressed, with bytes of equal weight side by side, since those of sorted or small numbers are alike."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())


def _bytes(column: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    for value in column:
        yield np.frombuffer(zstandard.decompress(value.as_buffer()), np.uint8).reshape(width, -1)


def _from_planes(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.ascontiguousarray(p.T).view(kind).reshape(-1) for p in _bytes(column, np.dtype(kind).itemsize)]


def _state(seen: np.ndarray, best: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """Twice the state of a guess, plus one if it is right."""
    level = np.minimum(np.log2(np.maximum(seen, 1)), _SEEN - 1).astype(np.uint8)
    share = (best * (_SHARES - 1) // np.maximum(seen, 1)).astype(np.uint8)
    return np.where(seen > 0, 2 * (1 + level * _SHARES + share) + hit, 0).astype(np.uint8)


def guesses(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State of the guess at each of the sorted distinct ``codes``: seen from outside, and by one of the counted occurrences.

    Of next words seen equally often, the one with the lower code is guessed.
    """
    context = codes >> _NEXT_BITS
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    size = np.diff(np.append(starts, len(codes)))
    group = np.repeat(np.arange(len(starts)), size)
    order = np.lexsort((-counts, group))
    first, second = order[starts], order[np.minimum(starts + 1, len(codes) - 1)]
    best, next_best = counts[first], np.where(size > 1, counts[second], 0)
    seen = np.add.reduceat(counts, starts)
    top = np.arange(len(codes)) == first[group]
    others = _state(seen[group], best[group], top & (seen[group] > 0))
    left = (best - 1 > next_best) | (best - 1 == next_best) & (best > 1) & ((size == 1) | (first < second))
    stays = top & left[group]
    rest = np.where(top, np.where(stays, best[group] - 1, next_best[group]), best[group])
    return others, _state(seen[group] - 1, rest, stays)


def guess_next_words(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """For every block and bucket: ``states``, both guesses at each code that the block sent, in the order of codes."""
    buckets = n_blocks // BLOCKS_PER_BUCKET + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([-(-(i << 32) // buckets) << 32 for i in range(1, buckets)], np.uint64)
        for batch in batches:
            for block, rows in zip(batch.column("block"), batch.column("rows")):
                part = block_rows(rows)
                codes, text = _codes(words_of(part.column("text")))
                trains = part.column("trains").to_numpy(zero_copy_only=False)[text]
                codes, which = np.unique(codes, return_inverse=True)
                counts = np.bincount(which, trains, len(codes)).astype(np.uint32)
                at = np.concatenate([[0], np.searchsorted(codes, edges), [len(codes)]])
                full = np.flatnonzero(np.diff(at))
                cut = lambda values: pa.array([_planes(values[at[i] : at[i + 1]]) for i in full], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int64()), pa.array([block.as_py()] * len(full), pa.int64()), cut(codes), cut(counts)],
                    ["bucket", "block", "codes", "counts"],
                )

    def meet(table: pa.Table) -> pa.Table:
        sent = _from_planes(table.column("codes"), np.uint64)
        ends = np.cumsum([len(s) for s in sent])[:-1]
        codes, which = np.unique(np.concatenate(sent), return_inverse=True)
        counts = np.bincount(which, np.concatenate(_from_planes(table.column("counts"), np.uint32)), len(codes)).astype(np.int64)
        states = np.stack(guesses(codes, counts), 1)[which]
        return pa.table([table.column("bucket"), table.column("block"), pa.array([_planes(s) for s in np.split(states, ends)], pa.binary())], ["bucket", "block", "states"])

    sent = blocks.mapInArrow(send, "bucket bigint, block bigint, codes binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(meet, "bucket bigint, block bigint, states binary")


def token_states(words: Words, trains: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """State of the guess at every token of a block, ends included, and the text of each token."""
    codes, text = _codes(words)
    _, which = np.unique(codes, return_inverse=True)
    states = np.concatenate(list(_bytes(answers.sort_by("bucket").column("states"), 2)), 1)
    return states[trains[text].astype(np.int8), which], text
