"""Compress vectors to one byte for each of their parts, with codebooks learned on whole numbers.

A vector is cut into equal parts, and each part position has a small codebook.
Learning moves every codebook entry to the mean of the parts nearest to it,
round after round.  The parts never move, so they are laid out once: along a
Hilbert curve, in flat blocks of neighbours that know their bounding box and
their sum.  In each round a block compares its box with the entries first.
Entries that are farther from the whole box than another one is from its
farthest corner are out; if one is left, the block's sum goes to it as it is,
and otherwise the parts are compared with the few entries left.

Everything is exact, so the codes don't depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpointed

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Whole numbers are components times this, rounded down.
SCALE = 4096

#: Vectors laid out together, and parts in one block.
CHUNK = 8192
BLOCK = 128


def is_finite(vector: Column) -> Column:
    """The vector is there, and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd, F.lit(False))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Indexes of whole-number points along a Hilbert curve through their bounding box."""
    axes = min(points.shape[1], 62)
    bits = max(1, min(8, 62 // axes))
    points = points[:, :axes]
    low = points.min(axis=0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(points.max(axis=0) - low, 1)).T.copy()
    # From the finest cell outwards, undo the turns and flips of the curve's cells.
    for b in range(bits - 1, 0, -1):
        below = (1 << b) - 1
        for i in range(axes):
            far = x[i] >> b & 1 == 1
            swap = np.where(far, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(far, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(axes):
            keys = keys << 1 | x[i] >> b & 1
    return np.argsort(keys, kind="stable")


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Components as whole numbers, one row a vector, filled up with zeros to ``width``.

    Larger numbers than squared distances in 64 bits allow are held at that bound.
    """
    limit = 2 ** ((61 - width.bit_length()) // 2)
    n = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    row = np.repeat(np.arange(len(n)), n)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = np.clip(np.floor(flat * SCALE), -limit, limit)
    return out


class Layout:
    """One part position of a chunk: its parts in Hilbert order, and the boxes and sums of their blocks."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.starts = np.arange(0, len(points), BLOCK)
        self.low = np.minimum.reduceat(points, self.starts)
        self.high = np.maximum.reduceat(points, self.starts)
        self.sums = np.add.reduceat(points, self.starts)

    def nearest(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
        """For each block, the number of the entry nearest to all its parts, or one number for each part."""
        low, high = self.low[:, None] - entries, entries - self.high[:, None]
        at_least = (np.maximum(np.maximum(low, high), 0) ** 2).sum(axis=2)
        at_most = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        possible = at_least <= at_most.min(axis=1)[:, None]
        # Of equal entries only the first can win.
        for block, start in enumerate(self.starts):
            some = np.flatnonzero(possible[block])
            if len(some) == 1:
                yield block, int(some[0])
                continue
            away = self.points[start : start + BLOCK, None] - entries[some]
            yield block, some[np.einsum("nem,nem->ne", away, away).argmin(axis=1)]


def _chunks(vectors: DataFrame, width: int) -> DataFrame:
    """Chunks of vectors laid out for comparison: ids, labels, order and points of all part positions."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(start, CHUNK)
                parts = np.split(whole_numbers(rows.column("vector"), width), PARTS, axis=1)
                orders = [hilbert_order(p) for p in parts]
                points = np.stack([p[o] for p, o in zip(parts, orders)])
                lists = [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c)) for c in ("id", "label")]
                raw = [pa.array([np.stack(orders).astype(np.int32).tobytes()]), pa.array([points.tobytes()])]
                yield pa.RecordBatch.from_arrays([*lists, *raw], ["ids", "labels", "orders", "points"])

    kinds = dict(vectors.dtypes)
    return checkpointed(vectors.mapInArrow(lay_out, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, orders binary, points binary"))


def _layouts(row: dict, width: int) -> list[Layout]:
    return [Layout(p) for p in np.frombuffer(row["points"], np.int64).reshape(PARTS, -1, width // PARTS)]


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry at the mean of the parts nearest to it, rounded down."""
    width = books.shape[0] * books.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for points in batch.column("points"):
                for total, book, layout in zip(totals, books, _layouts({"points": points.as_py()}, width)):
                    for block, entry in layout.nearest(book):
                        start = layout.starts[block]
                        points_here = layout.points[start : start + BLOCK]
                        if isinstance(entry, int):
                            total[entry, 1:] += layout.sums[block]
                            total[entry, 0] += len(points_here)
                        else:
                            np.add.at(total[:, 1:], entry, points_here)
                            total[:, 0] += np.bincount(entry, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    # One sum for each component of each entry, whatever the number of vectors.
    sums = chunks.select("points").mapInArrow(add_up, "cell bigint, total bigint")
    sums = sums.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    cells = {r.cell: int(r.total) for r in sums.collect()}
    out, step = books.copy(), books.shape[2] + 1
    for i, entry in enumerate(out.reshape(-1, books.shape[2])):
        if n := cells[i * step]:
            entry[:] = [cells[i * step + 1 + j] // n for j in range(len(entry))]
    return out


def _codes(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    width = books.shape[0] * books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["orders", "points"]).to_pylist()):
                orders = np.frombuffer(row["orders"], np.int32).reshape(PARTS, -1)
                codes, error = np.zeros(orders.shape[::-1], np.uint8), np.zeros(orders.shape[1], np.int64)
                for part, layout in enumerate(_layouts(row, width)):
                    chosen = np.zeros(len(layout.points), np.int64)
                    for block, entry in layout.nearest(books[part]):
                        chosen[layout.starts[block] : layout.starts[block] + BLOCK] = entry
                    codes[orders[part], part] = chosen
                    error[orders[part]] += ((layout.points - books[part][chosen]) ** 2).sum(axis=1)
                digits = codes.tobytes().hex()
                text = [digits[at : at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)]
                ids, labels = (batch.column(c)[i].values for c in ("ids", "labels"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text), pa.array(error)], ["id", "label", "code", "error"])

    kinds = {name: kind.removeprefix("array<").removesuffix(">") for name, kind in chunks.dtypes}
    return chunks.mapInArrow(assign, f"id {kinds['ids']}, label {kinds['labels']}, code string, error bigint")


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    The frame has the id column, ``label``, ``code`` (two hex digits a part)
    and ``error``, the squared distance to what the code stands for.
    Codebooks start from the vectors with the smallest ids.

    Vectors that are NULL or hold NULL or non-finite components are left out.
    Vectors of other lengths than the longest, or than a multiple of the
    parts, are filled up with zeros.  Repeated rows count each.  With fewer
    vectors than entries the codebooks are smaller; without any, both results
    are empty.  Other columns are not read.
    """
    rows = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].alias("vector"), vectors[label_column].alias("label"))
    rows = rows.where(is_finite(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(ENTRIES).collect()]
    books = whole_numbers(pa.array(first, pa.list_(pa.float64())), width).reshape(-1, PARTS, width // PARTS).swapaxes(0, 1)
    chunks = _chunks(rows, width)
    if first:
        for _ in range(ROUNDS):
            books = _moved(chunks, books)
    return _codes(chunks, books).withColumnRenamed("id", id_column), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all vectors of the same label; those without one go together."""
    codes = checkpointed(codes)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
