"""Approximate nearest neighbours by beam search through pruned graphs.

Vectors are dealt to shards of bounded size.  In each shard a directed graph
is grown: a vector's place is searched in the graph so far, and of all that
the search came across it keeps the neighbours that no nearer neighbour leads
to already.  A query walks every shard's graph from a central vector towards
itself, always on from the nearest vectors that it has seen.

All searches of a batch go on step by step together, so the work is done on
whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.vector_codes import is_finite
from postlens.operators.relational import top_rows_per_group
from postlens.session import checkpointed

#: Vectors in one shard, about.
SHARD = 8192
#: Queries that search a shard together.
QUERIES = 1024
#: Outgoing edges of a vector at most.
DEGREE = 32
#: An edge goes if a nearer neighbour is so many times closer to its end.
RELAXED = 1.2
#: Nearest vectors that a search keeps: while the graph grows, and for queries.
BUILD_BEAM = 64
QUERY_BEAM = 160
#: Vectors that a search goes on from in one step.
STEP = 4
#: Vectors that are put into the graph together, at most.
BATCH = 512


def _distances(points: np.ndarray, which: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances of each target (row) to the points named in its row; infinite for -1."""
    row, col = np.nonzero(which >= 0)
    away = points[which[row, col]] - targets[row]
    out = np.full(which.shape, np.inf)
    out[row, col] = np.einsum("nd,nd->n", away, away)
    return out


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each target the nearest points that a walk from ``start`` finds, nearest first, and their squared distances.

    Missing places hold -1.  A walk ends when it has gone on from all points in its beam.
    """
    n = len(targets)
    found = np.full((n, beam), -1)
    found[:, 0] = start
    away = np.full((n, beam), np.inf)
    away[:, 0] = _distances(points, found[:, :1], targets)[:, 0]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for -1
    seen[:, [start, -1]] = True
    open_ = found >= 0
    while len(going := np.flatnonzero(open_.any(axis=1))):
        # The nearest points not gone on from yet.
        rank = np.cumsum(open_[going], axis=1)
        now = open_[going] & (rank <= STEP)
        at = np.full((len(going), STEP), -1)
        row, col = np.nonzero(now)
        at[row, rank[row, col] - 1] = found[going[row], col]
        open_[going[row], col] = False
        next_ = np.where(at[:, :, None] < 0, -1, edges[at]).reshape(len(going), -1)
        next_.sort(axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_[seen[going[:, None], next_]] = -1
        seen[going[:, None], next_] = True
        both = np.concatenate([found[going], next_], axis=1)
        both_away = np.concatenate([away[going], _distances(points, next_, targets[going])], axis=1)
        both_open = np.concatenate([open_[going], next_ >= 0], axis=1)
        best = np.argsort(both_away, axis=1, kind="stable")[:, :beam]
        take = lambda x: np.take_along_axis(x, best, axis=1)
        found[going], away[going], open_[going] = take(both), take(both_away), take(both_open)
    return found, away


def pruned(points: np.ndarray, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each of ``own`` up to DEGREE of its candidates (-1 for none), nearest first, that no kept one is much closer to."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    away = _distances(points, candidates, points[own])
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    places = points[candidates] - points[own][:, None]
    inner = places @ places.swapaxes(1, 2)
    norm = np.einsum("ncc->nc", inner)
    between = norm[:, :, None] + norm[:, None] - 2 * inner
    out = np.full((len(own), DEGREE), -1)
    rows, left = np.arange(len(own)), np.isfinite(away)
    for i in range(DEGREE):
        if not left.any():
            break
        first = left.argmax(axis=1)
        some = left[rows, first]
        out[some, i] = candidates[some, first[some]]
        left &= RELAXED**2 * between[rows, first] > away
        left[rows, first] = False
    return out


def grow_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Outgoing edges of every point (-1 for none), and the central point where searches start."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    rng = np.random.default_rng(n)
    edges = np.full((n, DEGREE), -1)
    order = rng.permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        # As many as are there already, so that every batch finds enough to hold on to.
        new = order[done : done + min(done, BATCH)]
        near, _ = beam_search(points, edges, start, points[new], BUILD_BEAM)
        edges[new] = pruned(points, new, near)
        # The way back: each neighbour gets an edge to the new point, and is pruned if it has too many.
        ends, origins = edges[new].ravel(), np.repeat(new, DEGREE)
        ends, origins = ends[ends >= 0], origins[ends >= 0]
        by_end = np.argsort(ends, kind="stable")
        ends, origins = ends[by_end], origins[by_end]
        targets, first, times = np.unique(ends, return_index=True, return_counts=True)
        back = np.full((len(targets), times.max()), -1)
        back[np.repeat(np.arange(len(targets)), times), np.arange(len(ends)) - np.repeat(first, times)] = origins
        for at in range(0, len(targets), BATCH):
            some = slice(at, at + BATCH)
            wide = np.concatenate([edges[targets[some]], back[some]], axis=1)
            wide = np.take_along_axis(wide, np.argsort(wide < 0, axis=1, kind="stable"), axis=1)
            full = (wide >= 0).sum(axis=1) > DEGREE
            edges[targets[some][~full]] = wide[~full, :DEGREE]
            if full.any():
                edges[targets[some][full]] = pruned(points, targets[some][full], wide[full])
        done += len(new)
    return edges, start


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def index_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """Shards with a graph each, from rows of ``id`` and ``vector``; equal vectors are one point with its ``copies`` smallest ids."""
    # Ranked before they are brought together, so a vector of very many rows costs each task a few of them.
    points = top_rows_per_group(rows, ["vector"], [F.asc("id")], copies).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = checkpointed(points.withColumn("size", F.size("vector")))
    shards = points.groupBy("size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = points.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        ids = shard.column("ids").to_pylist()
        shard = shard.take(sorted(range(len(ids)), key=ids.__getitem__))
        matrix = _matrix(shard.column("vector"))
        edges, start = grow_graph(matrix)
        ids = shard.column("ids").combine_chunks()
        ids = ids.cast(pa.list_(ids.type.value_type))
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        raw = [pa.array([x.tobytes()], pa.binary()) for x in (matrix, edges.astype(np.int32))]
        return pa.table([*[shard.column(c)[:1] for c in ("size", "shards", "shard")], ids, *raw, pa.array([start], pa.int32())], ["size", "shards", "shard", "ids", "points", "edges", "start"])

    kind = dict(points.dtypes)["ids"]
    # One shard in a task: they are few rows, but much work.
    dealt = dealt.repartitionByRange(-(-points.count() // SHARD) or 1, "size", "shard")
    graphs = dealt.groupBy("size", "shard").applyInArrow(build, f"size int, shards int, shard int, ids array<{kind}>, points binary, edges binary, start int")
    return checkpointed(graphs)


def _element(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.elementType.simpleString()


def _query_blocks(queries: DataFrame) -> DataFrame:
    """Up to QUERIES queries of one length in a row."""
    kind = dict(queries.dtypes)["id"]
    tasks = -(-queries.count() // QUERIES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector"))
            for size in sizes.unique():
                own = batch.filter(pa.compute.equal(sizes, size))
                for at in range(0, len(own), QUERIES):
                    some = own.slice(at, QUERIES)
                    ids = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.column("id"))
                    yield pa.RecordBatch.from_arrays([pa.array([size.as_py()], pa.int32()), ids, pa.array([_matrix(some.column("vector")).tobytes()])], ["size", "query_ids", "targets"])

    return queries.repartition(max(1, tasks), "id").mapInArrow(pack, f"size int, query_ids array<{kind}>, targets binary")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank`` from 1, the id column and ``score``.

    ``queries`` has the same two columns.  A row with the query's own id is no
    candidate.  ``score`` is the Euclidean distance of the original vectors in
    double precision; ties go to the smaller id.

    Vectors that are NULL or zero or hold NULL or non-finite components take
    no part, and vectors of different lengths aren't compared.  Repeated
    query rows share one result; repeated candidate rows with one id count
    once.  Without candidates there are no rows.  Other columns are not read.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(df[id_column].alias("id"), df[vector_column].alias("vector"))
        return rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)).distinct()

    graphs = index_vectors(usable(vectors), k + 1)
    counts = graphs.groupBy("size").agg(F.max("shards").alias("shards"))
    blocks = _query_blocks(usable(queries)).join(counts, "size")
    blocks = blocks.withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)"))).drop("shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                array = lambda c, kind: np.frombuffer(batch.column(c)[i].as_buffer(), kind)
                points, targets = (array(c, np.float64).reshape(-1, size) for c in ("points", "targets"))
                edges = array("edges", np.int32).reshape(-1, DEGREE).astype(np.int64)
                found, away = beam_search(points, edges, batch.column("start")[i].as_py(), targets, max(QUERY_BEAM, 2 * k))
                # One more than wanted, since the query itself may be among them.
                row, col = np.nonzero(found[:, : k + 1] >= 0)
                ids = batch.column("ids")[i].values.take(pa.array(found[row, col]))
                query = batch.column("query_ids")[i].values.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([query, ids, pa.array(np.sqrt(away[row, col]))], ["query_id", "ids", "score"])

    kinds = f"query_id {_element(blocks, 'query_ids')}, ids {_element(graphs, 'ids')}, score double"
    found = blocks.join(graphs.drop("shards"), ["size", "shard"]).mapInArrow(search, kinds)
    found = found.select("query_id", F.explode("ids").alias(id_column), "score").where(~F.col("query_id").eqNullSafe(F.col(id_column)))
    return top_rows_per_group(found, ["query_id"], [F.asc("score"), F.asc(id_column)], k, "rank").select("query_id", "rank", id_column, "score")
