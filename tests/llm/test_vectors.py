"""Vector codes and neighbour search against brute force, on made-up vectors with odd ones among them."""

import math
import random
from collections import Counter

import pytest

from postlens.llm import vector_codes
from postlens.llm.neighbour_graph import nearest_neighbours
from postlens.llm.vector_codes import compress_vectors, with_label_errors

COLUMNS = "vec_id long, embedding array<float>, label int, code string, score double"


def clustered(seed: int, n: int, size: int = 16) -> list[list[float]]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    # Multiples of 1/64 are exact as single-precision numbers.
    return [[round(64 * (c + rng.gauss(0, 0.3))) / 64 for c in rng.choice(centres)] for _ in range(n)]


ODD = [None, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15, [0.0] * 16]


@pytest.fixture(scope="module")
def rows():
    vectors = clustered(1, 700)
    vectors[100:160] = [vectors[0]] * 60
    vectors[200:205] = ODD
    return [(i, v, None if i % 7 == 0 else i % 3, "x", 0.5) for i, v in enumerate(vectors)]


def _finite(v) -> bool:
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def _codes(vectors: list[list[int]]):
    """Codes, errors and final entries by comparing every part with every entry."""
    step = len(vectors[0]) // 8
    codes, errors, books = [""] * len(vectors), [0] * len(vectors), []
    for part in range(8):
        own = [v[part * step : part * step + step] for v in vectors]
        book = [list(p) for p in own[:16]]
        for round_ in range(7):
            away = [[sum((x - y) ** 2 for x, y in zip(p, e)) for e in book] for p in own]
            best = [a.index(min(a)) for a in away]
            if round_ == 6:
                break
            for k in range(len(book)):
                if mine := [p for p, b in zip(own, best) if b == k]:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
        codes = [c + f"{b:02x}" for c, b in zip(codes, best)]
        errors = [e + min(a) for e, a in zip(errors, away)]
        books.append(book)
    return codes, errors, books


def test_codes_match_brute_force(spark, rows):
    codes, books = compress_vectors(spark.createDataFrame(rows, COLUMNS).repartition(3))
    got = {r.vec_id: r for r in with_label_errors(codes).collect()}
    kept = [r for r in rows if _finite(r[1])]
    want, errors, entries = _codes([[math.floor(4096 * x) for x in r[1]] for r in kept])
    assert books.tolist() == entries
    assert {i: (r.code, r.error) for i, r in got.items()} == {r[0]: (c, e) for r, c, e in zip(kept, want, errors)}
    sums = Counter()
    for r, e in zip(kept, errors):
        sums[r[2]] += e
    assert all(r.label_error == sums[r.label] for r in got.values())


def test_codes_of_few_short_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0], 0, "", 0.0), (1, [1.0, 2.0], 0, "", 0.0), (2, [3e38] * 9, 0, "", 0.0), (3, [], None, "", 0.0)]
    codes, books = compress_vectors(spark.createDataFrame(rows, COLUMNS))
    assert books.shape == (8, 4, 2) and all(r.error == 0 for r in codes.collect()) and codes.count() == 4
    codes, books = compress_vectors(spark.createDataFrame([], COLUMNS))
    assert codes.count() == 0 and books.size == 0 and len(vector_codes.codebook_digest(books)) == 64


def test_boxes_never_rule_out_the_nearest_entry():
    import numpy as np

    rng = np.random.default_rng(3)
    points = rng.integers(-500, 500, (1000, 2))
    points = points[vector_codes.hilbert_order(points)]
    # Neighbours on the curve are neighbours in space.
    assert np.abs(np.diff(points, axis=0)).sum(axis=1).mean() < 60
    entries = np.concatenate([points[::70], points[:2]])
    layout = vector_codes.Layout(points)
    got = np.zeros(len(points), int)
    for block, entry in layout.nearest(entries):
        got[layout.starts[block] : layout.starts[block] + vector_codes.BLOCK] = entry
    assert (got == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_neighbours_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    got = nearest_neighbours(df, df.where("vec_id % 10 = 0")).collect()
    usable = {r[0]: r[1] for r in rows if _finite(r[1]) and any(r[1])}
    want = {}
    for q in usable:
        if q % 10 == 0:
            away = sorted((math.dist(usable[q], v), i) for i, v in usable.items() if i != q)
            want |= {(q, k + 1): x for k, x in enumerate(away[:10])}
    assert len(got) == len(want)
    same = [(r.score, r.vec_id) == pytest.approx(want[r.query_id, r["rank"]]) for r in got]
    assert sum(same) >= 0.95 * len(want)
    for r in got:
        assert r.score == pytest.approx(math.dist(usable[r.query_id], usable[r.vec_id]))
    # The many copies of one vector find each other, smallest ids first.
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 110] == [0, *range(100, 109)]


def test_neighbours_of_few_and_of_other_lengths(spark):
    rows = [(1, [1.0, 0.0], 0, "", 0.0), (2, [0.0, 1.0], 0, "", 0.0), (3, [1.0], 0, "", 0.0), (3, [1.0], 0, "", 0.0), (4, [0.0, 0.0], 0, "", 0.0)]
    df = spark.createDataFrame(rows, COLUMNS)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(df, df).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
