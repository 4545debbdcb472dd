import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.vectorcodes import Codebooks, compress_vectors, tree_order

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error double"


def plain_codes(rows, parts, entries, rounds, scale=4096):
    """Codes, errors and codebooks by measuring every part against every entry."""
    ids = np.argsort([r[0] for r in rows], kind="stable")
    values = np.floor(np.array([rows[i][1] for i in ids]) * scale).astype(int).reshape(len(rows), parts, -1)
    books = values[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        distances = ((values[:, :, None] - books[None]) ** 2).sum(3)
        chosen = distances.argmin(2)
        if turn == rounds:
            return {rows[i][0]: (bytes(c), int(e)) for i, c, e in zip(ids, chosen.astype(np.uint8), distances.min(2).sum(1))}, books
        for p in range(parts):
            for e in range(books.shape[1]):
                own = values[chosen[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)


@pytest.mark.parametrize("kind", ["clusters", "noise", "copies", "few", "ties"])
def test_codes_match_a_plain_count(spark, kind):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(9000 if kind == "clusters" else 700, 16))
    if kind == "clusters":
        points = draw.normal(size=(9, 16))[draw.integers(0, 9, len(points))] + points * 0.05
    elif kind == "copies":
        points[::2] = points[0]
    elif kind == "few":
        points = points[:5]
    elif kind == "ties":
        points = draw.integers(-1, 2, points.shape).astype(float)
    rows = [(int(i), [float(x) for x in p], int(i) % 3, "x", None) for i, p in zip(draw.permutation(len(points)) * 7, points)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1e300] * 16, [1.0, 2.0]]
    vectors = spark.createDataFrame(rows + [(10**6 + i, v, None, "x", None) for i, v in enumerate(odd)], SCHEMA).repartition(3)
    codes, books = compress_vectors(vectors, parts=4, entries=16, rounds=4)
    expected, plain = plain_codes(rows, 4, 16, 4)
    assert np.array_equal(books, plain)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected


def test_far_groups_are_assigned_whole():
    draw = np.random.default_rng(1)
    points = np.concatenate([np.full((500, 2), c) + draw.integers(0, 9, (500, 2)) for c in (0, 10_000)])
    books = Codebooks(np.array([[[10_000, 10_000], [0, 0], [0, 0]]]))
    order = tree_order(points, np.array([1000]), 5)
    chosen, sums, counts = books.nearest(points[order])
    assert list(counts) == [500, 500, 0] and list(sums[1]) == list(points[:500].sum(0))
    assert (chosen == (order < 500)).all()


def test_codes_of_nothing_and_of_uneven_parts(spark):
    none = spark.createDataFrame([(1, None, None, "x", None)], SCHEMA)
    codes, books = compress_vectors(none)
    assert codes.count() == 0 and books.size == 0
    three = spark.createDataFrame([(i, [float(i), 1.0, -1.0], None, "x", None) for i in (3, 3, 4)], SCHEMA)
    codes, books = compress_vectors(three, parts=2, entries=2)
    assert books.shape == (2, 2, 2) and codes.count() == 3 and codes.agg(F.sum("error")).first()[0] == 0
