"""Vector codes against a search of all entries, and the limits of the lossy round trip."""

import math
import random

import numpy as np

from retailstar.llm.vector_codes import decode, encode, integer_vectors, learn, nearest, written


def by_hand(rows, parts, entries, rounds):
    """Codebooks, and per row the index and distance of each part, by comparing every part with every entry."""
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for _, v in rows]

    def near(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), i) for i, e in enumerate(book))

    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for c in cut:
                groups.setdefault(near(c[p], books[p])[1], []).append(c[p])
            books[p] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    coded = []
    for (i, _), c in zip(rows, cut):
        found = [near(c[p], books[p]) for p in range(parts)]
        coded.append((i, "".join(f"{at:02x}" for _, at in found), sum(d for d, _ in found)))
    return books, sorted(coded)


def test_search_finds_the_nearest_entry_and_the_first_of_ties():
    random_ = np.random.default_rng(5)
    for width, spread in ((1, 3), (2, 2), (3, 50), (8, 5000)):
        parts, entries = (random_.integers(-spread, spread + 1, (n, width)) for n in (400, 13))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        index, best = nearest(parts, entries)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_codes_equal_those_by_hand(spark):
    random_ = random.Random(3)
    rows = [(i, [random_.gauss(i % 5, 0.3) for _ in range(6)]) for i in range(90)] + [(200 + i, [0.25] * 6) for i in range(40)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "i long, v array<double>, code string").repartition(3)
    whole = integer_vectors(table, "i", "v")
    books = learn(whole, parts=3, entries=7, rounds=4)
    want, coded = by_hand(rows, 3, 7, 4)
    assert [b.tolist() for b in books] == want
    assert written(books) == ",".join(str(x) for b in want for e in b for x in e)
    got = encode(whole, books)
    assert sorted(tuple(r) for r in got.collect()) == coded
    back = {r["_id"]: r for r in got.withColumn("v", decode(books)).collect()}
    for i, v in rows:
        # The error is that of the scaled vector, which rounding down moved by less than one.
        distance = sum((4096 * (x - y)) ** 2 for x, y in zip(v, back[i]["v"])) ** 0.5
        assert abs(distance - back[i]["error"] ** 0.5) <= 6 ** 0.5


def test_few_and_extreme_vectors(spark):
    empty = integer_vectors(spark.createDataFrame([], "i long, v array<float>"), "i", "v")
    assert learn(empty) == [] and encode(empty, []).count() == 0
    two = integer_vectors(spark.createDataFrame([(1, [3e38, -3e38, 0.5]), (1, [0.0, 0.0, 0.0])], "i long, v array<float>"), "i", "v")
    books = learn(two)
    assert [len(b) for b in books] == [2, 2, 2]
    assert sorted(r["error"] for r in encode(two, books).collect()) == [0, 0]
