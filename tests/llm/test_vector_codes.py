"""Vector codes against learning and assigning by brute force."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from storefront.llm.vector_codes import build_tree, compress_vectors, nearest_entries


def plain(rows, parts=16, entries=64, rounds=2):
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    made = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = made[:entries].transpose(1, 0, 2).copy()

    def assign():
        distances = ((made[:, :, None] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(parts):
            for entry in set(codes[:, part]):
                mine = codes[:, part] == entry
                books[part, entry] = made[mine, part].sum(0) // mine.sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += int(error)
    return [(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)]


@pytest.mark.parametrize("count", [3, 1500])
def test_equals_brute_force(spark, count):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(count, 32)).round(1)
    made[count // 2 :: 3] = made[0]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(made)]
    odd = [(9001, None, 1), (9002, [float("nan")] * 32, 1), (9003, [None] + [1.0] * 31, 1), (9004, [float("inf")] * 32, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows[::-1] + odd], "vec_id long, embedding array<float>, label int, code string")
    assert sorted(tuple(row) for row in compress_vectors(frame).collect()) == plain(rows)


def test_tree_finds_the_nearest_of_equal_entries():
    rng = np.random.default_rng(8)
    for width, entries in ((1, 200), (2, 64), (4, 256), (3, 5)):
        # A narrow range of values makes many equal entries and equal distances.
        book, queries = rng.integers(-6, 6, (entries, width)), rng.integers(-8, 8, (3000, width))
        distances = ((queries[:, None] - book[None]) ** 2).sum(2)
        number, best = nearest_entries(build_tree(book), queries)
        assert (number == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
