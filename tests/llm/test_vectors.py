"""Vector search against brute force."""

import numpy as np

from storefront.llm.vector_search import SmallWorld, build_index, nearest, usable_vectors


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, size=(900, 1))).round(2)
    made[100:200] = made[100]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(950, None), (951, [0.0] * 12), (952, [float("nan")] * 12), (953, [None] * 12), (None, [1.0] * 12), rows[5]]
    vectors = usable_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")).checkpoint()
    found = nearest(build_index(vectors, 11), vectors.filter("vec_id % 20 = 0"), 10)
    made, hits, lists = made.astype(np.float32).astype(float), 0, {}
    for row in found.orderBy("query_id", "rank").collect():
        lists.setdefault(row["query_id"], []).append(row["vec_id"])
        assert abs(row["score"] - made[row["query_id"]] @ made[row["vec_id"]]) < 1e-9
    for q in range(0, 900, 20):
        score = made @ made[q]
        best = [i for i in np.lexsort((np.arange(900), -score)).tolist() if i != q][:10]
        hits += len(set(best) & set(lists[q]))
    assert hits >= 0.9 * 10 * 45


def test_large_graph_finds_what_brute_force_finds():
    """With thousands of vectors in one shard, walks depend on the links and not on an exhaustive start."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 24))
    made = (centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 24)) / 2).astype(np.float32)
    near, score = SmallWorld.build(made).search(made[:300], 128)
    true = np.argsort(-(made[:300] @ made.T), axis=1)[:, :20]
    assert np.allclose(score[:, :20], np.take_along_axis(made[:300] @ made.T, near[:, :20], 1), rtol=1e-4)
    hits = [len(set(a) & set(b)) for a, b in zip(true.tolist(), near[:, :20].tolist())]
    assert np.mean(hits) >= 0.9 * 20


def test_no_vectors(spark):
    vectors = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest(build_index(vectors, 3), vectors, 2).count() == 0
