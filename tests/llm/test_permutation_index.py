import numpy as np

from staffline.llm import permutation_index as index


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).round(3)
    x[100:1100] = x[100]  # a third of the vectors are equal
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [None] * 16), (5005, [])]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    usable = index.usable_vectors(vectors)
    assert usable.count() == 3000
    got = index.search_index(usable.where("vec_id % 50 = 0"), index.build_index(usable), 10).toPandas()
    hits = 0
    for query in range(0, 3000, 50):
        score = x @ x[query]
        order = [k for k in np.lexsort((np.arange(3000), -score)) if k != query][:10]
        found = got[got.query_id == query].sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11))
        assert np.allclose(found.score, score[found.vec_id]) and (np.diff(found.score) <= 1e-12).all()
        hits += len(set(order) & set(found.vec_id))
    assert hits >= 0.9 * 600
    assert index.search_index(usable.where("vec_id < 0"), index.build_index(usable.where("vec_id < 0")), 5).count() == 0
