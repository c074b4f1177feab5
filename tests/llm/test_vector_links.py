import numpy as np

from learnlog.llm.vector_links import product_code, random_pairs, share_a_filter, vector_links

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_same_links_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("learnlog.llm.vector_links.BLOCK", 40)
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(60, 32)), rng.integers(1, 4, 60), 0)
    x = np.concatenate([x, np.repeat(rng.normal(size=(1, 32)), 100, 0)])
    x = (x + rng.normal(size=x.shape) * 0.12).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    rows = [(i * 3, v.tolist(), None) for i, v in enumerate(x)]
    got = {r.vec: (r.n_links, r.component) for r in vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {i * 3: (int(near[i].sum()) - 1, int(label[i]) * 3) for i in range(len(x))}
    assert sum(want[i] == got[i] for i in want) >= 0.98 * len(want)
    assert all(got[i][0] <= want[i][0] for i in want)


def test_short_vectors_share_filters_too():
    for dim, vectors in ((2, 1000), (4, 1_000_000), (8, 1_000_000), (64, 1_000_000)):
        assert share_a_filter(*random_pairs(dim, 0.95, seed=9), product_code(dim, vectors)) > 0.995


def test_odd_vectors(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [1e-30, 2e-30], [1.0, 2.0], [3e38, 3e38]]
    odd = [v + [0.0] * 30 if v and len(v) == 2 else v for v in odd]
    rows = [(i, v, "x") for i, v in enumerate(odd)] + [(8, odd[8], "x"), (None, odd[8], "x")]
    got = {r.vec: (r.n_links, r.component) for r in vector_links(spark.createDataFrame(rows, SCHEMA)).collect()}
    alone = {i: (0, i) for i in range(len(odd))}
    # (1, 2) and (1, 1) have a cosine of 0.9487.
    assert got == alone | {7: (1, 7), 8: (1, 7)}
    assert vector_links(spark.createDataFrame([], SCHEMA)).collect() == []
