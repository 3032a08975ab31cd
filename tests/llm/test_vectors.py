"""Vector operators against brute force, with copies and unusable vectors."""

import numpy as np

from starweave.llm import vector_dedup, vector_search
from starweave.session import stored


def vectors(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(600, 16))
    x[300:400] = x[:100] + r.normal(scale=0.05, size=(100, 16))
    x[400:420] = x[0]
    rows = [(i, [float(v) for v in x[i].astype(np.float32)], i % 100 % 3) for i in range(600)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, [1.0, None] + [0.0] * 14, 1), (604, rows[0][1], None), (605, [1.0], 0)]
    return stored(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), "made-up"), rows


def test_links_and_groups(spark):
    table, rows = vectors(spark)
    x, label = np.array([v for _, v, _ in rows]), np.array([n for *_, n in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == 606 and all(found[i].n_links == 0 and found[i].kept for i in range(600, 606))
    want = linked.sum(1) - 1
    got = np.array([found[i].n_links for i in range(600)])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_link_counts_for_both_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 4)  # many more cells than a vector visits
    n, r = 1500, np.random.default_rng(3)
    x = r.normal(size=(n, 16))
    x = np.concatenate([x, x + r.normal(scale=0.3, size=x.shape)])
    table = stored(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int"), "made-up")
    found = {row.vec_id: row for row in vector_dedup.near_duplicate_vectors(table, recall=0.7).collect()}
    assert len(found) == 2 * n
    pairs = [(found[i], found[i + n]) for i in range(n)]
    assert sum(a.n_links for a, _ in pairs) > n / 2
    for a, b in pairs:
        assert a.n_links == b.n_links and (a.component_id == b.component_id) == (a.n_links > 0) and a.kept and b.kept == (b.n_links == 0)


def test_nearest_by_inner_product(spark):
    table, rows = vectors(spark)
    x = np.array([v for _, v, _ in rows] + [rows[0][1]])
    ids = np.array([*range(600), 604])
    found = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:20]
        assert len(found[q]) == 20
        hits += len(set(best) & set(found[q]))
    assert hits >= 0.9 * 20 * 30


def test_each_length_of_vector_is_compared(spark):
    r = np.random.default_rng(9)
    rows = [(i, r.normal(size=8).tolist(), 1) for i in range(50)] + [(i, [1.0, 2.0, i % 2 * 9.0], 1) for i in range(60, 64)] + [(70, [3.0], 1)]
    table = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "made-up")
    found = {x.vec_id: (x.n_links, x.component_id) for x in vector_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == 55 and [found[i] for i in (60, 61, 62, 63, 70)] == [(1, 60), (1, 61), (1, 60), (1, 61), (0, 70)]
    near = vector_search.nearest_vectors(table, table.where("vec_id in (1, 60, 70)"), k=2).orderBy("query_id", "rank").collect()
    assert [(x.query_id, x.rank, x.vec_id, x.score) for x in near if x.query_id > 1] == [(60, 1, 61, 5.0), (60, 2, 62, 5.0)] and len(near) == 4
