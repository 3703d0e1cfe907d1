"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np

from panelspark.llm.components import connected_components
from panelspark.llm.knn import top_products
from panelspark.llm.multiindex import near_vectors


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    roots = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert all(found.get(node, node) == root for node, root in roots.items())


def test_top_products_are_exact(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-20, 20, (400, 8)).astype(float)
    vectors[300:] = vectors[0]  # a quarter of the rows are the same
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_products(table, table.filter("vec_id % 10 = 0"), 5, pivots=16, block=10, slice_rows=150).collect()
    expected = [(q, rank + 1, i, s) for q in range(0, 400, 10) for rank, (s, i) in enumerate(
        sorted(((int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, found)) == expected
    few = top_products(table.limit(3), table.limit(1), 5).collect()
    assert len(few) == 2 and top_products(table.limit(0), table, 5).count() == 0


def test_repeated_query_rows_keep_all_results(spark):
    vectors = np.random.default_rng(3).integers(-20, 20, (20, 8)).astype(float)
    vectors[0] *= 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([rows[0], *rows], "vec_id long, vector array<double>")
    found = top_products(table, spark.createDataFrame(rows[:1], table.schema), 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == sorted(range(1, 20), key=lambda i: (-vectors[0] @ vectors[i], i))[:5]


def test_near_vectors_count_all_links(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 16))
    vectors = np.concatenate([centres.repeat(10, 0) + draw.normal(0, 0.12, (300, 16)), centres[:1].repeat(50, 0)])
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, vectors[0].tolist(), None), (903, [float("inf")] * 16, 0)]
    found = {r.vec_id: r for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), block=16).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    n_links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (n_links <= close.sum(1) - 1).all() and n_links.sum() >= 0.99 * (close.sum() - len(vectors))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in (900, 901, 902, 903))
    assert all(found[i].component_id == found[300 + i % 2].component_id for i in range(300, 350))


def test_small_groups_across_cells_are_linked_beside_a_large_tight_one(spark):
    draw = np.random.default_rng(4)
    pairs = draw.standard_normal((600, 16)).repeat(2, 0) + draw.normal(0, 0.12, (1200, 16))
    vectors = np.concatenate([draw.standard_normal(16) + draw.normal(0, 1e-4, (600, 16)), pairs])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(table, sample_rows=200, cell_rows=20).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert [found[i] for i in range(len(vectors))] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
