"""Vector links against a full comparison of made-up vectors."""

import numpy as np
import pytest

from jobledger.llm.vector_links import link_vectors


def expected(vectors, cosine=0.95):
    def unit(v):
        ok = v and None not in v and np.isfinite(v).all() and any(v)
        return np.array(v, float) / np.linalg.norm(v) if ok else None

    units = {i: unit(v) for i, v in vectors.items()}
    near = {
        i: [j for j, b in units.items() if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= cosine]
        for i, a in units.items()
    }
    root = {i: i for i in vectors}
    while True:
        after = {i: min(root[j] for j in [i, *near[i]]) for i in vectors}
        if after == root:
            return {i: (len(near[i]), root[i]) for i in vectors}
        root = after


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_links_match_full_comparison(spark, block_rows):
    rng = np.random.default_rng(4)
    rows = list(rng.normal(size=(150, 12)))
    for _ in range(8):
        centre = rng.normal(size=12)
        rows += [centre + rng.normal(size=12) * scale for scale in rng.choice([0, 0.05, 0.2, 0.35], 25)]
    rows = [row.astype(np.float32).tolist() for row in rows]
    rows += [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    rows += [rows[0]] * 30
    order = rng.permutation(len(rows)).tolist()
    vectors = {i: rows[n] for i, n in enumerate(order)}
    table = spark.createDataFrame([(v, i, "x") for i, v in vectors.items()], "embedding array<float>, vec_id long, node string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table, block_rows=block_rows).collect()}
    assert got == expected(vectors)


def test_empty_table_and_bad_threshold(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_vectors(table).collect() == []
    with pytest.raises(ValueError):
        link_vectors(table, cosine=1.0)


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.01]), (None, None)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1), (2, 1, 1), (None, 0, None), (None, 0, None)]
