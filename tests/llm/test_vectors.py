"""Vector operators against brute force on small random vectors, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from wellspring.llm.vector_duplicates import near_duplicate_vectors
from wellspring.llm.vector_search import top_k, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(2)
    found = rng.normal(size=(1500, 16))
    found[300:600] = found[0] + rng.normal(size=(300, 16)) * 0.2
    found[600:610] = found[1]
    return found.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 16, 1), (2003, [float("nan")] * 16, 1), (2004, [None] * 16, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)


def test_top_k_is_exact(table, vectors):
    whole = whole_vectors(table)
    got = {}
    for r in top_k(whole, whole.where("vec_id % 20 = 0 and vec_id < 2000"), k=20).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    data = np.vstack([np.floor(64 * vectors.astype(np.float64)), np.zeros(16)])
    ids = np.append(np.arange(len(vectors)), 2002)
    assert len(got) == 75
    for q, found in got.items():
        scores = data @ data[q]
        scores[q] = -np.inf
        order = np.lexsort((ids, -scores))[:20]
        assert [found[i] for i in range(1, 21)] == [(ids[i], int(scores[i])) for i in order]


def test_links_and_components_match_all_pairs(table, vectors):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        lower = np.where(linked, label, len(unit)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(got) == 1505
    assert [got[i]["n_links"] for i in range(1500)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(1500)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(2000, 2005))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert top_k(whole_vectors(empty), whole_vectors(empty)).count() == 0
