"""Vector search against a comparison of every query with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyard.llm import nearest_vectors
from mailyard.llm.frames import table

SCHEMA = "vec_id long, embedding array<float>, block string, score int"


def brute_force(rows, is_query, k=20):
    """Ranked (vec_id, score) by query id; rows are (id, vector)."""
    ids = np.array([i for i, _ in rows])
    stored = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    best = {}
    for i, vector in zip(ids, stored):
        if is_query(i):
            scores = (stored * vector).sum(axis=1)
            others = ids != i
            order = np.lexsort((ids[others], -scores[others]))[:k]
            best[i] = list(zip(ids[others][order].tolist(), scores[others][order].tolist()))
    return best


def answers(found):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def test_odd_vectors_ties_and_short_tables(spark):
    good = [(i, [float(i % 3), 1.0, -0.5]) for i in range(1, 9)]
    odd = [(20, None), (21, [0.0, 0.0, 0.0]), (22, [1.0, None, 1.0]), (23, [float("nan"), 1.0, 1.0])]
    odd += [(24, [float("inf"), 1.0, 1.0]), (25, [1.0, 2.0]), (26, []), (None, [1.0, 1.0, 1.0])]
    rows = spark.createDataFrame([(*r, "x", 1) for r in good + odd], SCHEMA)
    for k in (3, 20):
        got = answers(nearest_vectors.search(rows, F.col("vec_id") % 2 == 0, k))
        assert got == brute_force(good, lambda i: i % 2 == 0, k)
    assert nearest_vectors.search(rows.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors.search(rows.where("vec_id = 1"), F.lit(True)).count() == 0


def test_every_code_within_the_radius_is_found():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 1 << 16, (3000, 3), dtype=np.uint16)
    codes[:500] = codes[0] ^ (1 << rng.integers(0, 16, (500, 3))).astype(np.uint16)
    index = nearest_vectors.CodeIndex(np.arange(3000), np.zeros((3000, 1)), codes)
    for radius in (0, 1, 2, 3, 7, 14, 20, 48):
        apart = nearest_vectors.distances(codes[0], codes)
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


@pytest.mark.parametrize("scale", ["as they are", "of many lengths"])
def test_recall_over_a_whole_table(spark, data_dir, scale):
    rows = table(spark, f"{data_dir}/sf0.1", "embeddings").where("embedding is not null")
    if scale == "of many lengths":
        factor = 1 + F.pmod(F.xxhash64("vec_id"), F.lit(100)) / 50
        rows = rows.withColumn("embedding", F.transform("embedding", lambda x: (x * factor).cast("float")))
    want = brute_force([(r.vec_id, r.embedding) for r in rows.collect()], lambda i: i % 20 == 0)
    got = answers(nearest_vectors.search(rows, F.col("vec_id") % 20 == 0))
    assert got.keys() == want.keys()
    assert all(len(found) == 20 for found in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    scores = {(q, i): s for q, found in want.items() for i, s in found}
    assert all(scores.get((q, i), s) == pytest.approx(s, abs=1e-12) for q, found in got.items() for i, s in found)
