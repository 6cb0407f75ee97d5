"""Exact search against a full product, on invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfold.llm.bit_slices import build_index, quantised, top_k


def plain(rows, queries, k):
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    out = []
    for query in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("n, width, rows", [(700, 24, 100), (130, 1, 32_768), (64, 5, 64), (3, 8, 2)])
def test_search_equals_the_full_product(spark, n, width, rows):
    draw = np.random.default_rng(n)
    # Coarse values in part of the rows make many equal scores and repeated vectors.
    vectors = [(int(i), (np.round(draw.normal(size=width), 1 if i % 3 else 3) * 0.3).tolist()) for i in draw.permutation(5 * n)[:n]]
    table = quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4))
    queries = [i for i, _ in vectors if i % 3 == 0]
    found = top_k(build_index(table, rows), table.where("vec_id % 3 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == plain(vectors, queries, 10)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.25]), (1, None), (2, [0.5, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (None, [1.0, 1.0]), (5, [1e30, 1.0]),
            (6, [1.0]), (7, []), (8, [0.5, 0.25]), (8, [0.5, 0.25])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_k(build_index(table), table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(6, 512 * 1024), (8, 512 * 512 - 256 * 256), (8, 512 * 512 - 256 * 256), (7, 0)]
    assert top_k(build_index(table.limit(0)), table).count() == 0
    assert top_k(build_index(table), table.where(F.lit(False))).count() == 0
