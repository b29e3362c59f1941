"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierflow.llm import hard_negatives as module
from tierflow.llm.hard_negatives import hard_negatives, whole_components

SCHEMA = "vec_id long, label int, vector array<double>"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    width = max(len(v) for _, _, v in rows)
    full = [(i, label, np.array(list(v) + [0.0] * (width - len(v)))) for i, label, v in rows]
    out = []
    for anchor, label, vector in full:
        if anchor % every:
            continue
        ranked = sorted((-int(vector @ v), i, other) for i, other, v in full)
        for s, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            window = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s]
            out += [(anchor, positive, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(window[:5])]
    return sorted(out)


def made_rows(kind: str) -> list[tuple]:
    random = np.random.default_rng(5)
    if kind == "scattered":
        vectors = random.normal(0, 40, (900, 12))
    elif kind == "clustered":
        vectors = random.normal(0, 200, (12, 6))[random.integers(0, 12, 900)] + random.normal(0, 5, (900, 6))
    else:  # copies, zeros, and lengths far apart
        vectors = np.repeat(random.normal(0, 30, (90, 4)), 10, axis=0) * random.choice([0, 1, 1, 50], 900)[:, None]
    labels = random.integers(0, 4, len(vectors))
    return [(i * 3, int(label), [float(x) for x in np.floor(v)]) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]


@pytest.mark.parametrize("kind", ["scattered", "clustered", "copies"])
def test_equals_all_inner_products(spark, monkeypatch, kind):
    monkeypatch.setattr(module, "BLOCK_ROWS", 200)
    monkeypatch.setattr(module, "ANCHOR_BYTES", 2_000)
    rows = made_rows(kind)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 30 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, 30)


def test_clustered_rows_are_skipped():
    rows = made_rows("clustered")
    vectors = np.array([v for _, _, v in rows])
    module_leaf, module.LEAF_ROWS = module.LEAF_ROWS, 32
    try:
        block = module.Block(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), vectors)
    finally:
        module.LEAF_ROWS = module_leaf
    one = (vectors[:1] @ vectors[0]).astype(np.int64)
    near = module.Queries(vectors[:1], np.zeros(1, int), np.zeros(1, int), np.zeros(1, int), one * 9 // 10, one * 2)
    leaves, of, _, _ = block.leaves(near)
    assert sum(len(leaf.rows) for leaf in leaves) < 300


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, 1, [2.0, 0.0]), (1, 1, [5.0]), (2, 2, [4.0, 9.0]), (3, 2, [])]
    bad = [(4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [nan, 1.0]), (7, 2, [4.5, inf]), (8, 2, [None, 4.0]), (None, 2, [4.0, 1.0]), (9, 2, [1e30])]
    frame = spark.createDataFrame(good + bad + good, SCHEMA).withColumn("pivot", F.lit("x"))
    found = hard_negatives(frame, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == plain(good, 100) == [(0, 1, 1, 2, 10, 8)]


def test_empty_table_and_whole_components(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    row = spark.createDataFrame([([0.5, -0.001, None],)], "v array<float>").select(whole_components(F.col("v"))).first()
    assert row[0] == [128.0, -1.0, None]
