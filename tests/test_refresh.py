"""Refreshing the lake, and comparing averages of stream and batch."""

from __future__ import annotations

from collections import Counter

import pytest
from tierflow.operators.enrich import GROUP_KEYS, paired_averages
from tierflow.plans import medallion, refresh

NAN, INF = float("nan"), float("inf")


def test_pairs_match_nulls_and_odd_numbers(spark):
    schema = "sport string, medal string, sex string, country_noc string, avg_height double, avg_weight double"
    left = [("a", None, "F", "X", 1.0, NAN), ("b", None, "F", "X", INF, 1.0), ("c", "Gold", "F", None, 1.0, 1.0), ("d", "Gold", "F", "X", 3.0, 1.0)]
    right = [("a", None, "F", "X", 1.0 + 1e-12, NAN), ("b", None, "F", "X", 5.0, 1.0), ("d", "gold", "F", "X", 3.0, 1.0)]
    rows = paired_averages(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    got = {(r.sport, r.medal): (r.in_left, r.in_right, r.agree) for r in rows}
    assert got == {
        ("a", None): (True, True, True), ("b", None): (True, True, False), ("c", "Gold"): (True, False, False),
        ("d", "Gold"): (True, False, False), ("d", "gold"): (False, True, False),
    }


def test_reconciliation_covers_both_sides(spark, sf0001):
    rows = refresh.stream_batch_reconciliation(spark, sf0001).collect()
    batch = medallion.silver_to_gold_avg_stats_job(spark, sf0001).select(*GROUP_KEYS).collect()
    assert Counter(tuple(r[:4]) for r in rows if r.status != "stream_only") == Counter(map(tuple, batch))
    assert {"match"} <= {r.status for r in rows} <= {"match", "differs", "stream_only", "batch_only"}
