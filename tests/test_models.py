"""Spark ML jobs: the medal probability model and its held-out quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tierflow.plans import reports
from tierflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_medal_model_scores_every_entry(spark, request, scale):
    folder = request.getfixturevalue(scale)
    entries = read_table(spark, folder, "athlete_event_results").select("result_id").distinct()
    scores = reports.medal_probability_model(spark, folder)
    good = scores.filter(F.col("probability").between(0, 1)).select("result_id")
    assert sorted(r[0] for r in good.collect()) == sorted(r[0] for r in entries.collect())
