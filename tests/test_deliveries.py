"""Deliveries added to a bucketed silver table, against cleaning everything together."""

from __future__ import annotations

from collections import Counter

import pytest

from tierflow.functions.records import RESULT_COLUMNS
from tierflow.operators.clean import clean_text_columns, dedup
from tierflow.plans.deliveries import deliver, delivered_rows, silver_delivery_append
from tierflow.sources.buckets import append_buckets, read_buckets
from tierflow.sources.tables import read_table, write_table
from tierflow.sources.topic import decode_topic
from tierflow.workspace import fresh_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_only_new_rows_enter(spark):
    silver, schema = fresh_dir(spark, "test_silver"), "id long, name string"
    first = spark.createDataFrame([(1, " a"), (1, "a"), (2, None), (2, "")], schema)
    second = spark.createDataFrame([(1, "a "), (2, None), (None, "b"), (None, "b")], schema)
    assert deliver(spark, silver, first) == {"number": 1, "delivered": 4, "added": 3, "held": 1}
    assert deliver(spark, silver, second) == {"number": 2, "delivered": 4, "added": 1, "held": 3}
    assert deliver(spark, silver, first)["added"] == 0
    assert rows(delivered_rows(spark, silver)) == Counter([(1, "a"), (2, None), (2, ""), (None, "b")])
    assert rows(delivered_rows(spark, silver, 2)) == Counter([(None, "b")])


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_equals_cleaning_everything_together(spark, tables, request):
    folder = request.getfixturevalue(tables)
    results = read_table(spark, folder, "athlete_event_results").select(*RESULT_COLUMNS)
    topic = decode_topic(read_table(spark, folder, "result_topic")).filter("result_id is not null").select(*RESULT_COLUMNS)
    held = dedup(clean_text_columns(results))
    everything = dedup(clean_text_columns(results.union(topic)))
    assert rows(silver_delivery_append(spark, folder)) == rows(everything.exceptAll(held))


def test_stored_buckets_join_without_a_shuffle(spark):
    work = fresh_dir(spark, "test_buckets")
    for name in ("results", "athletes"):
        append_buckets(spark.range(50_000).selectExpr("id % 999 AS athlete_id", f"id AS {name}"), f"{work}/{name}", "athlete_id", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a, b = (read_buckets(spark, f"{work}/{name}", "athlete_id", buckets=4) for name in ("results", "athletes"))
        plan = a.join(b, "athlete_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_stored_tables_are_compressed_well(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path), "numbers")
    deliver(spark, f"{tmp_path}/silver", spark.range(10).selectExpr("id", "'a' AS name"))
    for folder in ("numbers.parquet", "silver"):
        files = list((tmp_path / folder).glob("*.parquet"))
        assert files and all(".zstd." in f.name for f in files)
