"""Table maintenance jobs: partitioned export, upsert, incremental landing ingest."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tierflow.plans.exports import export_by_edition, merge_by_id, read_export, upsert_table
from tierflow.sources.tables import read_table, write_table
from tierflow.sources.versions import publish_version
from tierflow.workspace import fresh_dir


def test_partitioned_export_replaces_only_present_editions(spark, sf0001):
    silver = read_table(spark, sf0001, "athlete_event_results").dropDuplicates()
    path = fresh_dir(spark, "test_export")
    export_by_edition(silver, path)
    back = read_export(spark, path, silver.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, silver.collect()))
    some = silver.select("edition_id").distinct().orderBy("edition_id").limit(1).collect()[0][0]
    changed = silver.filter(F.col("edition_id") == some).withColumn("pos", F.lit("X"))
    export_by_edition(changed, path)
    after = read_export(spark, path, silver.columns)
    expected = silver.filter(F.col("edition_id") != some).unionByName(changed)
    assert Counter(map(tuple, after.collect())) == Counter(map(tuple, expected.collect()))


def test_upsert_is_idempotent(spark):
    cur = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "athlete_id long, name string")
    inc = spark.createDataFrame([(1, "z"), (3, "y"), (3, "y")], "athlete_id long, name string")
    root = fresh_dir(spark, "test_upsert")
    write_table(cur, f"{root}/first", "people")
    publish_version(spark, root, f"{root}/first", ["people"])
    first = sorted(map(tuple, upsert_table(spark, root, "people", inc).collect()))
    second = sorted(map(tuple, upsert_table(spark, root, "people", inc).collect()))
    assert first == second == [(1, "z"), (2, "c"), (3, "y")]
    assert sorted(map(tuple, merge_by_id(cur, inc).collect())) == first
