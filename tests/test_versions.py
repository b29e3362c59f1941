"""Published versions: whole or not at all, and readable for good."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.plans.exports import upsert_table
from tierflow.sources.tables import write_table
from tierflow.sources.versions import all_versions, publish_version, read_version, versions
from tierflow.workspace import fresh_dir


def ids(df):
    return sorted(r[0] for r in df.select("athlete_id").collect())


def test_versions_appear_whole_and_stay(spark):
    root = fresh_dir(spark, "test_versions")
    with pytest.raises(ValueError):
        read_version(spark, root, "a")
    for name, rows in (("a", 2), ("b", 3)):
        write_table(spark.range(rows).withColumnRenamed("id", "athlete_id"), f"{root}/1", name)
    assert publish_version(spark, root, f"{root}/1", ["a", "b"]) == 1
    begun = read_version(spark, root, "a")
    write_table(spark.range(5).withColumnRenamed("id", "athlete_id"), f"{root}/2", "a")
    assert ids(read_version(spark, root, "a")) == [0, 1]
    assert publish_version(spark, root, f"{root}/2", ["a"]) == 2
    assert ids(read_version(spark, root, "a")) == [0, 1, 2, 3, 4] and ids(read_version(spark, root, "b")) == [0, 1, 2]
    assert ids(begun) == ids(read_version(spark, root, "a", 1)) == [0, 1]
    assert {(r.version, r["count"]) for r in all_versions(spark, root, "a").groupBy("version").count().collect()} == {(1, 2), (2, 5)}
    assert versions(spark, root).groupBy("version").agg(F.countDistinct("published_at").alias("n")).filter("n > 1").isEmpty()


def test_stopped_merge_leaves_the_table(spark):
    root = fresh_dir(spark, "test_stopped")
    people = spark.createDataFrame([(1, "a"), (2, "b")], "athlete_id long, name string")
    write_table(people, f"{root}/first", "people")
    publish_version(spark, root, f"{root}/first", ["people"])
    # A made-up fault: the merge fails while it writes.
    broken = people.withColumn("name", F.when(F.col("athlete_id") == 2, F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        upsert_table(spark, root, "people", broken)
    assert sorted(map(tuple, read_version(spark, root, "people").collect())) == [(1, "a"), (2, "b")]
