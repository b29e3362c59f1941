"""Keep the lake up to date, and check its batch averages against the stream's."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import RESULT_COLUMNS
from tierflow.operators.clean import clean_text_columns, dedup
from tierflow.operators.enrich import GROUP_KEYS, kept_athletes, paired_averages
from tierflow.operators.group_sums import averages_of, group_sums, merge_sums
from tierflow.operators.key_filter import split_by_keys
from tierflow.plans.medallion import BIO, GOLD, RESULTS, StageMetrics, bronze_to_silver_table
from tierflow.plans.streams import enrich_to_end
from tierflow.plans.topics import TOPIC, latest_topic_records, publish
from tierflow.sources.landing import landing_bio
from tierflow.sources.tables import read_table, write_table
from tierflow.sources.versions import publish_version, read_version
from tierflow.streaming.sinks import latest_snapshot
from tierflow.streaming.sources import topic_stream
from tierflow.workspace import fresh_dir


SUMS = "avg_stats_sums"


def new_folder(lake: str) -> str:
    """A folder for the tables of the lake's next version."""
    return f"{lake}/{uuid.uuid4().hex[:12]}"


def write_gold(sums: DataFrame, folder: str) -> DataFrame:
    """Write the sums per group and the gold averages made of them; all rows have one timestamp."""
    spark = sums.sparkSession
    stored = spark.read.parquet(write_table(sums, folder, SUMS))
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("timestamp")
    return spark.read.parquet(write_table(averages_of(stored).select("*", stamp), folder, GOLD))


def build_lake(spark: SparkSession, bio: DataFrame, results: DataFrame, lake: str, metrics: StageMetrics | None = None) -> int:
    """Make both silver tables and gold from raw tables and publish them as one version of the lake; returns its number."""
    metrics, folder = metrics or StageMetrics(f"{lake}/run_report"), new_folder(lake)
    silver = {name: bronze_to_silver_table(df, folder, name, metrics) for name, df in ((BIO, bio), (RESULTS, results))}
    gold = write_gold(group_sums(silver[RESULTS], kept_athletes(silver[BIO])), folder)
    metrics.finish(spark, "gold", [(GOLD, "written", gold.count(), len(gold.columns))])
    return publish_version(spark, lake, folder, [BIO, RESULTS, SUMS, GOLD])


def refresh_lake(spark: SparkSession, lake: str, lines: DataFrame, topic: DataFrame) -> DataFrame:
    """Publish a version of the lake with landed athletes and arrived results, and tell how each group changed.

    Arrivals replace stored rows of the same id. Averages are not made anew:
    the sums per group take off what the replaced rows had added, and take the
    arrivals. ``change`` is new, gone, changed or same; the same arrivals again
    give only same.
    """
    old_bio, old_results, old_sums, old_gold = (read_version(spark, lake, name) for name in (BIO, RESULTS, SUMS, GOLD))
    folder = new_folder(lake)
    landed = dedup(clean_text_columns(landing_bio(lines))).select(*old_bio.columns).checkpoint()
    arrived = dedup(clean_text_columns(latest_topic_records(topic)).select(*RESULT_COLUMNS)).checkpoint()
    ids = landed.select("athlete_id").distinct()
    # Both sides hold distinct rows, and no id is on both.
    perhaps, others = split_by_keys(old_bio, F.col("athlete_id"), ids)
    write_table(reduce(DataFrame.unionByName, [others, perhaps.join(ids, "athlete_id", "left_anti"), landed]), folder, BIO)
    # Few arrivals replace a stored result, so most results can stay where they are.
    result_ids = arrived.select("result_id").join(old_results.select("result_id"), "result_id", "left_semi").checkpoint()
    perhaps, others = split_by_keys(old_results.select(*RESULT_COLUMNS), F.col("result_id"), result_ids)
    stay = others.unionByName(perhaps.join(result_ids, "result_id", "left_anti"))
    write_table(stay.unionByName(arrived), folder, RESULTS)

    before, after = kept_athletes(old_bio), kept_athletes(read_table(spark, folder, BIO))
    replaced = perhaps.join(result_ids, "result_id", "left_semi")
    # Results that stay count anew only for athletes whose records changed.
    same = split_by_keys(stay, F.col("athlete_id"), ids)[0].join(ids, "athlete_id", "left_semi")
    sums = merge_sums(
        old_sums,
        added=[group_sums(arrived, after), group_sums(same, kept_athletes(landed))],
        withdrawn=[group_sums(replaced, before), group_sums(same, before.join(ids, "athlete_id", "left_semi"))],
    )
    gold = write_gold(sums, folder)
    publish_version(spark, lake, folder, [BIO, RESULTS, SUMS, GOLD])
    change = (
        F.when(~F.col("in_right"), "new").when(~F.col("in_left"), "gone").when(F.col("agree"), "same").otherwise("changed")
    )
    return paired_averages(gold, old_gold).select(
        *GROUP_KEYS, F.col("left_height").alias("avg_height"), F.col("left_weight").alias("avg_weight"),
        F.col("right_height").alias("old_avg_height"), F.col("right_weight").alias("old_avg_weight"), change.alias("change"),
    )


def lake_daily_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Build the lake from the stored tables, then bring it up to date with all arrivals."""
    lake = fresh_dir(spark, "lake")
    build_lake(spark, read_table(spark, tables, BIO), read_table(spark, tables, RESULTS), lake)
    return refresh_lake(spark, lake, read_table(spark, tables, "bio_landing_lines"), read_table(spark, tables, TOPIC))


def stream_batch_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the results as a topic, average them as a stream, and compare each group with gold.

    ``status`` is stream_only, batch_only, differs or match. Only the batch side
    cleans text and drops repeated rows.
    """
    work = fresh_dir(spark, "reconcile")
    publish(read_table(spark, tables, RESULTS).select(*RESULT_COLUMNS), "parquet", {"path": f"{work}/topic"})
    enrich_to_end(spark, topic_stream(spark, "parquet", {"path": f"{work}/topic"}), read_table(spark, tables, BIO), work)
    build_lake(spark, read_table(spark, tables, BIO), read_table(spark, tables, RESULTS), f"{work}/lake")
    both = paired_averages(latest_snapshot(spark, f"{work}/avg_stats_table"), read_version(spark, f"{work}/lake", GOLD))
    status = (
        F.when(~F.col("in_right"), "stream_only").when(~F.col("in_left"), "batch_only").when(F.col("agree"), "match").otherwise("differs")
    )
    return both.select(
        *GROUP_KEYS, F.col("left_height").alias("stream_avg_height"), F.col("left_weight").alias("stream_avg_weight"),
        F.col("right_height").alias("batch_avg_height"), F.col("right_weight").alias("batch_avg_weight"), status.alias("status"),
    )
