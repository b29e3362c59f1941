"""Enrichment that meets the athlete table as it stands when a micro-batch runs.

A stream-static join keeps the athletes it started with. Here each micro-batch
joins the athlete table of that moment, so new and corrected athletes count from
the next batch on, without a restart. Sums per group are carried from batch to
batch in the output itself: batch ``n`` adds its own to those of the batch before
it and writes the result under its number. A replayed batch writes the same
again, so the result never counts a record twice.

Beside the sums, every batch notes what became of its records. The outcome is
``malformed`` (not one JSON object), ``missing_athlete_id``, ``unknown_athlete``
(no record of that id), ``unusable_measures`` (records, but none with both
measures) or ``joined``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.functions.records import RESULT_SCHEMA
from tierflow.operators.enrich import GROUP_KEYS, RESULT_KEYS, kept_athletes
from tierflow.sources.topic import decode_topic
from tierflow.streaming.sinks import ParquetBatchSink, latest_snapshot, read_batches

USED = StructType([field for field in RESULT_SCHEMA.fields if field.name in ("athlete_id", *RESULT_KEYS)])
SUMS = "sport string, medal string, sex string, country_noc string, pairs long, height double, weight double"


def count_records(batch: DataFrame) -> DataFrame:
    """Records of a batch counted per partition, athlete and group, so that a frequent athlete is few rows."""
    records = decode_topic(batch, USED, keep=("partition", "is_object"))
    return records.groupBy("partition", "is_object", "athlete_id", *RESULT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def outcomes(counts: DataFrame, athletes: DataFrame, kept: DataFrame) -> DataFrame:
    """``partition, outcome, records, pairs``: what became of the counted records."""
    usable = kept.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("usable"))
    known = athletes.select("athlete_id").distinct().join(usable, "athlete_id", "left").withColumn("known", F.lit(True))
    by_athlete = counts.groupBy("partition", "is_object", "athlete_id").agg(F.sum("n").alias("n"))
    outcome = (
        F.when(~F.col("is_object"), "malformed").when(F.col("athlete_id").isNull(), "missing_athlete_id")
        .when(F.col("known").isNull(), "unknown_athlete").when(F.col("usable").isNull(), "unusable_measures").otherwise("joined")
    )
    return by_athlete.join(known, "athlete_id", "left").groupBy("partition", outcome.alias("outcome")).agg(
        F.sum("n").alias("records"), F.sum(F.col("n") * F.coalesce("usable", F.lit(0))).alias("pairs")
    )


def batch_sums(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Joined pairs and their summed measures per group."""
    joined = counts.filter("athlete_id is not null").join(kept, "athlete_id")
    return joined.groupBy(*GROUP_KEYS).agg(
        F.sum("n").alias("pairs"), F.sum(F.col("height") * F.col("n")).alias("height"), F.sum(F.col("weight") * F.col("n")).alias("weight")
    )


def sums_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Sums that the batches before ``batch_id`` left behind."""
    try:
        earlier = read_batches(spark, path).filter(F.col("batch_id") < batch_id)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], SUMS)
    last = earlier.agg(F.max("batch_id")).first()[0]
    return earlier.filter(F.col("batch_id") == last).drop("batch_id", "calculation_timestamp")


def start_batch_enrichment(
    topic: DataFrame, athletes: Callable[[], DataFrame], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the enrichment; ``athletes`` is called in every micro-batch and returns the athlete table to join.

    Let it return a published version (``sources.versions``), whose files stay
    while the batch reads them. Offsets are kept in ``checkpoint``; results in
    ``out``, to be read with ``enriched_averages``, ``record_accounts`` and
    ``batch_metrics``.
    """
    sums_sink, outcome_sink = ParquetBatchSink(f"{out}/sums"), ParquetBatchSink(f"{out}/outcomes")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, athletes()
        kept = kept_athletes(table, "strict")
        counts = count_records(batch).persist()
        try:
            outcome_sink.write(outcomes(counts, table, kept), batch_id)
            both = sums_before(spark, sums_sink.path, batch_id).unionByName(batch_sums(counts, kept))
            merged = both.groupBy(*GROUP_KEYS).agg(*(F.sum(c).alias(c) for c in ("pairs", "height", "weight")))
            now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
            sums_sink.write(merged.withColumn("calculation_timestamp", now), batch_id)
        finally:
            counts.unpersist()

    stream = topic.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def enriched_averages(spark: SparkSession, out: str) -> DataFrame:
    """Average measures per group over all records so far, with the time of the last batch."""
    sums = latest_snapshot(spark, f"{out}/sums")
    means = [(F.col(m) / F.col("pairs")).alias(f"avg_{m}") for m in ("height", "weight")]
    return sums.select(*GROUP_KEYS, *means, "calculation_timestamp")


def record_accounts(spark: SparkSession, out: str) -> DataFrame:
    """Records and joined pairs per partition and outcome over all batches."""
    return read_batches(spark, f"{out}/outcomes").groupBy("partition", "outcome").agg(
        F.sum("records").alias("records"), F.sum("pairs").alias("pairs")
    )


def batch_metrics(spark: SparkSession, out: str) -> DataFrame:
    """``batch_id``, ``rows`` (records read) and ``joined`` (those that met an athlete) of every batch."""
    joined = F.sum(F.when(F.col("outcome") == "joined", F.col("records")).otherwise(0))
    return read_batches(spark, f"{out}/outcomes").groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
        F.sum("records").alias("rows"), joined.alias("joined")
    )
