"""Restore the enrichment's averages from its checkpoint alone.

The stream keeps a running sum and count per group in its state. If its output
is lost, and the topic has dropped its old records, the state still holds the
whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.enrich import GROUP_KEYS

BUFFERS = "struct<height: double, height_count: bigint, weight: double, weight_count: bigint>"


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that the stream of a checkpoint completed."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def restore_averages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``records`` (joined pairs), ``avg_height, avg_weight`` per group and the ``batch_id`` they stand at.

    ``checkpoint`` belongs to a stream started with ``start_enrichment``, which
    need not run. A batch that began but did not complete is left out.
    """
    batch = last_batch(spark, checkpoint)
    state = spark.read.format("statestore").option("batchId", batch).load(checkpoint)
    sums = state.select("key.*", F.col("value").cast(BUFFERS).alias("b"))
    means = [(F.col(f"b.{m}") / F.col(f"b.{m}_count")).alias(f"avg_{m}") for m in ("height", "weight")]
    return sums.select(*GROUP_KEYS, F.col("b.height_count").alias("records"), *means, F.lit(batch).cast("bigint").alias("batch_id"))


def restore_output(spark: SparkSession, checkpoint: str, path: str) -> DataFrame:
    """Write the restored averages to the new folder ``path`` and return them."""
    restore_averages(spark, checkpoint).write.parquet(path)
    return spark.read.parquet(path)
