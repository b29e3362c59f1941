"""Gapless numbering of a whole table in a given order, without one task sorting it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, the row's number from 0 in the given order; ties get different numbers.

    Rows are dealt into consecutive ranges; each range is numbered on its own,
    starting where the ranges before it end.
    """
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *(k.alias(n) for k, n in zip(order, keys, strict=True)))
    dealt = keyed.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    return dealt.join(F.broadcast(starts), "_range").withColumn("rank", F.col("_start") + within - 1).drop(
        "_range", "_start", *keys
    )
