"""Averages that can be brought up to date: sums and counts per group that take additions and withdrawals.

Whoever keeps only averages has to read every result again when one athlete's
height is corrected. Sums take the difference alone. They are whole numbers,
kept exactly, so adding and withdrawing rows leaves no rounding behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.enrich import GROUP_KEYS, weighted_join

MEASURES = ["height", "weight"]


def group_sums(results: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows, height, weight`` summed per group over results joined to ``kept`` athletes.

    Measures are whole numbers, as the gold tier reads them; those of more than 20 digits count as 0.
    """
    joined = weighted_join(results, kept)

    def total(measure: str) -> Column:
        whole = F.coalesce(F.col(measure).try_cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
        return F.sum(whole * F.col("n").cast("decimal(12,0)")).cast("decimal(38,0)").alias(measure)

    return joined.groupBy(*GROUP_KEYS).agg(F.sum("n").alias("rows"), *map(total, MEASURES))


def merge_sums(sums: DataFrame, added: list[DataFrame], withdrawn: list[DataFrame]) -> DataFrame:
    """``sums`` with the sums in ``added`` added and those in ``withdrawn`` taken off; groups without rows go."""
    counted = ["rows", *MEASURES]
    minus = [df.select(*GROUP_KEYS, *[(-F.col(c)).alias(c) for c in counted]) for df in withdrawn]
    parts = reduce(DataFrame.unionByName, [sums.select(*GROUP_KEYS, *counted), *added, *minus])
    merged = parts.groupBy(*GROUP_KEYS).agg(
        F.sum("rows").alias("rows"), *[F.sum(m).cast("decimal(38,0)").alias(m) for m in MEASURES]
    )
    return merged.filter("rows > 0")


def averages_of(sums: DataFrame) -> DataFrame:
    """``avg_height, avg_weight`` per group."""
    return sums.select(*GROUP_KEYS, *[(F.col(m).cast("double") / F.col("rows")).alias(f"avg_{m}") for m in MEASURES])
