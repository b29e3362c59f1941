"""Enrichment of results with athlete measures, and the averages of the gold tier.

Athlete rows are kept when both measures read (strict or leading-digit rule)
and exceed 0. Results join kept rows on athlete_id, inner, every matching pair
counting.

Results are heavily skewed by athlete (the placeholder for unidentified
competitors holds a tenth of all rows), so the averages first count results per
(athlete_id, group keys) on the map side and join those counts, not the raw
rows: a hot athlete shrinks to one row per distinct group before any shuffle.
Means are then weighted sums over the joined counts, which equal the row means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.measures import is_usable, parse_leading, parse_strict

GROUP_KEYS = ["sport", "medal", "sex", "country_noc"]
RESULT_KEYS = ["sport", "medal", "country_noc"]


def kept_athletes(bio: DataFrame, rule: str = "leading") -> DataFrame:
    """``athlete_id, sex, height, weight`` of athlete rows with both measures usable.

    ``rule`` is ``'leading'`` (integer of the leading digit run, the gold tier)
    or ``'strict'`` (whole-text decimal number, the stream).
    """
    parse = {"leading": parse_leading, "strict": parse_strict}[rule]
    df = bio.select(
        "athlete_id",
        "sex",
        parse(F.col("height")).alias("height"),
        parse(F.col("weight")).alias("weight"),
    )
    return df.filter(is_usable(F.col("height"), F.col("weight")) & F.col("athlete_id").isNotNull())


def results_with_measures(results: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per matching (result row, kept athlete row) pair."""
    r = results.select("result_id", "athlete_id", *RESULT_KEYS).alias("r")
    k = kept.alias("k")
    joined = r.join(k, F.col("r.athlete_id") == F.col("k.athlete_id"), "inner")
    return joined.select(
        F.col("r.result_id").alias("result_id"),
        F.col("r.athlete_id").alias("athlete_id"),
        F.col("r.sport").alias("sport"),
        F.col("r.medal").alias("medal"),
        F.col("r.country_noc").alias("country_noc"),
        F.col("k.sex").alias("sex"),
        F.col("k.height").alias("height"),
        F.col("k.weight").alias("weight"),
    )


def weighted_join(results: DataFrame, kept: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Per (athlete_id, result keys) result counts joined to kept athletes."""
    keys = [*RESULT_KEYS, *extra]
    counts = (
        results.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(kept, "athlete_id", "inner")


def _weighted_means() -> list[Column]:
    n = F.col("n")
    return [
        F.sum(n).alias("rows"),
        (F.sum(F.col("height") * n) / F.sum(n)).alias("avg_height"),
        (F.sum(F.col("weight") * n) / F.sum(n)).alias("avg_weight"),
    ]


def average_by_group(results: DataFrame, kept: DataFrame, stamp: Column | None, stamp_as: str) -> DataFrame:
    """Gold averages per sport, medal, sex and country, with a computation stamp."""
    j = weighted_join(results, kept)
    out = j.groupBy(*GROUP_KEYS).agg(*_weighted_means())
    stamp = F.current_timestamp() if stamp is None else stamp
    return out.select(*GROUP_KEYS, "avg_height", "avg_weight", stamp.alias(stamp_as))


def average_rollup(results: DataFrame, kept: DataFrame) -> DataFrame:
    """Averages with subtotals down to sport-medal-sex, sport-medal, sport and overall.

    ``level`` is the number of grouping columns of a row, so a null value of
    the data is told apart from a rolled-up column.
    """
    j = weighted_join(results, kept)
    level = sum((1 - F.grouping(c)) for c in GROUP_KEYS)
    out = j.rollup(*GROUP_KEYS).agg(*_weighted_means(), level.cast("int").alias("level"))
    return out.select(*GROUP_KEYS, "level", "rows", "avg_height", "avg_weight")


def athlete_sport_pairs(results: DataFrame, kept_rows: DataFrame) -> DataFrame:
    """Distinct (kept athlete row, sport) pairs where a result of the id has that sport.

    ``kept_rows`` must be distinct athlete rows; each pair is counted once.
    """
    sports = results.filter(F.col("athlete_id").isNotNull()).select("athlete_id", "sport").distinct()
    return kept_rows.join(sports, "athlete_id", "inner")


def paired_averages(left: DataFrame, right: DataFrame) -> DataFrame:
    """Groups of two sets of averages side by side, matched on exact keys, nulls equal.

    The group keys, ``left_height, left_weight, right_height, right_weight``,
    ``in_left, in_right`` and ``agree``: both averages equal to 1e-9 of their
    size, NaN and infinity only to themselves.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{name}_{k}") for k in GROUP_KEYS], F.col("avg_height").alias(f"{name}_height"),
            F.col("avg_weight").alias(f"{name}_weight"), F.lit(True).alias(f"in_{name}"),
        )

    def same(measure: str) -> Column:
        a, b = F.col(f"left_{measure}"), F.col(f"right_{measure}")
        size = F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce((size < float("inf")) & (F.abs(a - b) <= size * 1e-9), F.lit(False))

    match = [F.col(f"left_{k}").eqNullSafe(F.col(f"right_{k}")) for k in GROUP_KEYS]
    both = side(left, "left").join(side(right, "right"), match, "full")
    return both.select(
        *[F.coalesce(f"left_{k}", f"right_{k}").alias(k) for k in GROUP_KEYS],
        "left_height", "left_weight", "right_height", "right_weight",
        F.coalesce("in_left", F.lit(False)).alias("in_left"), F.coalesce("in_right", F.lit(False)).alias("in_right"),
        (same("height") & same("weight")).alias("agree"),
    )
