"""Body measure statistics and participation counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.medals import medal_key
from tierflow.operators.enrich import athlete_sport_pairs


def measure_stats(pairs: DataFrame) -> DataFrame:
    """Min, max, mean and sample standard deviation of height and weight per (sport, sex)."""
    aggs = [F.count(F.lit(1)).alias("athletes")]
    for m in ("height", "weight"):
        aggs += [
            F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"),
            F.avg(m).alias(f"avg_{m}"), F.stddev_samp(m).alias(f"sd_{m}"),
        ]
    return pairs.groupBy("sport", "sex").agg(*aggs)


def bmi_stats(pairs: DataFrame) -> DataFrame:
    """Mean, min and max body mass index per (sport, sex)."""
    bmi = F.col("weight") / ((F.col("height") / 100.0) * (F.col("height") / 100.0))
    p = pairs.withColumn("bmi", bmi)
    return p.groupBy("sport", "sex").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.avg("bmi").alias("avg_bmi"), F.min("bmi").alias("min_bmi"), F.max("bmi").alias("max_bmi"),
    )


def measure_outliers(pairs: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Pairs whose height or weight lies more than ``z_limit`` sample deviations from the sport mean."""
    per_sport = pairs.groupBy("sport").agg(
        F.avg("height").alias("_mh"), F.stddev_samp("height").alias("_sh"),
        F.avg("weight").alias("_mw"), F.stddev_samp("weight").alias("_sw"),
    )
    j = pairs.join(per_sport, "sport")

    def z(v, m, s):
        return F.when(F.col(s).isNotNull() & (F.col(s) != 0), (F.col(v) - F.col(m)) / F.col(s))

    j = j.select(
        "athlete_id", "sport", "height", "weight",
        z("height", "_mh", "_sh").alias("z_height"), z("weight", "_mw", "_sw").alias("z_weight"),
    )
    return j.filter((F.abs("z_height") > z_limit) | (F.abs("z_weight") > z_limit))


def height_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of height per sport (rank error about 1/accuracy)."""
    return pairs.groupBy("sport").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("height", 0.5, accuracy).alias("p50_height"),
        F.percentile_approx("height", 0.9, accuracy).alias("p90_height"),
    )


def height_deciles(kept: DataFrame) -> DataFrame:
    """Decile of every kept athlete row by height; equal heights share a decile.

    The rank of a height is 1 plus the rows of smaller height; it comes from
    counts per distinct height and a running sum over them, so no window sorts
    all athlete rows in one task.
    """
    per_height = kept.groupBy("height").agg(F.count(F.lit(1)).alias("_c"))
    # one row per distinct height value: a small table, ranked in one partition
    before = Window.orderBy("height").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("height").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deciles = per_height.select(
        "height",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_smaller"),
        F.sum("_c").over(everything).alias("_n"),
    ).select(
        "height", (F.floor(10 * F.col("_smaller") / F.col("_n")) + 1).cast("int").alias("decile")
    )
    return kept.join(deciles, "height")


def decile_medal_rate(kept: DataFrame, results: DataFrame) -> DataFrame:
    """Entries, medals and medal rate of results per height decile of the athlete."""
    d = height_deciles(kept)
    athletes = d.groupBy("decile").agg(F.count(F.lit(1)).alias("athletes"))
    r = (
        results.filter(F.col("athlete_id").isNotNull())
        .dropDuplicates(["result_id"])
        .select("athlete_id", "result_id", medal_key(F.col("medal")).isNotNull().alias("_medal"))
    )
    # results per athlete first: a hot id becomes one row per (id, medal flag)
    per_id = r.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("_e"), F.count(F.when(F.col("_medal"), 1)).alias("_m")
    )
    j = d.join(per_id, "athlete_id")
    out = j.groupBy("decile").agg(F.sum("_e").alias("entries"), F.sum("_m").alias("medals"))
    out = out.join(athletes, "decile")
    return out.select(
        "decile", "athletes", "entries", "medals",
        (F.col("medals") / F.col("entries")).alias("medal_rate"),
    )


def height_trend(results: DataFrame, kept: DataFrame, games: DataFrame) -> DataFrame:
    """Entries, distinct athletes and mean measures per (sport, sex, decade of the games).

    Results are counted per (athlete_id, sport, edition) before the join, so a
    hot athlete id reaches the join as one row per sport and edition.
    """
    counts = (
        results.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", "sport", "edition_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = F.broadcast(games.select("edition_id", "year"))
    j = counts.join(kept, "athlete_id").join(g, "edition_id").withColumn(
        "decade", (F.floor(F.col("year") / 10) * 10).cast("int")
    )
    n = F.col("n")
    return j.groupBy("sport", "sex", "decade").agg(
        F.sum(n).alias("entries"),
        F.countDistinct("athlete_id").alias("athletes"),
        (F.sum(F.col("height") * n) / F.sum(n)).alias("avg_height"),
        (F.sum(F.col("weight") * n) / F.sum(n)).alias("avg_weight"),
    )


def career_span(results: DataFrame, games: DataFrame) -> DataFrame:
    """First and last games year, editions and entries per athlete."""
    g = F.broadcast(games.select("edition_id", "year"))
    j = results.filter(F.col("athlete_id").isNotNull()).join(g, "edition_id")
    return j.groupBy("athlete_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("edition_id").alias("editions"),
        F.countDistinct("result_id").alias("entries"),
    )


def distinct_counts(rows: DataFrame, keys: list[str], counted: dict[str, str]) -> DataFrame:
    """Per group the number of distinct values of each column in ``counted`` (column to result name), null not counted.

    Columns are counted apart from each other, so that no task holds the values of all of them.
    """
    parts = [
        rows.select(*keys, F.col(column).alias("value")).distinct().groupBy(*keys).agg(
            *[F.count("value" if c == column else F.lit(None)).alias(n) for c, n in counted.items()]
        )
        for column in counted
    ]
    return reduce(DataFrame.union, parts).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in counted.values()])


def event_participation(results: DataFrame) -> DataFrame:
    """Entries, distinct athletes, countries and editions per (sport, event)."""
    return distinct_counts(
        results, ["sport", "event"],
        {"result_id": "entries", "athlete_id": "athletes", "country_noc": "countries", "edition_id": "editions"},
    )


def edition_participation(results: DataFrame) -> DataFrame:
    """Distinct athletes, countries and entries per edition."""
    return distinct_counts(results, ["edition_id"], {"athlete_id": "athletes", "country_noc": "countries", "result_id": "entries"})


def approx_athletes_by_country(results: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct athletes per country; exact for countries with few athletes.

    HyperLogLog++ sketches give every country an estimate in one pass; those
    estimated below ``exact_below`` are then counted exactly over their own
    rows only, so small counts carry no estimation error.
    """
    r = results.filter(F.col("country_noc").isNotNull())
    est = r.groupBy("country_noc").agg(
        F.approx_count_distinct("athlete_id", rsd).alias("_est")
    )
    small = est.filter(F.col("_est") < exact_below).select("country_noc")
    exact = (
        r.join(small, "country_noc", "left_semi")
        .groupBy("country_noc")
        .agg(F.countDistinct("athlete_id").alias("_exact"))
    )
    out = est.join(exact, "country_noc", "left")
    return out.select(
        "country_noc", F.coalesce("_exact", "_est").cast("double").alias("athletes_est")
    )
