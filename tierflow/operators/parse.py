"""Parsed views of free-text fields: birth dates and finishing positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.birth import parse_birth

# Non-finishing status codes of the position field.
STATUS_CODES = ("DNS", "DNF", "DQ", "AC")


def birth_years(bio: DataFrame) -> DataFrame:
    """One row per distinct (athlete_id, born): birth_date, birth_year, approximate."""
    d = bio.select("athlete_id", "born").distinct()
    return d.select("athlete_id", "born", parse_birth(F.col("born")).alias("b")).select(
        "athlete_id", "born", "b.birth_date", "b.birth_year", "b.approximate"
    )


def parse_positions(results: DataFrame) -> DataFrame:
    """Place number, tie flag and status per result_id from the position text."""
    r = results.dropDuplicates(["result_id"]).select("result_id", F.trim("pos").alias("p"))
    digits = F.col("p").rlike(r"^[0-9]+$")
    tied = F.col("p").rlike(r"^=[0-9]+$")
    place = F.when(digits, F.col("p").try_cast("int")).when(
        tied, F.substring("p", 2, 1_000_000).try_cast("int")
    )
    status = F.when(F.upper("p").isin(*STATUS_CODES), F.upper("p"))
    return r.select(
        "result_id",
        place.alias("place"),
        F.when(digits, F.lit(False)).when(tied, F.lit(True)).alias("tied"),
        F.when(place.isNull(), status).alias("status"),
    )


def age_at_edition(results: DataFrame, bio: DataFrame, games: DataFrame) -> DataFrame:
    """Age of the athlete at each edition entered, from birth date or birth year."""
    b = bio.distinct().select("athlete_id", parse_birth(F.col("born")).alias("b"))
    b = b.filter(F.col("b.birth_year").isNotNull())
    g = F.broadcast(games.select("edition_id", "year", "start_date"))
    r = results.dropDuplicates(["result_id"]).select("result_id", "athlete_id", "edition_id")
    j = r.join(g, "edition_id").join(b, "athlete_id")
    has_date = F.col("b.birth_date").isNotNull() & F.col("start_date").isNotNull()
    # full years: the year difference, one less when the birthday is not yet reached
    exact_age = (
        F.year("start_date") - F.year("b.birth_date")
        - F.when(
            (F.month("start_date") < F.month("b.birth_date"))
            | ((F.month("start_date") == F.month("b.birth_date"))
               & (F.dayofmonth("start_date") < F.dayofmonth("b.birth_date"))),
            1,
        ).otherwise(0)
    )
    age = F.when(has_date, exact_age).otherwise(F.col("year") - F.col("b.birth_year"))
    return j.select(
        "result_id", "athlete_id", "edition_id", age.cast("int").alias("age"), has_date.alias("exact")
    )
