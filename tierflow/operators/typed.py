"""A typed athlete dimension: normalised sex code, numeric measures, birth year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.birth import parse_birth
from tierflow.functions.text import collapse_blanks

# A plain decimal number: digits with an optional fraction, no sign, exponent or unit.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def sex_code(c: Column) -> Column:
    """'M' for male/m, 'F' for female/f (trimmed, any case), else null."""
    s = F.lower(F.trim(c))
    return F.when(s.isin("male", "m"), F.lit("M")).when(s.isin("female", "f"), F.lit("F"))


def plain_measure(c: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number above 0, else null."""
    t = F.trim(c)
    v = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.when(v > 0, v)


def typed_athletes(bio: DataFrame) -> DataFrame:
    """One typed row per distinct athlete record."""
    d = bio.distinct()
    return d.select(
        "athlete_id",
        collapse_blanks(F.col("name")).alias("name"),
        sex_code(F.col("sex")).alias("sex"),
        plain_measure(F.col("height")).alias("height_cm"),
        plain_measure(F.col("weight")).alias("weight_kg"),
        parse_birth(F.col("born"))["birth_year"].alias("birth_year"),
        "country_noc",
    )
