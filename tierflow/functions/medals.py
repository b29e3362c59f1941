"""Medal field normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three medal values after trimming blanks and lower-casing.
MEDALS = ("gold", "silver", "bronze")


def medal_key(c: Column) -> Column:
    """``'gold'``, ``'silver'`` or ``'bronze'`` when the trimmed, lower-cased text is one, else null."""
    norm = F.lower(F.trim(c))
    return F.when(norm.isin(*MEDALS), norm)


def medal_title(c: Column) -> Column:
    """The normalised medal with a capital first letter: ``'Gold'``, ``'Silver'``, ``'Bronze'``."""
    return F.initcap(medal_key(c))


def medal_counts() -> list[Column]:
    """gold, silver, bronze and total counts over a ``medal_key`` column named ``mk``."""
    mk = F.col("mk")
    gold = F.count(F.when(mk == "gold", 1))
    silver = F.count(F.when(mk == "silver", 1))
    bronze = F.count(F.when(mk == "bronze", 1))
    return [
        gold.alias("gold"),
        silver.alias("silver"),
        bronze.alias("bronze"),
        F.count(mk).alias("total"),
    ]
