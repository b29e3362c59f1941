"""Parsing of the free-text birth field of athlete records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

FULL_DATE = r"^([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"
YEAR_ONLY = r"^([0-9]{4})\z"
CIRCA_YEAR = r"^c\. ([0-9]{4})\z"


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.create_map(*pairs)[F.lower(name)]


def parse_birth(born: Column) -> Column:
    """Struct ``birth_date date, birth_year int, approximate boolean`` from the born text.

    ``'D Month YYYY'`` with a valid day gives all three (approximate false);
    ``'YYYY'`` gives the year (approximate false); ``'c. YYYY'`` gives the year
    with approximate true; anything else gives three nulls.
    """
    t = F.trim(born)
    is_full = t.rlike(FULL_DATE)
    day = F.regexp_extract(t, FULL_DATE, 1).try_cast("int")
    month = _month_number(F.regexp_extract(t, FULL_DATE, 2))
    year_full = F.regexp_extract(t, FULL_DATE, 3).try_cast("int")
    first = F.make_date(year_full, month, F.lit(1))
    valid_full = is_full & month.isNotNull() & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    full_date = F.when(valid_full, F.date_add(first, day - 1))

    year = (
        F.when(valid_full, year_full)
        .when(t.rlike(YEAR_ONLY), F.regexp_extract(t, YEAR_ONLY, 1).try_cast("int"))
        .when(t.rlike(CIRCA_YEAR), F.regexp_extract(t, CIRCA_YEAR, 1).try_cast("int"))
    )
    approx = F.when(valid_full | t.rlike(YEAR_ONLY), F.lit(False)).when(
        t.rlike(CIRCA_YEAR), F.lit(True)
    )
    return F.struct(
        full_date.alias("birth_date"), year.alias("birth_year"), approx.alias("approximate")
    )
