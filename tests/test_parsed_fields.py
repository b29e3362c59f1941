"""Parsed birth, age, typed dimension and rollup laws against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from tierflow.plans import reports
from tierflow.sources.tables import read_table

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]


def py_birth(born):
    if born is None:
        return None, None, None
    t = born.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})", t)
    if m and m.group(2).lower() in MONTHS:
        try:
            d = dt.date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
            return d, d.year, False
        except ValueError:
            return None, None, None
    if re.fullmatch(r"[0-9]{4}", t):
        return None, int(t), False
    m = re.fullmatch(r"c\. ([0-9]{4})", t)
    if m:
        return None, int(m.group(1)), True
    return None, None, None


def test_birth_year_parse_matches_python(spark, sf001):
    got = {(r.athlete_id, r.born): (r.birth_date, r.birth_year, r.approximate) for r in reports.birth_year_parse(spark, sf001).collect()}
    bio = {(r.athlete_id, r.born) for r in read_table(spark, sf001, "athlete_bio").collect()}
    assert got == {k: py_birth(k[1]) for k in bio}


def test_age_at_edition_matches_python(spark, sf0001):
    games = {g.edition_id: g for g in read_table(spark, sf0001, "games").collect()}
    bio = set(tuple(r) for r in read_table(spark, sf0001, "athlete_bio").collect())
    births = {}
    for b in bio:
        births.setdefault(b[0], []).append(py_birth(b[3]))
    exp = Counter()
    results = {r.result_id: r for r in read_table(spark, sf0001, "athlete_event_results").collect()}
    for r in results.values():
        g = games.get(r.edition_id)
        if g is None:
            continue
        for d, y, _ in births.get(r.athlete_id, []):
            if y is None:
                continue
            if d is not None and g.start_date is not None:
                age = g.start_date.year - d.year - ((g.start_date.month, g.start_date.day) < (d.month, d.day))
                exp[(r.result_id, r.athlete_id, r.edition_id, age, True)] += 1
            else:
                exp[(r.result_id, r.athlete_id, r.edition_id, g.year - y, False)] += 1
    got = Counter(map(tuple, reports.age_at_edition(spark, sf0001).collect()))
    assert got == exp


def test_typed_dimension(spark, sf0001):
    got = reports.silver_bio_typed(spark, sf0001).collect()
    assert {r.sex for r in got} <= {"M", "F", None}
    assert all(r.height_cm is None or r.height_cm > 0 for r in got)
    assert len(got) == read_table(spark, sf0001, "athlete_bio").distinct().count()


def test_rollup_levels_sum_to_total(spark, sf0001):
    rows = reports.avg_stats_rollup(spark, sf0001).collect()
    total = [r.rows for r in rows if r.level == 0]
    assert len(total) == 1
    for level in range(1, 5):
        assert sum(r.rows for r in rows if r.level == level) == total[0]
