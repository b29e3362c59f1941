"""Operators without a SQL statement of their result, checked by brute force or by their laws."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tierflow.operators import stats
from tierflow.plans import reports
from tierflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    rows = read_table(spark, folder, "athlete_event_results").filter(
        F.col("isTeamSport") & F.col("athlete_id").isNotNull()
    ).select("athlete_id", "edition_id", "event", "country_noc").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    teams = defaultdict(list)
    for r in rows:
        parent.setdefault(r.athlete_id, r.athlete_id)
        teams[(r.edition_id, r.event, r.country_noc)].append(r.athlete_id)
    for members in teams.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {a: find(a) for a in parent}
    size = Counter(comp.values())
    got = {r.athlete_id: (r.component_id, r.size) for r in reports.teammate_components(spark, folder).collect()}
    assert got == {a: (c, size[c]) for a, c in comp.items()}


def test_approx_distinct_within_bounds(spark, sf001):
    r = read_table(spark, sf001, "athlete_event_results")
    exact = {x.country_noc: x.n for x in r.filter(F.col("country_noc").isNotNull()).groupBy("country_noc").agg(
        F.countDistinct("athlete_id").alias("n")).collect()}
    got = {x.country_noc: x.athletes_est for x in reports.approx_distinct_athletes_by_country(spark, sf001).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    from tierflow.operators.enrich import athlete_sport_pairs, kept_athletes
    from tierflow.operators.clean import clean_text_columns, dedup

    kept = kept_athletes(dedup(clean_text_columns(read_table(spark, sf001, "athlete_bio"))))
    pairs = athlete_sport_pairs(read_table(spark, sf001, "athlete_event_results"), kept)
    heights = defaultdict(list)
    for p in pairs.collect():
        heights[p.sport].append(p.height)
    got = reports.approx_height_quantiles_by_sport(spark, sf001).collect()
    assert {g.sport for g in got} == set(heights)
    for g in got:
        hs = sorted(heights[g.sport])
        n = len(hs)
        assert g.pairs == n
        for q, v in ((0.5, g.p50_height), (0.9, g.p90_height)):
            lo = sum(1 for h in hs if h < v) + 1
            hi = sum(1 for h in hs if h <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (g.sport, q, v)


def test_conflicting_reissues_brute_force(spark, sf001):
    rows = read_table(spark, sf001, "athlete_bio").collect()
    cols = [c for c in rows[0].__fields__ if c != "athlete_id"]
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.athlete_id].append(tuple(r))
    exp = {}
    for i, rs in by_id.items():
        distinct = set(rs)
        if len(distinct) >= 2:
            diff = [c for k, c in enumerate(cols, start=1) if len({d[k] for d in distinct}) > 1]
            exp[i] = (len(distinct), len(rs), diff)
    got = {r.athlete_id: (r.versions, r.row_count, list(r.differing)) for r in reports.bio_conflicting_reissues(spark, sf001).collect()}
    assert got == exp


def _fold(s):
    return " ".join(s.replace(" ", " ").lower().split())


def test_name_mismatch_brute_force(spark, sf0001):
    bio = read_table(spark, sf0001, "athlete_bio").collect()
    names = defaultdict(set)
    ids = set()
    for b in bio:
        ids.add(b.athlete_id)
        if b.name is not None:
            names[b.athlete_id].add(b.name)
    exp = {}
    for r in read_table(spark, sf0001, "athlete_event_results").collect():
        if r.athlete_id is None or r.athlete is None or r.athlete_id not in ids:
            continue
        if _fold(r.athlete) not in {_fold(n) for n in names[r.athlete_id]}:
            exp[r.result_id] = (r.athlete_id, r.athlete, sorted(names[r.athlete_id]))
    got = {r.result_id: (r.athlete_id, r.athlete, list(r.bio_names)) for r in reports.name_mismatch_report(spark, sf0001).collect()}
    assert got == exp


def test_capped_sample_is_a_sub_multiset(spark, sf001):
    table = Counter(tuple(r) for r in read_table(spark, sf001, "athlete_event_results").collect())
    got = Counter(tuple(r) for r in reports.capped_sample(spark, sf001, 100).collect())
    assert sum(got.values()) == 100 and not (got - table)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_possible_duplicates_brute_force(spark, scale):
    import unicodedata

    from tests.conftest import data_dir
    from tests.test_parsed_fields import py_birth

    folder = data_dir(scale)
    keys = set()
    for r in read_table(spark, folder, "athlete_bio").collect():
        if r.athlete_id is None or r.name is None or r.country_noc is None:
            continue
        name = " ".join(unicodedata.normalize("NFKC", r.name).casefold().split())
        year = py_birth(r.born)[1]
        code = r.country_noc.strip(" ").upper()
        if name and year is not None:
            keys.add((r.athlete_id, (name, year, code)))
    by_key = defaultdict(set)
    for i, k in keys:
        by_key[k].add(i)
    exp = {}
    for k, ids in by_key.items():
        for a in ids:
            for b in ids:
                if a < b:
                    exp[(a, b)] = min(exp.get((a, b), k), k)
    got = {(r.id_a, r.id_b): (r.name_key, r.birth_year, r.country_noc) for r in reports.bio_possible_duplicates(spark, folder).collect()}
    assert got == exp
    # every id of a pair appears in the group form under the pair's keys
    groups = [tuple(r) for r in reports.bio_duplicate_groups(spark, folder).collect()]
    exp_groups = sorted(
        (i, *k, min(ids), len(ids)) for k, ids in by_key.items() if len(ids) >= 2 for i in ids
    )
    assert sorted(groups) == exp_groups


def test_participation_counts_each_column_apart(spark):
    rows = [("a", "x", 1, 7, "X", 1), ("a", "x", 1, 7, "X", 1), ("a", "x", 2, None, None, 1), ("a", None, 3, None, "Y", 2)]
    results = spark.createDataFrame(rows, "sport string, event string, result_id long, athlete_id long, country_noc string, edition_id long")
    counts = stats.event_participation(results)
    assert sorted(map(tuple, counts.collect()), key=str) == [("a", "x", 2, 1, 1, 1), ("a", None, 1, 0, 1, 1)]
    # A row repeated for every column would bring all their values into one task.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert stats.edition_participation(results.filter("sport is null")).isEmpty()
