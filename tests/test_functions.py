"""Column functions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tierflow.functions.birth import parse_birth
from tierflow.functions.measures import parse_leading, parse_strict
from tierflow.functions.medals import medal_key
from tierflow.functions.text import KEEP_CLASS, WHITESPACE_RUN, clean_text, collapse_blanks, fold_name
from tierflow.sources.topic import parse_records

CLEAN_CASES = [
    ("  a  b ", "a b"),
    ("a & b", "a  b"),
    ("José  Muñoz", "Jos Muoz"),
    ("O'Neil", "ONeil"),
    ("x/y: 10%", "xy 10"),
    ("tab\there\nnl", "tab here nl"),
    ("a b", "ab"),
    ("a\u000bb", "a b"),
    ("_u-1.(2),3", "_u-1.(2),3"),
    ("&", ""),
    ("", ""),
    (None, None),
]


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r.o for r in df.select(fn(F.col("v")).alias("o")).collect()]


def test_clean_text(spark):
    got = _one(spark, [c for c, _ in CLEAN_CASES], clean_text)
    assert got == [e for _, e in CLEAN_CASES]


def test_clean_text_is_idempotent_without_deletion_leftovers(spark):
    values = [c for c, _ in CLEAN_CASES]
    once = _one(spark, values, clean_text)
    twice = _one(spark, once, clean_text)
    for a, b in zip(once, twice):
        # a deletion between blanks leaves two blanks, which a second pass collapses
        assert a == b or "  " in a
        if a is not None:
            assert a == a.strip(" ") and a.isascii()


def _clean_by_definition(c):
    # collapse, then delete with the defining class, then trim
    return F.trim(F.regexp_replace(F.regexp_replace(c, WHITESPACE_RUN, " "), KEEP_CLASS, ""))


def test_clean_text_equals_its_definition_on_edge_characters(spark):
    edges = ["\t", "\n", "\r", "\f", "\u000b", "\u00a0", "\u2003", "\u3000", "\u001c", "\u0085", "-", "\\", "]", "^", "[", "é", "ß", "😀"]
    values = [f"{a}x{b}y {a}{b}" for a in edges for b in edges] + [c for c, _ in CLEAN_CASES]
    assert _one(spark, values, clean_text) == _one(spark, values, _clean_by_definition)
    by_definition = _one(spark, values, lambda c: F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")))
    assert _one(spark, values, collapse_blanks) == by_definition


def test_clean_text_equals_its_definition_on_tables(spark, sf001, odd):
    from tierflow.operators.clean import text_columns
    from tierflow.sources.tables import read_table

    for folder in (sf001, odd):
        for name in ("athlete_bio", "athlete_event_results"):
            df = read_table(spark, folder, name)
            cols = text_columns(df)
            fast = df.select(*[clean_text(F.col(c)).alias(c) for c in cols])
            slow = df.select(*[_clean_by_definition(F.col(c)).alias(c) for c in cols])
            assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


NUMBER_CASES = [
    # text, strict, leading
    ("180", 180.0, 180.0),
    ("180.5", 180.5, 180.0),
    ("70-80", None, 70.0),
    ("175 cm", None, 175.0),
    (" 175 ", 175.0, None),
    ("-5", -5.0, None),
    ("0", 0.0, 0.0),
    ("0.5", 0.5, 0.0),
    ("1e2", 100.0, 1.0),
    ("NaN", math.nan, None),
    ("Infinity", math.inf, None),
    ("180d", None, 180.0),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
    ("70, 73", None, 70.0),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_strict_and_leading_parse(spark):
    texts = [t for t, _, _ in NUMBER_CASES]
    strict = _one(spark, texts, parse_strict)
    leading = _one(spark, texts, parse_leading)
    for (t, s, l), gs, gl in zip(NUMBER_CASES, strict, leading):
        assert _same(s, gs), (t, gs)
        assert _same(l, gl), (t, gl)


def test_medal_key(spark):
    got = _one(spark, ["Gold", " Silver", "BRONZE", "gold ", "Golden", None, ""], medal_key)
    assert got == ["gold", "silver", "bronze", "gold", None, None, None]


def test_birth_parse(spark):
    cases = {
        "4 April 1949": (dt.date(1949, 4, 4), 1949, False),
        " 29 february 2000 ": (dt.date(2000, 2, 29), 2000, False),
        "29 February 1900": (None, None, None),
        "31 June 1980": (None, None, None),
        "1936": (None, 1936, False),
        "c. 1862": (None, 1862, True),
        "circa 1862": (None, None, None),
        "4 Apr 1949": (None, None, None),
        None: (None, None, None),
    }
    got = _one(spark, list(cases), parse_birth)
    for (k, exp), g in zip(cases.items(), got):
        assert (g.birth_date, g.birth_year, g.approximate) == exp, k


def test_fold_name(spark):
    got = _one(spark, ["  Ana  MARIA ", "o'neil-x"], fold_name)
    assert got == ["ana maria", "o'neil-x"]


TOPIC = "partition int, offset long, timestamp timestamp, value binary"


def test_decode_value_rules(spark):
    # made-up topic values for the test, each with one kind of dirt
    values = [
        '{"athlete_id": 1, "sport": "x", "isTeamSport": "True"}',
        '{"athlete_id": 1.0, "sport": "x"}',
        '{"athlete_id": "1", "sport": "x"}',
        '{"Athlete_Id": 1, "sport": "x"}',
        '{"athlete_id": 1, "extra": 2, "medal": 5}',
        "not json",
        '{"athlete_id": 1',
        "",
        "null",
        '[{"athlete_id": 1}, {"athlete_id": 2}]',
        None,
    ]
    topic = spark.createDataFrame([(0, i, None, None if v is None else v.encode()) for i, v in enumerate(values)], TOPIC)
    rows = parse_records(topic).orderBy("offset").collect()
    d = [r.r for r in rows]
    assert (d[0].athlete_id, d[0].sport, d[0].isTeamSport) == (1, "x", None)
    assert d[1].athlete_id is None and d[1].sport == "x"
    assert d[2].athlete_id is None and d[2].sport == "x"
    assert d[3].athlete_id is None and d[3].sport == "x"
    assert d[4].athlete_id == 1 and d[4].medal == "5"
    for r in d[5:]:
        assert r is None or all(v is None for v in r)
    assert [r.is_object for r in rows] == [True] * 5 + [False] * 6
