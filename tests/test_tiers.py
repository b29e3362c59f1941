"""Bronze, silver and gold tiers against expected-result SQL and brute-force parsing."""

from __future__ import annotations

import csv
import io

import duckdb

from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tierflow.plans import medallion, sql
from tierflow.sources.tables import read_table

GOLD_COLS = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


def test_silver_bio_matches_sql(spark, sf001):
    df = medallion.bronze_to_silver_bio_job(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_sql(duck(sf001), sql.SILVER_BIO, df.columns))


def test_silver_results_matches_sql(spark, sf001):
    df = medallion.bronze_to_silver_results_job(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_sql(duck(sf001), sql.SILVER_RESULTS, df.columns))


def test_gold_matches_sql_and_has_one_stamp(spark, sf001):
    df = medallion.silver_to_gold_avg_stats_job(spark, sf001)
    assert_same_rows(rows_of_spark(df, GOLD_COLS), rows_of_sql(duck(sf001), sql.SILVER_TO_GOLD_AVG_STATS, GOLD_COLS))
    assert df.select("timestamp").distinct().count() == 1


def test_dedup_report_matches_sql(spark, sf001):
    df = medallion.dedup_report_job(spark, sf001)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_sql(duck(sf001), sql.DEDUP_REPORT, df.columns))


def test_stage_counts_agree_with_tables(spark, sf0001):
    df = medallion.stage_row_counts_job(spark, sf0001)
    got = {(r.stage, r.table_name): (r.row_count, r.column_count) for r in df.collect()}
    assert set(got) == {
        ("bronze", "athlete_bio"), ("bronze", "athlete_event_results"),
        ("silver", "athlete_bio"), ("silver", "athlete_event_results"), ("gold", "avg_stats"),
    }
    assert got[("bronze", "athlete_event_results")] == (read_table(spark, sf0001, "athlete_event_results").count(), 11)
    assert got[("gold", "avg_stats")][1] == 7
