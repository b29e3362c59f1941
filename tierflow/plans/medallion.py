"""The batch chain: landing -> bronze -> silver -> gold.

* bronze: landing CSV records parsed to the athlete table, the results table as read;
* silver: every text column cleaned, rows identical after cleaning dropped;
* gold: average height and weight per sport, medal, sex and country over
  results joined to athletes whose leading-digit measures are above 0.

Each tier is written once and its rows are counted during that write. Every
stage adds what it read and wrote to a report table kept beside the tier. A
stage runs only after the previous one returned.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.records import RESULT_COLUMNS, RESULT_SCHEMA
from tierflow.operators.clean import clean_distinct, dedup_report
from tierflow.operators.enrich import average_by_group, kept_athletes
from tierflow.sources.landing import BIO_COLUMNS, landing_bio, read_files
from tierflow.sources.tables import read_table, write_table
from tierflow.workspace import fresh_dir

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
GOLD = "avg_stats"


REPORT_SCHEMA = (
    "run_no int, stage string, table_name string, action string, row_count bigint, column_count int, finished_at timestamp"
)


@dataclass
class StageMetrics:
    """Rows and columns that each stage read and wrote, per table.

    With ``log``, the path of a table, counts are appended there as soon as a
    stage ends, so they outlive a run that fails later.
    """

    log: str | None = None
    run_no: int = 1
    counts: list[tuple[str, str, str, int, int]] = field(default_factory=list)

    def finish(self, spark: SparkSession, stage: str, counts: list[tuple[str, str, int, int]]) -> None:
        """Take the ``(table, action, rows, columns)`` of a stage that ended; action is read or written."""
        self.counts += [(stage, *c) for c in counts]
        if self.log:
            now = dt.datetime.now(dt.timezone.utc)
            rows = [(self.run_no, stage, *c, now) for c in counts]
            spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """``stage, table_name, row_count, column_count`` of every table written."""
        written = [(stage, name, rows, cols) for stage, name, action, rows, cols in self.counts if action == "written"]
        return spark.createDataFrame(written, "stage string, table_name string, row_count bigint, column_count int")

    def dedup_frame(self, spark: SparkSession) -> DataFrame:
        """Rows before and after the clean of every silver table."""
        rows = {(name, action): n for stage, name, action, n, _ in self.counts if stage == "silver"}
        names = [name for name, action in rows if action == "read"]
        frames = [dedup_report(name, rows[name, "read"], rows[name, "written"], spark) for name in names]
        return reduce(DataFrame.unionByName, frames)


def next_run_no(spark: SparkSession, log: str) -> int:
    """Number of the next run in a log, from 1."""
    try:
        return (spark.read.parquet(log).agg(F.max("run_no")).collect()[0][0] or 0) + 1
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1


def run_history(spark: SparkSession, log: str) -> DataFrame:
    """The log of all runs, with the change in rows since the run before."""
    before = F.lag("row_count").over(Window.partitionBy("stage", "table_name", "action").orderBy("run_no"))
    return spark.read.schema(REPORT_SCHEMA).parquet(log).select(
        "run_no", "stage", "table_name", "action", "row_count", "column_count",
        (F.col("row_count") - before).alias("row_change"), "finished_at",
    )


def _write_counted(df: DataFrame, folder: str, name: str) -> tuple[DataFrame, int]:
    """Write a table; return it as read back and its rows, counted during the write."""
    obs = Observation(f"rows_{name}")
    path = write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), folder, name)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def write_bronze(bio: DataFrame, results: DataFrame, bronze_dir: str, metrics: StageMetrics) -> dict[str, DataFrame]:
    """Write the bronze tables, which hold their inputs row for row."""
    out, counts = {}, []
    for name, df in ((BIO, bio), (RESULTS, results)):
        out[name], rows = _write_counted(df, bronze_dir, name)
        counts += [(name, action, rows, len(df.columns)) for action in ("read", "written")]
    metrics.finish(bio.sparkSession, "bronze", counts)
    return out


def landing_to_bronze(
    lines: DataFrame,
    results: DataFrame,
    bronze_dir: str,
    metrics: StageMetrics,
    existing_bio: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write bronze athlete_bio (landing records, after ``existing_bio`` when given) and results."""
    bio = landing_bio(lines)
    if existing_bio is not None:
        bio = existing_bio.select(*bio.columns).unionByName(bio)
    return write_bronze(bio, results, bronze_dir, metrics)


def landing_files_to_bronze(
    spark: SparkSession, athlete_files: str, result_files: str, bronze_dir: str, metrics: StageMetrics
) -> dict[str, DataFrame]:
    """Write both bronze tables from the CSV files under two folders, large single files read in parts."""
    types = {f.name: f.dataType.simpleString() for f in RESULT_SCHEMA.fields}
    bio = read_files(spark, athlete_files, {c: "bigint" if c == "athlete_id" else "string" for c in BIO_COLUMNS})
    results = read_files(spark, result_files, {c: types[c] for c in RESULT_COLUMNS})
    return write_bronze(bio, results, bronze_dir, metrics)


def bronze_to_silver_table(bronze: DataFrame, silver_dir: str, name: str, metrics: StageMetrics) -> DataFrame:
    """Clean every text column, drop rows identical after cleaning, write silver ``name``.

    The rows of ``bronze``, a stored table, are counted from its files' footers.
    """
    out, rows = _write_counted(clean_distinct(bronze), silver_dir, name)
    columns = len(bronze.columns)
    metrics.finish(bronze.sparkSession, "silver", [(name, "read", bronze.count(), columns), (name, "written", rows, columns)])
    return out


def silver_to_gold(
    bio: DataFrame,
    results: DataFrame,
    gold_dir: str,
    metrics: StageMetrics,
    stamp: dt.datetime | None = None,
) -> DataFrame:
    """Write gold avg_stats from the silver tables; one stamp for every row."""
    stamp = stamp or dt.datetime.now(dt.timezone.utc)
    gold = average_by_group(results, kept_athletes(bio, "leading"), F.lit(stamp).cast("timestamp"), "timestamp")
    out, rows = _write_counted(gold, gold_dir, GOLD)
    read = [(name, "read", df.count(), len(df.columns)) for name, df in ((BIO, bio), (RESULTS, results))]
    metrics.finish(bio.sparkSession, "gold", [*read, (GOLD, "written", rows, len(gold.columns))])
    return out


def run_chain(
    spark: SparkSession,
    lines: DataFrame,
    bio: DataFrame,
    results: DataFrame,
    work_dir: str,
    log: str | None = None,
) -> tuple[DataFrame, StageMetrics]:
    """Landing to gold in order; an exception in a stage stops the chain there.

    The run's counts are added to the table ``log``, by default one in ``work_dir``.
    """
    log = log or f"{work_dir}/run_report"
    metrics = StageMetrics(log, next_run_no(spark, log))
    bronze = landing_to_bronze(lines, results, f"{work_dir}/bronze", metrics, existing_bio=bio)
    silver = {
        name: bronze_to_silver_table(bronze[name], f"{work_dir}/silver", name, metrics)
        for name in (BIO, RESULTS)
    }
    gold = silver_to_gold(silver[BIO], silver[RESULTS], f"{work_dir}/gold", metrics)
    return gold, metrics


# -- jobs over a folder of raw tables -------------------------------------------------


def landing_to_bronze_bio_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze athlete table parsed from the landing lines; the results table landed as read."""
    bronze = fresh_dir(spark, "bronze")
    out = landing_to_bronze(
        read_table(spark, tables, "bio_landing_lines"), read_table(spark, tables, RESULTS),
        bronze, StageMetrics(f"{bronze}/run_report"),
    )
    return out[BIO]


def bronze_to_silver_bio_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver athlete table from the raw athlete table."""
    silver = fresh_dir(spark, "silver")
    return bronze_to_silver_table(read_table(spark, tables, BIO), silver, BIO, StageMetrics(f"{silver}/run_report"))


def bronze_to_silver_results_job(spark: SparkSession, tables: str) -> DataFrame:
    """Silver results table from the raw results table."""
    silver = fresh_dir(spark, "silver")
    return bronze_to_silver_table(read_table(spark, tables, RESULTS), silver, RESULTS, StageMetrics(f"{silver}/run_report"))


def silver_tables(spark: SparkSession, tables: str, metrics: StageMetrics | None = None) -> dict[str, DataFrame]:
    """Both silver tables built from the raw tables, written once and read back."""
    metrics = metrics or StageMetrics()
    out = fresh_dir(spark, "silver")
    return {
        name: bronze_to_silver_table(read_table(spark, tables, name), out, name, metrics)
        for name in (BIO, RESULTS)
    }


def silver_to_gold_avg_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Gold averages over the silver tables built from the raw tables."""
    s = silver_tables(spark, tables)
    return silver_to_gold(s[BIO], s[RESULTS], fresh_dir(spark, "gold"), StageMetrics())


def medallion_batch_chain_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole chain from landing lines and raw tables to the gold table."""
    gold, _ = run_chain(
        spark, read_table(spark, tables, "bio_landing_lines"), read_table(spark, tables, BIO),
        read_table(spark, tables, RESULTS), fresh_dir(spark, "chain"),
    )
    return gold


def stage_row_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and columns written by every stage of the chain."""
    _, metrics = run_chain(
        spark, read_table(spark, tables, "bio_landing_lines"), read_table(spark, tables, BIO),
        read_table(spark, tables, RESULTS), fresh_dir(spark, "chain"),
    )
    return metrics.as_frame(spark)


def dedup_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read, kept and removed by the clean-and-dedup stage per silver table."""
    metrics = StageMetrics()
    silver_tables(spark, tables, metrics)
    return metrics.dedup_frame(spark)
