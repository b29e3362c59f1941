"""Table maintenance: partitioned export, upserts and incremental landing ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tierflow.operators.clean import clean_text_columns, dedup
from tierflow.plans.medallion import bronze_to_silver_table, StageMetrics
from tierflow.sources.landing import (
    BIO_COLUMNS, assemble_records, data_records, landing_bio, parse_bio_records, validate_records,
)
from tierflow.sources.tables import read_table, write_table
from tierflow.sources.versions import publish_version, read_version
from tierflow.workspace import fresh_dir


def export_by_edition(df: DataFrame, path: str) -> None:
    """Write rows partitioned by edition_id, replacing only the editions present in ``df``.

    Rows of an edition are brought together first, in several tasks where it is
    large, so that an edition has few files.
    """
    df.hint("rebalance", F.col("edition_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("edition_id").parquet(path)


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned export back, edition_id restored from the folder names."""
    return spark.read.parquet(path).withColumn("edition_id", F.col("edition_id").cast("bigint")).select(*columns)


def results_partitioned_export(spark: SparkSession, tables: str) -> DataFrame:
    """Silver results written with one partition per edition; returned as read back."""
    silver = bronze_to_silver_table(
        read_table(spark, tables, "athlete_event_results"), fresh_dir(spark, "silver"),
        "athlete_event_results", StageMetrics(),
    )
    path = fresh_dir(spark, "results_by_edition")
    export_by_edition(silver, path)
    return read_export(spark, path, silver.columns)


def merge_by_id(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace every current row whose athlete_id occurs in ``incoming`` by the incoming rows."""
    ids = incoming.select("athlete_id").distinct()
    kept = current.join(ids, "athlete_id", "left_anti")
    return kept.unionByName(incoming.select(*current.columns)).distinct()


def upsert_table(spark: SparkSession, root: str, name: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into table ``name`` of the versions below ``root``, and publish the merged table.

    Readers have the table of before until the merged one is complete.
    """
    merged = merge_by_id(read_version(spark, root, name), incoming)
    folder = f"{root}/{uuid.uuid4().hex[:12]}"
    write_table(merged, folder, name)
    publish_version(spark, root, folder, [name])
    return read_version(spark, root, name)


def bio_merge_landing_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert cleaned landing athlete records into the silver athlete table by athlete_id."""
    root = fresh_dir(spark, "silver")
    bronze_to_silver_table(read_table(spark, tables, "athlete_bio"), f"{root}/first", "athlete_bio", StageMetrics())
    publish_version(spark, root, f"{root}/first", ["athlete_bio"])
    incoming = dedup(clean_text_columns(landing_bio(read_table(spark, tables, "bio_landing_lines"))))
    return upsert_table(spark, root, "athlete_bio", incoming)


def _committed_files(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.parquet(ledger).select("file")
    except AnalysisException:
        return spark.createDataFrame([], "file string")


def ingest_new_files(spark: SparkSession, lines: DataFrame, bronze: str, ledger: str, max_files: int | None = None) -> int:
    """Load landing files not yet committed into bronze; returns how many files this run loaded.

    Bronze rows are partitioned by source file and written with dynamic
    partition overwrite, so a file loaded again after a stop replaces its own
    rows instead of adding copies. The ledger records every file whose write
    committed; later runs skip those files.
    """
    pending = lines.select("file").distinct().join(_committed_files(spark, ledger), "file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("file").limit(max_files)
    pending = pending.checkpoint()
    n = pending.count()
    if n == 0:
        return 0
    todo = lines.join(pending, "file", "left_semi")
    recs = data_records(assemble_records(todo))
    out = parse_bio_records(recs, keep=("file",)).withColumnRenamed("file", "source_file")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(bronze)
    pending.write.mode("append").parquet(ledger)
    return n


def incremental_landing_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the landing files into bronze incrementally; a second run finds nothing new."""
    work = fresh_dir(spark, "incremental")
    lines = read_table(spark, tables, "bio_landing_lines")
    ingest_new_files(spark, lines, f"{work}/bronze", f"{work}/ledger")
    ingest_new_files(spark, lines, f"{work}/bronze", f"{work}/ledger")
    return spark.read.parquet(f"{work}/bronze").select(*BIO_COLUMNS)


def landing_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Check landing records; write the failing ones, with their text, to a quarantine table."""
    failing = validate_records(assemble_records(read_table(spark, tables, "bio_landing_lines")))
    path = fresh_dir(spark, "landing_quarantine")
    failing.write.parquet(path)
    return spark.read.parquet(path).select("file", "line_no", "reason")
