"""Silver tier: clean every text column, drop rows identical after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType, TimestampType

from tierflow.functions.text import clean_text
from tierflow.operators.key_filter import split_by_keys


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the scan gives fewer partitions.

    Large inputs come in many files and row groups and are left as they are;
    a small input held in one row group would otherwise run CPU-heavy text
    work in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def text_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose type is text (``StringType``)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``clean_text`` to every text column in one projection; order and rows unchanged."""
    texts = set(text_columns(df)) - set(exclude)
    return df.select(
        *[clean_text(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns]
    )


def dedup(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) collapse to one."""
    return df.dropDuplicates()


def clean_distinct(stored: DataFrame) -> DataFrame:
    """``dedup(clean_text_columns(stored))`` for a stored table, bringing together only rows that may be repeats.

    Rows that are equal once cleaned had equal numbers, dates and flags before.
    These are read first, and rows that share theirs with no other stay where they are.
    """
    fixed = [f.name for f in stored.schema.fields if isinstance(f.dataType, (IntegralType, BooleanType, DateType, TimestampType))]
    if not fixed:
        return dedup(clean_text_columns(spread(stored)))
    key = F.xxhash64(*fixed)
    repeated = stored.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    perhaps, single = split_by_keys(spread(stored), key, repeated)
    return clean_text_columns(single).unionByName(dedup(clean_text_columns(perhaps)))


def dedup_report(table_name: str, rows_before: int, rows_after: int, spark) -> DataFrame:
    """One-row report: rows before, after, removed and percent removed (null for an empty input)."""
    removed = rows_before - rows_after
    pct = None if rows_before == 0 else 100.0 * removed / rows_before
    return spark.createDataFrame(
        [(table_name, rows_before, rows_after, removed, pct)],
        "table_name string, rows_before bigint, rows_after bigint, removed bigint, percent_removed double",
    )
