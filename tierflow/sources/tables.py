"""Parquet tables of a tier folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a tier folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a tier folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Full overwrite of table ``name`` in a tier folder; returns its path."""
    path = table_path(folder, name)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
