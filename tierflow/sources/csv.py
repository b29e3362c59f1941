"""CSV files in a landing folder, read with Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.sources.tables import write_table


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    escape: str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row.

    With no ``schema`` the types are inferred (an extra pass over the files);
    a declared schema avoids that pass and keeps types stable. ``multi_line``
    and ``escape='"'`` read quoted fields holding line breaks and doubled
    quotes.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    if multi_line:
        reader = reader.option("multiLine", True)
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.options(**options).csv(path)


def ingest_tables(
    spark: SparkSession,
    sources: dict[str, str],
    bronze_dir: str,
    schemas: dict[str, StructType | str] | None = None,
    **csv_options,
) -> dict[str, str]:
    """Read each ``{table: path or glob}`` as CSV and write it as a bronze Parquet table."""
    schemas = schemas or {}
    return {
        name: write_table(read_csv(spark, path, schemas.get(name), **csv_options), bronze_dir, name)
        for name, path in sources.items()
    }
