"""Tables stored in buckets of a key, so that joins on it need no shuffle of what is stored.

A bucketed table is known to Spark by name. The name follows from the table's
path, and a session that has not met the table yet registers it from its files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

BUCKETS = 64


def table_name(path: str) -> str:
    """Name under which a session knows the bucketed table at a path."""
    return f"tierflow_{hashlib.sha256(path.encode()).hexdigest()[:20]}"


def read_buckets(spark: SparkSession, path: str, key: str, schema: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """The table at a path, stored by ``key`` in so many buckets; ``schema`` is needed for a table without files."""
    name = table_name(path)
    if not spark.catalog.tableExists(name):
        columns = schema or ", ".join(f"`{c}` {t}" for c, t in spark.read.parquet(path).dtypes)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression 'zstd') CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def append_buckets(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Add rows to the table at a path, creating it when missing. Rows appear all at once."""
    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    read_buckets(df.sparkSession, path, key, schema, buckets)
    # Brought together by bucket, so that a bucket gets one file.
    df.repartition(buckets, key).write.insertInto(table_name(path))
