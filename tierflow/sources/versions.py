"""Tables published together, version by version.

A run writes its tables to a new folder and then adds one small file to a log
that names them all. Readers look tables up in the log, so they see a run whole
or not at all. A run that stops earlier leaves the current version as it was;
earlier versions stay readable. Only one run may publish to a log at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.sources.tables import table_path

LOG = "version int, table_name string, path string, published_at timestamp"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """``version, table_name, path, published_at`` of everything published below ``root``."""
    try:
        return spark.read.schema(LOG).parquet(f"{root}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _tables(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, dict[str, str]]:
    """Number of a version, by default the newest (0 if there is none), and the path of each of its tables."""
    log = versions(spark, root)
    if version is None:
        version = log.agg(F.max("version")).first()[0] or 0
    return version, {r["table_name"]: r["path"] for r in log.filter(F.col("version") == version).collect()}


def publish_version(spark: SparkSession, root: str, folder: str, names: list[str]) -> int:
    """Make the tables ``names`` in ``folder`` the newest version, with all other tables as they are; returns its number.

    The folder belongs to the version from now on: write nothing more to it.
    """
    newest, tables = _tables(spark, root)
    tables |= {name: table_path(folder, name) for name in names}
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(newest + 1, name, path, now) for name, path in sorted(tables.items())]
    # A single file appears at once or not at all.
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return newest + 1


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """Table ``name`` of a version, by default the newest."""
    number, tables = _tables(spark, root, version)
    if name not in tables:
        raise ValueError(f"version {number} below {root} has no table {name}")
    return spark.read.parquet(tables[name])


def all_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of table ``name`` in every version that has it, with ``version`` and ``published_at``."""
    frames = [
        spark.read.parquet(r["path"]).withColumn("version", F.lit(r["version"])).withColumn("published_at", F.lit(r["published_at"]))
        for r in versions(spark, root).filter(F.col("table_name") == name).orderBy("version").collect()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
