"""Numbers that tell the rows of a document table apart, the same in every job of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_ids(documents: DataFrame, name: str) -> DataFrame:
    """``documents`` with the long column ``name``, different in every row.

    It is the doc_id where only one row has it. Rows that share a doc_id or have
    none get numbers above all doc_ids. These are stored once: numbers made from
    a row's place in a scan would change whenever executors join or leave.
    """
    counts = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    shared = counts.filter("n > 1 or doc_id is null").select(F.col("doc_id").alias("_shared")).checkpoint()
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return documents.withColumn(name, own)
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    above = (documents.agg(F.max(own)).first()[0] or 0) + 1
    stored = documents.join(shared, same, "left_semi").withColumn(name, F.lit(above) + F.monotonically_increasing_id()).checkpoint()
    return documents.join(shared, same, "left_anti").withColumn(name, own).unionByName(stored)


def only_named(documents: DataFrame, *names: str) -> DataFrame:
    """``documents`` with all but some columns renamed, so that added columns meet none of the same name."""
    return documents.toDF(*(c if c in names else f"c{i}" for i, c in enumerate(documents.columns)))
