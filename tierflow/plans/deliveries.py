"""Add deliveries to a silver table, keeping only rows that it doesn't hold yet.

Sources often deliver everything again with a few rows more. Cleaning and
de-duplicating all deliveries together would shuffle the whole table each time.
Here silver is stored by a digest of each row: a delivery is shuffled once, to
the digests that are already in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import RESULT_COLUMNS
from tierflow.operators.clean import clean_text_columns, spread
from tierflow.plans.medallion import RESULTS
from tierflow.plans.topics import TOPIC
from tierflow.sources.buckets import BUCKETS, append_buckets, read_buckets
from tierflow.sources.tables import read_table
from tierflow.sources.topic import decode_topic
from tierflow.workspace import fresh_dir

DIGEST = "row_digest"


def deliver(spark: SparkSession, silver: str, delivery: DataFrame) -> dict[str, int]:
    """Clean a delivery and add its new rows to the silver table at ``silver``.

    Rows are equal when all columns are, nulls included. Returns the delivery's
    ``number``, and how many rows were ``delivered``, ``added``, and ``held``,
    already or by an equal row of the same delivery. A delivery whose run
    stopped has added nothing and can be given again.
    """
    columns = delivery.columns
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    # Dealt to the table's buckets at once, rows are compared and written where they are.
    rows = clean_text_columns(spread(delivery)).withColumn(DIGEST, digest).repartition(BUCKETS, DIGEST).dropDuplicates([DIGEST])
    schema = ", ".join(f"`{c}` {t}" for c, t in [*delivery.dtypes, (DIGEST, "binary"), ("delivery", "int")])
    held = read_buckets(spark, silver, DIGEST, schema)
    number = (held.agg(F.max("delivery")).first()[0] or 0) + 1
    new = rows.join(held.select(DIGEST), DIGEST, "left_anti")
    append_buckets(new.select(*columns, DIGEST, F.lit(number).alias("delivery")), silver, DIGEST)
    delivered, added = delivery.count(), delivered_rows(spark, silver, number).count()
    return {"number": number, "delivered": delivered, "added": added, "held": delivered - added}


def delivered_rows(spark: SparkSession, silver: str, number: int | None = None) -> DataFrame:
    """Rows of the silver table, or only those that one delivery added."""
    rows = read_buckets(spark, silver, DIGEST)
    return (rows if number is None else rows.filter(F.col("delivery") == number)).drop(DIGEST, "delivery")


def silver_delivery_append(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver the results table, then the same again with the topic's results; return what the second one added."""
    silver = fresh_dir(spark, "delivered_results")
    results = read_table(spark, tables, RESULTS).select(*RESULT_COLUMNS)
    deliver(spark, silver, results)
    topic = decode_topic(read_table(spark, tables, TOPIC)).filter("result_id is not null").select(*RESULT_COLUMNS)
    report = deliver(spark, silver, results.unionByName(topic))
    return delivered_rows(spark, silver, report["number"])
