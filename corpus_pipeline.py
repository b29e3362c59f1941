"""From raw documents to training shards: five stages, each reading what the one before it kept.

toxic documents go, one document of each near-duplicate group stays, documents
that repeat benchmark passages go, sources are mixed to their weights, and the
rest is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.decontaminate import benchmark_hits
from tierflow.llm.mixing import cycled_weights, mix, n_words
from tierflow.llm.near_duplicates import near_duplicates
from tierflow.llm.row_ids import only_named, with_row_ids
from tierflow.llm.sharding import assign_shards, text_bytes
from tierflow.llm.toxicity import TOXIC_FROM, toxicity, train
from tierflow.workspace import fresh_dir

SHARDS = 8
# So many row numbers, 8 bytes each, are sent to every executor; more are joined by shuffling.
SMALL_ROWS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, learned from the labels, does not call toxic."""
    of = toxicity(spark, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = only_named(docs, "text").withColumn("score", of("text"))
    return scored.filter(F.col("score") < TOXIC_FROM).drop("score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that of the least doc_id, or one without an id if none has any.

    Rows that share an id or have none are told apart by stored numbers.
    """
    rows = with_row_ids(only_named(docs, "doc_id", "text"), "row")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("order"))
    # What goes is far less than what stays, and texts need not be shuffled to meet it while it is small.
    gone = groups.select("row").join(first.select("order.row"), "row", "left_anti").checkpoint()
    return rows.join(F.broadcast(gone) if gone.count() <= SMALL_ROWS else gone, "row", "left_anti").drop("row").toDF(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no window of a benchmark item."""
    hits = benchmark_hits(only_named(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return hits.filter("hits.n_hit = 0").drop("hits").toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes to its target; weights as in ``cycled_weights``."""
    whole = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    mixed = mix(whole, n_words(F.col("doc.text")), cycled_weights(docs)).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot, replacing columns of these names; equal texts share a shard, shards are near equal in bytes."""
    return assign_shards(docs, F.coalesce("text", F.lit("")), text_bytes(F.col("text")), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
