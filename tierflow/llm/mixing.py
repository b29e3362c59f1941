"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of the wanted total, but at most a fixed
number of passes over its own documents. What a capped source cannot take is
shared again among the others by weight, until no source is above its cap.
Documents are then repeated whole; a seeded choice of documents makes up the
fractional pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.ranking import add_rank
from tierflow.llm.row_ids import with_row_ids

MAX_PASSES = 3.0
# Slices of a source's hash range; only the slice where the fractional pass ends is sorted.
SLICES = 4096
# A source table of at most so many rows is sent to every executor.
SMALL_ROWS = 50_000


def water_level(sources: DataFrame, total: float, max_passes: float) -> float:
    """The words per unit of weight at which the capped targets add up to ``total``.

    ``sources`` has weight and source_size. Each round is one aggregation;
    capped sources only become more, so the rounds end.
    """
    level, capped_before = 0.0, -1
    while True:
        cap = F.col("source_size") * max_passes
        full = F.col("weight") * level >= cap
        row = sources.agg(
            F.sum(F.when(full, 1).otherwise(0)), F.sum(F.when(full, cap).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double"))),
        ).collect()[0]
        if row[0] is None or row[0] == capped_before or not row[2]:
            return level if row[2] else float("inf")
        capped_before = row[0]
        level = max(0.0, total - row[1]) / row[2]


def mix(
    documents: DataFrame, size: Column, weights: DataFrame, max_passes: float = MAX_PASSES, seed: int = 0
) -> DataFrame:
    """``documents`` with size, source_size, target and ``copies``, the times the mix takes each row.

    ``size`` measures a row; ``weights`` has one row per source: source,
    weight. Null is a source like any other. Sources share the total size of
    all documents by weight; none gets more than ``max_passes`` times its own
    size. A source's copies add up to its target to within one document, and
    no row is taken more than ``max_passes`` times. The choice depends only on
    seed, doc_id and the data, so reruns agree; rows equal in source and doc_id
    may swap. A source without a weight, or of size 0, gets nothing. Columns
    of the same names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    # Rows that share an id, or have none, still have places of their own.
    sized = with_row_ids(documents.drop(*added).withColumn("size", size.cast("long")), "_row")
    place = F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("hash"), "doc_id", F.col("_row").alias("row"))
    slim = sized.select("doc_id", "source", "size", place.alias("_place")).checkpoint()
    sums = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sums.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s").checkpoint()
    total = sources.agg(F.sum("source_size")).collect()[0][0] or 0
    level = water_level(sources.filter("source_size > 0"), float(total), max_passes)
    cap = F.col("source_size") * max_passes
    targets = sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if level != float("inf") else cap)
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.select(
        F.col("source").alias("_s"), "source_size", "target", F.floor(F.col("passes") + 1e-9).alias("whole"),
        F.greatest(F.lit(0.0), F.col("target") - F.floor(F.col("passes") + 1e-9) * F.col("source_size")).alias("rest"),
    ).checkpoint()

    # Where in a source's seeded order its fractional pass ends: first the slice, then the document.
    part = F.shiftrightunsigned("_place.hash", 52)
    slices = slim.groupBy("source", part.alias("_slice")).agg(F.sum("size").alias("_sum"))
    running = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_sum").over(running), F.lit(0)))
    ends = slices.join(targets, F.col("source").eqNullSafe(F.col("_s"))).filter(
        (F.col("_before") < F.col("rest")) & (F.col("rest") <= F.col("_before") + F.col("_sum"))
    ).select("_s", "_slice", "_before", "rest")
    inside = slim.withColumn("_slice", part).join(
        ends.withColumnRenamed("_slice", "_end"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_end"))
    )
    order = Window.partitionBy("source").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("_reached", F.col("_before") + F.sum("size").over(order)).filter("_reached <= rest")
    last = reached.groupBy("source").agg(F.max("_place").alias("_last"), F.max("_reached").alias("_got"))
    edges = ends.join(last, F.col("_s").eqNullSafe(F.col("source")), "left").select(
        F.col("_s").alias("_e"), "_slice", "_last", (F.col("rest") - F.coalesce("_got", "_before")).alias("_gap")
    )
    plan = _small(targets.join(edges, F.col("_s").eqNullSafe(F.col("_e")), "left").drop("_e", "rest").checkpoint())

    # The words still missing are best met by the document, not yet in the pass, whose size is nearest.
    mine = F.shiftrightunsigned("_place.hash", 52)
    first = F.coalesce((mine < F.col("_slice")) | ((mine == F.col("_slice")) & (F.col("_place") <= F.col("_last"))), F.lit(False))
    spare = slim.filter("size > 0").join(plan, F.col("source").eqNullSafe(F.col("_s"))).filter(~first & (F.col("size") < 2 * F.col("_gap")))
    fillers = spare.groupBy("_s").agg(
        F.min_by("_place", F.struct(F.abs(F.col("size") - F.col("_gap")), F.col("_place"))).alias("_filler")
    )
    plan = _small(plan.join(fillers.withColumnRenamed("_s", "_e"), F.col("_s").eqNullSafe(F.col("_e")), "left").drop("_e").checkpoint())
    extra = first | F.coalesce(F.col("_place") == F.col("_filler"), F.lit(False))
    copies = F.least(F.coalesce(F.col("whole"), F.lit(0)) + extra.cast("int"), F.lit(int(max_passes)))
    return (
        sized.withColumn("_place", place).join(plan, F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("copies", copies.cast("int"))
        .select(*[c for c in documents.columns if c not in added], *added)
    )


def _small(table: DataFrame) -> DataFrame:
    """The table, marked to be sent to every executor if its counted rows are few."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def cycled_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources in code point order, null last."""
    sources = documents.select("source").distinct()
    ranked = add_rank(sources, [F.col("source").isNull(), F.col("source")])
    return ranked.select("source", (F.col("rank") % 3 + 1).cast("double").alias("weight"))


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    slim = documents.select("doc_id", "source", n_words(F.col("text")).alias("n")).checkpoint()
    mixed = mix(slim, F.col("n"), cycled_weights(slim))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
