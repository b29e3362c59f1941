"""Deal documents into shards of near-equal bytes; documents that belong together stay together.

Longest-processing-time scheduling: groups, largest first, go to the shard
with the least load so far, kept in a heap. Small groups are first packed into
parcels by a hash of their key, so the heap sees a bounded number of items
however many groups there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Parcels of small groups. A group is dealt on its own from an even parcel's
# size on, so there are fewer such groups than parcels.
PARCELS = 8192
# Rows numbered together when slots are given out.
RUN_ROWS = 50_000


def schedule(items: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Shard of every (name, size), largest first to the least loaded; ties by name and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(documents: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``documents`` with ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    Rows with equal ``group`` share a shard; null is a group like any other.
    ``size`` must be positive. Shards differ by about one parcel, unless single
    groups are larger than an even share, which stay whole. Slots follow a hash
    of the group, so neighbours come from anywhere in the input. Columns named
    shard or slot are replaced; an empty table stays empty.
    """
    spark = documents.sparkSession
    key = F.sha2(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")), 256)
    # Columns may have any names: they get others on the way.
    named = {f"c{i}": c for i, c in enumerate(documents.columns) if c not in ("shard", "slot")}
    order = F.xxhash64(key, *[c for c in ("doc_id",) if c in documents.columns])
    keyed = documents.select(*(F.col(c).alias(n) for n, c in named.items()), key.alias("_key"), size.cast("long").alias("_size"), order.alias("_at"))
    groups = keyed.groupBy("_key").agg(F.sum("_size").alias("_total")).checkpoint()
    even = (groups.agg(F.sum("_total")).collect()[0][0] or 0) / PARCELS
    parcel = F.when(F.col("_total") > even, F.col("_key")).otherwise(F.pmod(F.xxhash64("_key"), F.lit(PARCELS)).cast("string"))
    parcels = groups.withColumn("_parcel", parcel)
    items = parcels.groupBy("_parcel").agg(F.sum("_total").alias("n")).collect()
    placed = schedule([(r["_parcel"], r["n"]) for r in items], shards)
    table = spark.createDataFrame(list(placed.items()) or [("", 0)], "_parcel string, shard int")
    single = F.broadcast(table.filter(F.length("_parcel") == 64).withColumnsRenamed({"_parcel": "_own", "shard": "_own_shard"}))
    packed = F.broadcast(table.filter(F.length("_parcel") < 64).withColumnRenamed("shard", "_packed_shard"))
    # A large group is found by its own key, any other row by its parcel.
    dealt = (
        keyed.withColumn("_parcel", F.pmod(F.xxhash64("_key"), F.lit(PARCELS)).cast("string"))
        .join(single, F.col("_key") == F.col("_own"), "left").join(packed, "_parcel", "left")
        .withColumn("shard", F.coalesce("_own_shard", "_packed_shard"))
        .drop("_own", "_own_shard", "_packed_shard", "_parcel", "_size")
    )
    return _number(dealt).select(*(F.col(n).alias(c) for n, c in named.items()), "shard", "slot")


def _number(dealt: DataFrame) -> DataFrame:
    """Add slot: runs of each shard are numbered on their own, each from where the runs before it end."""
    runs = max(1, -(-dealt.count() // RUN_ROWS))
    cut = dealt.withColumn("_run", F.pmod("_at", F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("shard", "_run").count().select(
        "shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("_at"))
    return cut.join(starts, ["shard", "_run"]).withColumn("slot", (F.col("_start") + within - 1).cast("long")).drop(
        "_at", "_run", "_start"
    )


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus 1, so that empty and null texts count too."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def even_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes, equal texts together.

    ``law`` names what holds over the shards: bytes. grown_shard, where a
    document would go with one more shard, is stated by laws on keys only: null.
    """
    text = F.coalesce("text", F.lit(""))
    slim = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")
    ).checkpoint()
    dealt = assign_shards(slim, F.col("digest"), F.col("size"), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
