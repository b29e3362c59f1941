"""Topics of JSON records: decode, encode, write and read back.

In production a topic is Kafka (``fmt='kafka'`` with the connector's options).
Without a broker, a folder of Parquet files with ``key`` and ``value``
columns stands in for one topic (``fmt='parquet'``); reading it back gives
each record a partition and an offset from its place in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierflow.functions.records import RESULT_SCHEMA, is_single, quote_numbers, read_objects, value_text

# Timestamps in records: ISO-8601 with microseconds, in UTC.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def parse_records(topic: DataFrame, schema: StructType = RESULT_SCHEMA) -> DataFrame:
    """``partition, offset, timestamp, text``, ``is_object`` and ``r``, the members of every record.

    ``r`` is null where the value is not exactly one JSON object. Each value is
    parsed once, in a projection of its own.
    """
    place = ["partition", "offset", "timestamp"]
    read = topic.select(*place, value_text(F.col("value")).alias("text"))
    read = read.select("*", read_objects(F.col("text"), schema).alias("objects"))
    read = read.select(*place, "text", is_single(F.col("text"), F.col("objects")).alias("is_object"), F.get("objects", F.lit(0)).alias("first"))
    return read.select(*place, "text", "is_object", F.when(F.col("is_object"), F.col("first")).alias("r"))


def decode_topic(
    topic: DataFrame, schema: StructType = RESULT_SCHEMA, keep: tuple[str, ...] = ("partition", "offset", "timestamp")
) -> DataFrame:
    """``partition, offset, timestamp`` and the decoded members of every record, replays kept.

    ``keep`` names other columns of ``parse_records`` to keep instead.

    Members of the wrong JSON type decode to null, extra members are ignored,
    names are case-sensitive, and a value that is not one JSON object gives
    nulls. Text members keep any scalar as it was sent, 1.50 included; an
    object or array is not text and leaves them null.
    """
    # SQL texts build far faster than as many column calls, which short batches would notice.
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    # The parser writes fractions anew and nested values out as text.
    changed = " OR ".join(
        f"(r.{name} >= '-' AND r.{name} < ':' AND r.{name} RLIKE '^-?[0-9]+[.]') OR substr(r.{name}, 1, 1) IN ('[', '{{')" for name in texts
    )
    again = F.when(F.expr(changed or "false"), F.try_parse_json(quote_numbers(F.col("text"))))

    def member(name: str) -> str:
        if name not in texts:
            return f"r.{name} AS {name}"
        nested = f"coalesce(schema_of_variant(try_variant_get(again, '$.{name}', 'variant')) RLIKE '^(OBJECT|ARRAY)', false)"
        exact = f"CASE WHEN NOT {nested} THEN try_variant_get(again, '$.{name}', 'string') END"
        return f"CASE WHEN again IS NULL THEN r.{name} ELSE {exact} END AS {name}"

    parsed = parse_records(topic, schema).withColumn("again", again)
    return parsed.selectExpr(*keep, *(member(name) for name in schema.names))


def encode_records(df: DataFrame) -> DataFrame:
    """``key`` (null) and ``value``: one JSON object per row, a member per non-null column."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*df.columns), JSON_TIME).alias("value"),
    )


def decode_records(text_col, schema: StructType):
    """Decode record text written by ``encode_records``."""
    return F.from_json(text_col, schema, {**JSON_TIME, "mode": "PERMISSIVE"})


def write_topic(records: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append ``key, value`` records to a topic (Kafka options, or ``path`` for a Parquet folder)."""
    if fmt == "kafka":
        records.select("key", "value").write.format("kafka").options(**options).save()
    else:
        records.select("key", "value").write.mode("append").format(fmt).save(options["path"])


def read_topic(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """All records of a topic with ``partition, offset, timestamp, key, value``."""
    if fmt == "kafka":
        return spark.read.format("kafka").options(**options).load()
    df = spark.read.format(fmt).load(options["path"])
    pid = F.spark_partition_id()
    # position within the read partition: the id's low 33 bits
    offset = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return df.select(
        pid.alias("partition"), offset.alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value",
    )
