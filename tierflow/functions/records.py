"""JSON records of results and aggregates, as carried on topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared schema of one result record on the result topic, in member order.
RESULT_SCHEMA = StructType(
    [
        StructField("edition", StringType()),
        StructField("edition_id", LongType()),
        StructField("country_noc", StringType()),
        StructField("sport", StringType()),
        StructField("event", StringType()),
        StructField("result_id", LongType()),
        StructField("athlete", StringType()),
        StructField("athlete_id", LongType()),
        StructField("pos", StringType()),
        StructField("medal", StringType()),
        StructField("isTeamSport", BooleanType()),
    ]
)

# Column order of the results table.
RESULT_COLUMNS = [
    "result_id", "edition", "edition_id", "country_noc", "sport", "event",
    "athlete", "athlete_id", "pos", "medal", "isTeamSport",
]

# Schema of one record on the aggregate topic written by the enrichment stream.
AGGREGATE_SCHEMA = StructType(
    [
        StructField("sport", StringType()),
        StructField("medal", StringType()),
        StructField("sex", StringType()),
        StructField("country_noc", StringType()),
        StructField("avg_height", DoubleType()),
        StructField("avg_weight", DoubleType()),
        StructField("calculation_timestamp", TimestampType()),
    ]
)

def value_text(value: Column) -> Column:
    """Topic value bytes as UTF-8 text."""
    return value.cast("string")


def read_objects(text: Column, schema: StructType = RESULT_SCHEMA) -> Column:
    """The text read as the inside of a JSON array, so that anything after the first object shows."""
    inside = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(inside, ArrayType(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def is_single(text: Column, objects: Column) -> Column:
    """True when ``objects``, read from the text, show that it is exactly one JSON object."""
    one = (F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull() & F.is_valid_utf8(text) & text.rlike(r"^\s*\{")
    return F.coalesce(one, F.lit(False))


def quote_numbers(text: Column) -> Column:
    """JSON text with every bare number made a string of the same characters."""
    tokens = F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+|-'), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t)), "")

