"""Data quality checks: conformance to code lists (games, country codes), orphans, conflicts, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.text import collapse_blanks, fold_name

# Name of the placeholder record for unidentified competitors, compared folded.
PLACEHOLDER_NAME = "unknown athlete"

# Ids that a join spreads over several tasks; which ones are spread never changes a result.
SPREAD_IDS = 1000


def placeholders(df: DataFrame, name_col: str) -> DataFrame:
    """``athlete_id`` of every record whose name, folded, is the placeholder name."""
    named = df.filter(fold_name(F.col(name_col)) == PLACEHOLDER_NAME)
    return named.filter(F.col("athlete_id").isNotNull()).select("athlete_id").distinct()


def ids_to_spread(df: DataFrame, name_col: str) -> list[int]:
    """Some placeholder ids, known to hold very many rows, for salting a join."""
    return sorted(r.athlete_id for r in placeholders(df, name_col).limit(SPREAD_IDS).collect())


def country_conform(results: DataFrame, noc: DataFrame) -> DataFrame:
    """Country name and region per result by trimmed, upper-cased code; ``known`` flags a match."""
    codes = noc.select(
        F.upper(F.trim("country_noc")).alias("_code"), "country", "region"
    ).dropDuplicates(["_code"])
    r = results.dropDuplicates(["result_id"]).select(
        "result_id", "country_noc", F.upper(F.trim("country_noc")).alias("_code")
    )
    # the code list has a fixed size (one row per country code)
    j = r.join(F.broadcast(codes), "_code", "left")
    return j.select(
        "result_id", "country_noc", "country", "region",
        F.col("country").isNotNull().alias("known"),
    )


def edition_conform(results: DataFrame, games: DataFrame) -> DataFrame:
    """Results whose edition_id is not in games, or whose edition text disagrees with it."""
    g = games.select("edition_id", collapse_blanks(F.col("edition")).alias("_g_ed"), F.lit(True).alias("_known"))
    r = results.dropDuplicates(["result_id"]).select("result_id", "edition_id", "edition")
    j = r.join(F.broadcast(g), "edition_id", "left")
    status = F.when(F.col("_known").isNull(), F.lit("unknown_id")).when(
        collapse_blanks(F.col("edition")) != F.col("_g_ed"), F.lit("text_mismatch")
    )
    out = j.select("result_id", "edition_id", "edition", status.alias("status"))
    return out.filter(F.col("status").isNotNull())


def name_mismatch(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results whose athlete name matches none of the names recorded for the id.

    Distinct (id, folded name) pairs are checked first, so a hot id is looked
    up once per name rather than once per result row.
    """
    r = results.filter(F.col("athlete_id").isNotNull() & F.col("athlete").isNotNull())
    r = r.dropDuplicates(["result_id"]).select(
        "result_id", "athlete_id", "athlete", fold_name(F.col("athlete")).alias("_fold")
    )
    names = bio.filter(F.col("name").isNotNull()).select(
        "athlete_id", "name", fold_name(F.col("name")).alias("_bfold")
    ).distinct()
    per_id = names.groupBy("athlete_id").agg(
        F.array_sort(F.collect_set("name")).alias("bio_names")
    )
    # ids with bio rows, and every (id, folded name) recorded
    known_folds = names.select("athlete_id", F.col("_bfold").alias("_fold")).distinct()
    bio_ids = bio.select("athlete_id").distinct()
    pairs = r.select("athlete_id", "_fold").distinct()
    bad_pairs = pairs.join(bio_ids, "athlete_id", "left_semi").join(
        known_folds, ["athlete_id", "_fold"], "left_anti"
    )
    bad = r.join(bad_pairs, ["athlete_id", "_fold"], "left_semi")
    out = bad.join(per_id, "athlete_id", "left")
    return out.select(
        "result_id", "athlete_id", "athlete",
        F.coalesce("bio_names", F.array().cast("array<string>")).alias("bio_names"),
    )


def results_orphan_athletes(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Athlete ids used in results with no athlete record, with row and distinct result counts."""
    used = results.filter(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.countDistinct("result_id").alias("distinct_results"),
    )
    return used.join(bio.select("athlete_id"), "athlete_id", "left_anti")


def bio_without_results(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct athlete ids of the athlete records that no result uses."""
    ids = bio.filter(F.col("athlete_id").isNotNull()).select("athlete_id").distinct()
    used = results.filter(F.col("athlete_id").isNotNull()).select("athlete_id")
    return ids.join(used, "athlete_id", "left_anti")


def conflicting_reissues(bio: DataFrame) -> DataFrame:
    """Ids issued more than once with differing values, with the columns that differ.

    A column differs when its distinct rows hold two non-null values (min and
    max disagree) or a mix of null and non-null.
    """
    cols = [c for c in bio.columns if c != "athlete_id"]
    versions = bio.groupBy(*bio.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("row_count")]
    for c in cols:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_cnt_{c}"),
        ]
    g = versions.groupBy("athlete_id").agg(*aggs).filter(F.col("versions") >= 2)
    flags = []
    for c in cols:
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("versions"))
        )
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select("athlete_id", "versions", "row_count", differing.alias("differing"))


def topic_offset_gaps(topic: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, missing and repeated offsets."""
    g = topic.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("offset").alias("_distinct"),
    )
    return g.select(
        "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("records") - F.col("_distinct")).alias("repeated"),
    )


def duplicate_candidates(bio: DataFrame) -> DataFrame:
    """Distinct ``athlete_id, name_key, birth_year, country_noc`` of records that can match.

    A record is a candidate when its normalised name is non-empty and its
    birth year and trimmed upper-case country code are both known.
    """
    from tierflow.functions.birth import parse_birth
    from tierflow.functions.text import name_key

    return bio.select(
        "athlete_id",
        name_key(F.col("name")).alias("name_key"),
        parse_birth(F.col("born"))["birth_year"].alias("birth_year"),
        F.upper(F.trim("country_noc")).alias("country_noc"),
    ).filter(
        F.col("athlete_id").isNotNull() & F.col("name_key").isNotNull() & (F.col("name_key") != "")
        & F.col("birth_year").isNotNull() & F.col("country_noc").isNotNull()
    ).distinct()


def possible_duplicates(bio: DataFrame) -> DataFrame:
    """Pairs of different athlete ids sharing name key, birth year and country code.

    Each pair is listed once (``id_a < id_b``) with the least shared key. The
    self-join runs on distinct (id, key) rows, so repeated records add nothing.
    The output itself holds every pair of a key group, so a group of m ids
    yields m(m-1)/2 rows; ``duplicate_groups`` gives the same matches in a form
    that grows linearly with the records.
    """
    keys = duplicate_candidates(bio)
    a = keys.alias("a")
    b = keys.alias("b")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("name_key", "birth_year", "country_noc")]
    pairs = a.join(b, same[0] & same[1] & same[2] & (F.col("a.athlete_id") < F.col("b.athlete_id")))
    first = pairs.groupBy(F.col("a.athlete_id").alias("id_a"), F.col("b.athlete_id").alias("id_b")).agg(
        F.min(F.struct("a.name_key", "a.birth_year", "a.country_noc")).alias("k")
    )
    return first.select(
        "id_a", "id_b", F.col("k.name_key").alias("name_key"),
        F.col("k.birth_year").alias("birth_year"), F.col("k.country_noc").alias("country_noc"),
    )


def duplicate_groups(bio: DataFrame) -> DataFrame:
    """Every athlete id in a key group of two or more ids, with the group's least id and size.

    One row per (athlete_id, key) of ``duplicate_candidates`` whose key is
    shared by another id: ``athlete_id, name_key, birth_year, country_noc,
    group_first_id, group_size``. Groups are summarised by a grouped
    aggregation (partial per task, one row per key) and joined back, so a key
    held by a third of all records costs a skewed join, never a pair list.
    """
    keys = duplicate_candidates(bio)
    key = ["name_key", "birth_year", "country_noc"]
    groups = keys.groupBy(*key).agg(
        F.min("athlete_id").alias("group_first_id"), F.count(F.lit(1)).alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return keys.join(groups, key).select(
        "athlete_id", *key, "group_first_id", "group_size"
    )
