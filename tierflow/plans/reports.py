"""Reports over the raw results, athlete and games tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators import medals, models, parse, quality, stats
from tierflow.operators.clean import clean_text_columns, dedup, spread
from tierflow.operators.enrich import athlete_sport_pairs, kept_athletes
from tierflow.sources.tables import read_table
from tierflow.workspace import fresh_dir

RESULTS = "athlete_event_results"
BIO = "athlete_bio"


def _results(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, RESULTS)


def _bio(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, BIO)


def _games(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "games")


# -- medal tables ---------------------------------------------------------------------


def medal_table_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Gold, silver, bronze and total medals per country across all editions."""
    return medals.medal_table(_results(spark, tables), ["country_noc"])


def medal_table_by_edition_country(spark: SparkSession, tables: str) -> DataFrame:
    """Medal table of each edition with the dense rank of every country."""
    return medals.medal_table_ranked(_results(spark, tables))


def team_medal_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Medal table per country counting a team's medal once."""
    return medals.team_medal_table(_results(spark, tables))


def athlete_medal_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Medals per athlete id across all editions."""
    return medals.athlete_medal_totals(_results(spark, tables))


def top_medalists_k(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k athletes with most medals, with names from the athlete records."""
    return medals.top_medalists(_results(spark, tables), _bio(spark, tables), k)


def top_athletes_per_country(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """Per country the athletes ranked in the top n by medals, ties sharing a rank."""
    r = _results(spark, tables)
    return medals.top_athletes_per_country(r, quality.placeholders(r, "athlete"), n)


def repeat_medalists(spark: SparkSession, tables: str) -> DataFrame:
    """Athletes with medals at two or more editions."""
    return medals.repeat_medalists(_results(spark, tables))


def event_medal_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Individual events with their medal counts per edition and an impossibility flag."""
    return medals.event_medal_integrity(_results(spark, tables))


def medal_spelling_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw spelling of the medal field with its count and normalised value."""
    return medals.medal_spelling_report(_results(spark, tables))


def country_first_medals(spark: SparkSession, tables: str) -> DataFrame:
    """First medal and first gold year and edition per country."""
    return medals.country_first_medals(_results(spark, tables), _games(spark, tables))


def country_medal_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each edition's medals per country and its running total over the years."""
    return medals.country_medal_share(_results(spark, tables), _games(spark, tables))


def host_country_medals(spark: SparkSession, tables: str) -> DataFrame:
    """Host medals of every held edition against the host's away average."""
    return medals.host_country_medals(_results(spark, tables), _games(spark, tables))


def team_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Members, entries and agreed medal of every team in team events."""
    r = _results(spark, tables)
    return medals.team_sizes(r, quality.placeholders(r, "athlete"))


# -- participation --------------------------------------------------------------------


def sport_event_participation(spark: SparkSession, tables: str) -> DataFrame:
    """Entries, athletes, countries and editions per (sport, event)."""
    return stats.event_participation(_results(spark, tables))


def distinct_athletes_per_edition(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct athletes and countries and entries per edition."""
    return stats.edition_participation(_results(spark, tables))


def approx_distinct_athletes_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct athletes per country (within about 1 %, exact when small)."""
    return stats.approx_athletes_by_country(_results(spark, tables))


def athlete_career_span(spark: SparkSession, tables: str) -> DataFrame:
    """First and last games year, editions and entries per athlete."""
    return stats.career_span(_results(spark, tables), _games(spark, tables))


# -- quality --------------------------------------------------------------------------


def country_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Country name and region per result, with unknown codes flagged."""
    return quality.country_conform(_results(spark, tables), read_table(spark, tables, "noc_codes"))


def edition_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Results whose edition id or edition text disagrees with the games list."""
    return quality.edition_conform(_results(spark, tables), _games(spark, tables))


def name_mismatch_report(spark: SparkSession, tables: str) -> DataFrame:
    """Results whose athlete name disagrees with the athlete records of the id."""
    return quality.name_mismatch(_results(spark, tables), _bio(spark, tables))


def results_orphan_athletes(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete ids used in results without an athlete record."""
    return quality.results_orphan_athletes(_results(spark, tables), _bio(spark, tables))


def bio_without_results(spark: SparkSession, tables: str) -> DataFrame:
    """Athletes with a record but no result."""
    return quality.bio_without_results(_bio(spark, tables), _results(spark, tables))


def bio_conflicting_reissues(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete ids issued more than once with differing values."""
    return quality.conflicting_reissues(_bio(spark, tables))


def bio_possible_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of athlete ids whose records share normalised name, birth year and country."""
    return quality.possible_duplicates(_bio(spark, tables))


def bio_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete ids sharing normalised name, birth year and country with another id, by group.

    The same matches as the pair report, one row per id and key with the
    group's least id and size, so the output stays linear in the records.
    """
    return quality.duplicate_groups(_bio(spark, tables))


def measure_parse_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete rows judged differently by the strict and the leading-digit number rules."""
    from tierflow.functions.measures import is_usable, parse_leading, parse_strict

    b = _bio(spark, tables).select(
        "athlete_id", "height", "weight",
        parse_strict(F.col("height")).alias("height_strict"),
        parse_strict(F.col("weight")).alias("weight_strict"),
        parse_leading(F.col("height")).alias("height_leading"),
        parse_leading(F.col("weight")).alias("weight_leading"),
    )
    b = b.withColumn("usable_strict", is_usable(F.col("height_strict"), F.col("weight_strict"))).withColumn(
        "usable_leading", is_usable(F.col("height_leading"), F.col("weight_leading"))
    )
    # NaN = NaN in Spark's comparison, so a NaN strict value differs from any leading value
    differ = (F.col("usable_strict") != F.col("usable_leading")) | (
        F.col("usable_strict") & F.col("usable_leading")
        & ((F.col("height_strict") != F.col("height_leading")) | (F.col("weight_strict") != F.col("weight_leading")))
    )
    return b.filter(differ)


# -- parsed fields --------------------------------------------------------------------


def birth_year_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Birth date, year and approximation flag per distinct (athlete_id, born)."""
    return parse.birth_years(_bio(spark, tables))


def pos_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Place number, tie flag and status per result."""
    return parse.parse_positions(_results(spark, tables))


def age_at_edition(spark: SparkSession, tables: str) -> DataFrame:
    """Age of athletes at each edition they entered."""
    return parse.age_at_edition(_results(spark, tables), _bio(spark, tables), _games(spark, tables))


def silver_bio_typed(spark: SparkSession, tables: str) -> DataFrame:
    """Typed athlete dimension written as a table: sex code, measures as numbers, birth year."""
    from tierflow.operators.typed import typed_athletes
    from tierflow.workspace import fresh_dir

    path = fresh_dir(spark, "typed_bio")
    typed_athletes(_bio(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def capped_sample(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """At most n rows of the results table, in no particular order (the loader's capped read)."""
    return _results(spark, tables).limit(n)


def clean_text_columns_bio(spark: SparkSession, tables: str) -> DataFrame:
    """The silver text clean on every text column of the athlete table, rows unchanged."""
    return clean_text_columns(_bio(spark, tables))


# -- measures over silver athletes ----------------------------------------------------


def _silver_kept(spark: SparkSession, tables: str) -> DataFrame:
    """Kept rows (leading-digit measures above 0) of the silver athlete table."""
    silver_bio = dedup(clean_text_columns(spread(_bio(spark, tables))))
    return kept_athletes(silver_bio, "leading")


def _silver_results(spark: SparkSession, tables: str) -> DataFrame:
    """The silver results rows, as the reports read them.

    Results rows equal in result_id are copies, and cleaning keeps copies
    equal, so the silver full-row dedup is one row per result_id. Taking that
    row before the clean lets the scan read, and the clean touch, only the
    columns a report uses; the partial aggregation collapses a hot group of
    copies inside each task before the shuffle, and the shuffle spreads the
    rows for the clean.
    """
    return clean_text_columns(_results(spark, tables).dropDuplicates(["result_id"]))


def _pairs(spark: SparkSession, tables: str) -> DataFrame:
    return athlete_sport_pairs(_results(spark, tables), _silver_kept(spark, tables))


def measure_stats_by_sport_sex(spark: SparkSession, tables: str) -> DataFrame:
    """Height and weight spread per sport and sex."""
    return stats.measure_stats(_pairs(spark, tables))


def bmi_by_sport_sex(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, least and greatest body mass index per sport and sex."""
    return stats.bmi_stats(_pairs(spark, tables))


def height_weight_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete-sport pairs more than three standard deviations from the sport mean."""
    return stats.measure_outliers(_pairs(spark, tables))


def approx_height_quantiles_by_sport(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile height per sport."""
    return stats.height_quantiles(_pairs(spark, tables))


def height_decile_medal_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Medal rate of result entries per height decile of the athlete."""
    return stats.decile_medal_rate(_silver_kept(spark, tables), _results(spark, tables))


def results_with_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Silver results joined to silver athlete rows with usable measures."""
    from tierflow.operators.enrich import results_with_measures as join

    return join(_silver_results(spark, tables), _silver_kept(spark, tables))


def avg_stats_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Gold averages with rollup subtotals and the grand total."""
    from tierflow.operators.enrich import average_rollup

    return average_rollup(_silver_results(spark, tables), _silver_kept(spark, tables))


def height_trend_by_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Mean height and weight of entrants per sport, sex and decade of the games."""
    return stats.height_trend(_silver_results(spark, tables), _silver_kept(spark, tables), _games(spark, tables))


# -- graph and models -----------------------------------------------------------------


def teammate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected clusters of athletes who entered a team event together."""
    from tierflow.operators.graph import team_clusters, team_memberships

    return team_clusters(team_memberships(_results(spark, tables)))


def body_type_clusters(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Body-type clusters of athletes with usable measures."""

    return models.body_type_clusters(_silver_kept(spark, tables), k)


def _measured_bio(spark: SparkSession, tables: str) -> DataFrame:
    return clean_text_columns(_bio(spark, tables).select("athlete_id", "sex", "height", "weight"))


def medal_probability_model(spark: SparkSession, tables: str) -> DataFrame:
    """Medal probability of every entry from height, weight, sex and sport."""
    return models.medal_probability(_results(spark, tables), _measured_bio(spark, tables), fresh_dir(spark, "medal_model"))


def medal_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out calibration and ranking of the medal model per sport, beside a model without measures."""
    scored = models.cross_scored(_results(spark, tables), _measured_bio(spark, tables), fresh_dir(spark, "medal_quality"))
    return models.model_quality(scored)
