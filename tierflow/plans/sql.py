"""Expected-result SQL (DuckDB dialect) for the reports whose result SQL can state.

Each constant computes the same rows as the job of the same name over views
named after the tables. The tests run them with DuckDB and compare.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    """The silver text clean in SQL: collapse white space, delete other characters, trim."""
    return (
        f"trim(regexp_replace(regexp_replace({x}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), "
        f"'[^A-Za-z0-9_ \\t\\n\\r\\f\\v.,()-]', '', 'g'))"
    )


def _lead(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[0-9]') THEN CAST(regexp_extract({x}, '^([0-9]+)', 1) AS DOUBLE) END"


def _strict(x: str) -> str:
    pattern = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
    return f"CASE WHEN regexp_matches({x}, '{pattern}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"


_MEDAL = "CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN lower(trim(medal)) END"

SILVER_BIO = (
    "SELECT DISTINCT athlete_id, "
    + ", ".join(
        f"{_clean(c)} AS {c}"
        for c in ["name", "sex", "born", "height", "weight", "country", "country_noc", "description", "special_notes"]
    )
    + " FROM athlete_bio"
)

SILVER_RESULTS = (
    f"SELECT DISTINCT result_id, {_clean('edition')} AS edition, edition_id, {_clean('country_noc')} AS country_noc, "
    f"{_clean('sport')} AS sport, {_clean('event')} AS event, {_clean('athlete')} AS athlete, athlete_id, "
    f"{_clean('pos')} AS pos, {_clean('medal')} AS medal, isTeamSport FROM athlete_event_results"
)

_KEPT = (
    f"kept AS (SELECT * FROM (SELECT athlete_id, sex, {_lead('height')} AS height, {_lead('weight')} AS weight "
    f"FROM ({SILVER_BIO})) WHERE height > 0 AND weight > 0)"
)

_MEDAL_ROWS = (
    f"m AS (SELECT DISTINCT ON (result_id) *, {_MEDAL} AS mk FROM athlete_event_results "
    f"WHERE {_MEDAL} IS NOT NULL ORDER BY result_id)"
)

_COUNTS = (
    "count(*) FILTER (WHERE mk = 'gold') AS gold, count(*) FILTER (WHERE mk = 'silver') AS silver, "
    "count(*) FILTER (WHERE mk = 'bronze') AS bronze, count(*) AS total"
)

MEDAL_TABLE_BY_COUNTRY = f"WITH {_MEDAL_ROWS} SELECT country_noc, {_COUNTS} FROM m GROUP BY country_noc"

MEDAL_TABLE_BY_EDITION_COUNTRY = (
    f"WITH {_MEDAL_ROWS}, t AS (SELECT edition_id, country_noc, {_COUNTS} FROM m GROUP BY 1, 2) "
    "SELECT edition_id, country_noc, CAST(dense_rank() OVER (PARTITION BY edition_id "
    "ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank, gold, silver, bronze, total FROM t"
)

TEAM_MEDAL_DEDUP = (
    f"WITH {_MEDAL_ROWS}, u AS (SELECT DISTINCT edition_id, event, country_noc, mk FROM m WHERE isTeamSport "
    "UNION ALL SELECT edition_id, event, country_noc, mk FROM m WHERE NOT isTeamSport) "
    f"SELECT country_noc, {_COUNTS} FROM u GROUP BY country_noc"
)

ATHLETE_MEDAL_TOTALS = (
    f"WITH {_MEDAL_ROWS} SELECT athlete_id, {_COUNTS} FROM m WHERE athlete_id IS NOT NULL GROUP BY athlete_id"
)

TOP_MEDALISTS_K = (
    f"WITH {_MEDAL_ROWS}, t AS (SELECT athlete_id, {_COUNTS} FROM m WHERE athlete_id IS NOT NULL GROUP BY 1), "
    "top AS (SELECT * FROM t ORDER BY total DESC, gold DESC, athlete_id LIMIT 10), "
    "n AS (SELECT athlete_id, min(name) AS name FROM athlete_bio GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, gold DESC, top.athlete_id) AS INTEGER) AS rank, "
    "top.athlete_id, n.name, total, gold FROM top LEFT JOIN n USING (athlete_id)"
)

_PLACEHOLDER = (
    "ph AS (SELECT DISTINCT athlete_id FROM athlete_event_results WHERE athlete_id IS NOT NULL AND "
    "trim(regexp_replace(lower(replace(athlete, chr(160), ' ')), '\\s+', ' ', 'g')) = 'unknown athlete')"
)

TOP_ATHLETES_PER_COUNTRY = (
    f"WITH {_MEDAL_ROWS}, {_PLACEHOLDER}, t AS (SELECT country_noc, athlete_id, count(*) AS total, "
    "count(*) FILTER (WHERE mk = 'gold') AS gold FROM m WHERE athlete_id IS NOT NULL AND country_noc IS NOT NULL "
    "AND athlete_id NOT IN (SELECT athlete_id FROM ph) GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(rank() OVER (PARTITION BY country_noc ORDER BY total DESC, gold DESC) AS INTEGER) AS rank FROM t) "
    "SELECT country_noc, athlete_id, total, gold, rank FROM r WHERE rank <= 3"
)

REPEAT_MEDALISTS = (
    f"WITH {_MEDAL_ROWS} SELECT athlete_id, count(DISTINCT edition_id) AS medal_editions, count(*) AS medals "
    "FROM m WHERE athlete_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT edition_id) >= 2"
)

EVENT_MEDAL_INTEGRITY = (
    f"WITH {_MEDAL_ROWS}, t AS (SELECT edition_id, event, {_COUNTS} FROM m WHERE NOT isTeamSport GROUP BY 1, 2) "
    "SELECT edition_id, event, gold, silver, bronze, (gold > 1 OR silver > 1 OR bronze > 2) AS suspect FROM t"
)

MEDAL_SPELLING_REPORT = (
    f"SELECT medal, count(*) AS rows, {_MEDAL} AS normalised FROM athlete_event_results GROUP BY medal"
)

_EDITION_MEDALS = (
    f"em AS (SELECT m.edition_id, m.country_noc, count(*) AS medals, count(*) FILTER (WHERE mk = 'gold') AS golds, "
    "g.year, g.season FROM m JOIN games g USING (edition_id) GROUP BY m.edition_id, m.country_noc, g.year, g.season)"
)

COUNTRY_FIRST_MEDALS = (
    f"WITH {_MEDAL_ROWS}, {_EDITION_MEDALS}, "
    "fm AS (SELECT country_noc, arg_min(year, year * 100000 + edition_id) AS first_medal_year, "
    "arg_min(edition_id, year * 100000 + edition_id) AS first_medal_edition_id, "
    "arg_min(medals, year * 100000 + edition_id) AS first_year_medals FROM em WHERE country_noc IS NOT NULL GROUP BY 1), "
    "fg AS (SELECT country_noc, arg_min(year, year * 100000 + edition_id) AS first_gold_year, "
    "arg_min(edition_id, year * 100000 + edition_id) AS first_gold_edition_id FROM em "
    "WHERE golds > 0 AND country_noc IS NOT NULL GROUP BY 1) "
    "SELECT fm.country_noc, first_medal_year, first_medal_edition_id, first_year_medals, first_gold_year, "
    "first_gold_edition_id FROM fm LEFT JOIN fg USING (country_noc)"
)

COUNTRY_MEDAL_SHARE = (
    f"WITH {_MEDAL_ROWS}, {_EDITION_MEDALS} SELECT edition_id, country_noc, medals, "
    "medals / sum(medals) OVER (PARTITION BY edition_id) AS share, "
    "sum(medals) OVER (PARTITION BY country_noc ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS running_total FROM em"
)

HOST_COUNTRY_MEDALS = (
    f"WITH {_MEDAL_ROWS}, {_EDITION_MEDALS}, "
    "h AS (SELECT edition_id, country_noc AS host, season FROM games WHERE is_held "
    "AND edition_id IN (SELECT edition_id FROM athlete_event_results)) "
    "SELECT h.edition_id, h.host, coalesce((SELECT medals FROM em WHERE em.edition_id = h.edition_id "
    "AND em.country_noc = h.host), 0) AS host_medals, "
    "(SELECT avg(medals) FROM em WHERE em.country_noc = h.host AND em.season = h.season "
    "AND em.edition_id <> h.edition_id) AS away_avg FROM h"
)

SPORT_EVENT_PARTICIPATION = (
    "SELECT sport, event, count(DISTINCT result_id) AS entries, count(DISTINCT athlete_id) AS athletes, "
    "count(DISTINCT country_noc) AS countries, count(DISTINCT edition_id) AS editions "
    "FROM athlete_event_results GROUP BY 1, 2"
)

DISTINCT_ATHLETES_PER_EDITION = (
    "SELECT edition_id, count(DISTINCT athlete_id) AS athletes, count(DISTINCT country_noc) AS countries, "
    "count(DISTINCT result_id) AS entries FROM athlete_event_results GROUP BY 1"
)

ATHLETE_CAREER_SPAN = (
    "SELECT athlete_id, min(g.year) AS first_year, max(g.year) AS last_year, count(DISTINCT r.edition_id) AS editions, "
    "count(DISTINCT result_id) AS entries FROM athlete_event_results r JOIN games g USING (edition_id) "
    "WHERE athlete_id IS NOT NULL GROUP BY 1"
)

COUNTRY_CONFORM = (
    "WITH r AS (SELECT DISTINCT result_id, country_noc FROM athlete_event_results), "
    "c AS (SELECT upper(trim(country_noc)) AS code, any_value(country) AS country, any_value(region) AS region "
    "FROM noc_codes GROUP BY 1) "
    "SELECT r.result_id, r.country_noc, c.country, c.region, c.country IS NOT NULL AS known "
    "FROM r LEFT JOIN c ON upper(trim(r.country_noc)) = c.code"
)

EDITION_CONFORM = (
    "WITH r AS (SELECT DISTINCT result_id, edition_id, edition FROM athlete_event_results) "
    "SELECT r.result_id, r.edition_id, r.edition, CASE WHEN g.edition_id IS NULL THEN 'unknown_id' "
    "ELSE 'text_mismatch' END AS status FROM r LEFT JOIN games g USING (edition_id) "
    "WHERE g.edition_id IS NULL OR trim(regexp_replace(r.edition, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) <> "
    "trim(regexp_replace(g.edition, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'))"
)

RESULTS_ORPHAN_ATHLETES = (
    "SELECT athlete_id, count(*) AS result_rows, count(DISTINCT result_id) AS distinct_results "
    "FROM athlete_event_results WHERE athlete_id IS NOT NULL "
    "AND athlete_id NOT IN (SELECT athlete_id FROM athlete_bio WHERE athlete_id IS NOT NULL) GROUP BY 1"
)

BIO_WITHOUT_RESULTS = (
    "SELECT DISTINCT athlete_id FROM athlete_bio WHERE athlete_id IS NOT NULL AND athlete_id NOT IN "
    "(SELECT athlete_id FROM athlete_event_results WHERE athlete_id IS NOT NULL)"
)

MEASURE_PARSE_DISAGREEMENT = (
    f"WITH b AS (SELECT athlete_id, height, weight, {_strict('height')} AS height_strict, "
    f"{_strict('weight')} AS weight_strict, {_lead('height')} AS height_leading, {_lead('weight')} AS weight_leading "
    "FROM athlete_bio), u AS (SELECT *, coalesce(height_strict > 0 AND weight_strict > 0, false) AS usable_strict, "
    "coalesce(height_leading > 0 AND weight_leading > 0, false) AS usable_leading FROM b) "
    "SELECT * FROM u WHERE usable_strict <> usable_leading OR (usable_strict AND usable_leading AND "
    "(height_strict <> height_leading OR weight_strict <> weight_leading))"
)

POS_PARSE = (
    "WITH r AS (SELECT DISTINCT result_id, trim(pos) AS p FROM athlete_event_results) "
    "SELECT result_id, CASE WHEN regexp_matches(p, '^[0-9]+$') THEN TRY_CAST(p AS INTEGER) "
    "WHEN regexp_matches(p, '^=[0-9]+$') THEN TRY_CAST(substr(p, 2) AS INTEGER) END AS place, "
    "CASE WHEN regexp_matches(p, '^[0-9]+$') THEN false WHEN regexp_matches(p, '^=[0-9]+$') THEN true END AS tied, "
    "CASE WHEN upper(p) IN ('DNS','DNF','DQ','AC') THEN upper(p) END AS status FROM r"
)

TEAM_SIZES = (
    f"WITH {_PLACEHOLDER}, t AS (SELECT DISTINCT ON (result_id) * FROM athlete_event_results WHERE isTeamSport "
    "ORDER BY result_id), x AS (SELECT *, CASE WHEN lower(trim(medal)) IN ('gold','silver','bronze') THEN "
    "upper(substr(lower(trim(medal)), 1, 1)) || substr(lower(trim(medal)), 2) END AS mt FROM t) "
    "SELECT edition_id, event, country_noc, count(DISTINCT athlete_id) AS members, count(*) AS entries, "
    "count(*) FILTER (WHERE athlete_id IS NULL OR athlete_id IN (SELECT athlete_id FROM ph)) AS unidentified, "
    "CASE WHEN min(mt) = max(mt) THEN min(mt) WHEN min(mt) IS NOT NULL THEN 'mixed' END AS medal, "
    "count(*) = 1 AS solo FROM x GROUP BY 1, 2, 3"
)

_PAIRS = (
    f"WITH {_KEPT}, p AS (SELECT k.*, s.sport FROM kept k JOIN (SELECT DISTINCT athlete_id, sport FROM "
    "athlete_event_results WHERE athlete_id IS NOT NULL) s USING (athlete_id))"
)

MEASURE_STATS_BY_SPORT_SEX = (
    f"{_PAIRS} SELECT sport, sex, count(*) AS athletes, min(height) AS min_height, max(height) AS max_height, "
    "avg(height) AS avg_height, stddev_samp(height) AS sd_height, min(weight) AS min_weight, "
    "max(weight) AS max_weight, avg(weight) AS avg_weight, stddev_samp(weight) AS sd_weight FROM p GROUP BY 1, 2"
)

BMI_BY_SPORT_SEX = (
    f"{_PAIRS}, q AS (SELECT *, weight / ((height / 100.0) * (height / 100.0)) AS bmi FROM p) "
    "SELECT sport, sex, count(*) AS athletes, avg(bmi) AS avg_bmi, min(bmi) AS min_bmi, max(bmi) AS max_bmi "
    "FROM q GROUP BY 1, 2"
)

RESULTS_WITH_MEASURES = (
    f"WITH {_KEPT} SELECT r.result_id, r.athlete_id, r.sport, r.medal, r.country_noc, k.sex, k.height, k.weight "
    f"FROM ({SILVER_RESULTS}) r JOIN kept k ON r.athlete_id = k.athlete_id"
)

AVG_STATS_ROLLUP = (
    f"WITH {_KEPT}, j AS (SELECT r.sport, r.medal, k.sex, r.country_noc, k.height, k.weight "
    f"FROM ({SILVER_RESULTS}) r JOIN kept k ON r.athlete_id = k.athlete_id) "
    "SELECT sport, medal, sex, country_noc, CAST(4 - grouping(sport) - grouping(medal) - grouping(sex) "
    "- grouping(country_noc) AS INTEGER) AS level, count(*) AS rows, avg(height) AS avg_height, "
    "avg(weight) AS avg_weight FROM j GROUP BY ROLLUP (sport, medal, sex, country_noc)"
)

HEIGHT_TREND_BY_DECADE = (
    f"WITH {_KEPT}, j AS (SELECT r.sport, k.sex, r.athlete_id, k.height, k.weight, "
    "CAST(floor(g.year / 10) * 10 AS INTEGER) AS decade "
    f"FROM ({SILVER_RESULTS}) r JOIN kept k ON r.athlete_id = k.athlete_id JOIN games g ON r.edition_id = g.edition_id) "
    "SELECT sport, sex, decade, count(*) AS entries, count(DISTINCT athlete_id) AS athletes, "
    "avg(height) AS avg_height, avg(weight) AS avg_weight FROM j GROUP BY 1, 2, 3"
)

HEIGHT_DECILE_MEDAL_RATE = (
    f"WITH {_KEPT}, d AS (SELECT *, CAST(floor(10 * (rank() OVER (ORDER BY height) - 1) / count(*) OVER ()) + 1 "
    "AS INTEGER) AS decile FROM kept), "
    f"r AS (SELECT DISTINCT ON (result_id) result_id, athlete_id, {_MEDAL} IS NOT NULL AS medal FROM "
    "athlete_event_results WHERE athlete_id IS NOT NULL ORDER BY result_id), "
    "e AS (SELECT d.decile, count(*) AS entries, count(*) FILTER (WHERE r.medal) AS medals FROM d JOIN r USING "
    "(athlete_id) GROUP BY 1), a AS (SELECT decile, count(*) AS athletes FROM d GROUP BY 1) "
    "SELECT decile, athletes, entries, medals, medals / entries AS medal_rate FROM e JOIN a USING (decile)"
)

TOPIC_OFFSET_GAPS = (
    'SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records, '
    'max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, '
    'count(*) - count(DISTINCT "offset") AS repeated FROM result_topic GROUP BY 1'
)

LATE_RECORD_REPORT = (
    'WITH t AS (SELECT "partition", "offset", timestamp, max(timestamp) OVER (PARTITION BY "partition" '
    'ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM result_topic) '
    'SELECT "partition", "offset", timestamp, (epoch_us(prev) - epoch_us(timestamp)) / 1e6 AS lateness_seconds '
    "FROM t WHERE timestamp < prev"
)

CLEAN_TEXT_COLUMNS = SILVER_BIO.replace("SELECT DISTINCT", "SELECT", 1)

DEDUP_REPORT = (
    "WITH c AS (SELECT 'athlete_bio' AS table_name, (SELECT count(*) FROM athlete_bio) AS rows_before, "
    f"(SELECT count(*) FROM ({SILVER_BIO})) AS rows_after UNION ALL "
    "SELECT 'athlete_event_results', (SELECT count(*) FROM athlete_event_results), "
    f"(SELECT count(*) FROM ({SILVER_RESULTS}))) "
    "SELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed, "
    "CASE WHEN rows_before > 0 THEN 100.0 * (rows_before - rows_after) / rows_before END AS percent_removed FROM c"
)

SILVER_TO_GOLD_AVG_STATS = (
    f"WITH {_KEPT} SELECT r.sport, r.medal, k.sex, r.country_noc, avg(k.height) AS avg_height, "
    f"avg(k.weight) AS avg_weight FROM ({SILVER_RESULTS}) r JOIN kept k ON r.athlete_id = k.athlete_id "
    "GROUP BY ALL"
)
