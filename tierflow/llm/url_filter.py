"""Allow or block pages by their URL: given rules first, association rules learned from them after.

A given rule names a host and the beginning of a path. The URLs that given
rules decide are labelled examples, and so are those on a rule's host that its
path leaves out: who blocks one path lets the others pass. FP-growth finds token combinations that go
with a label in them, and combinations of enough support and confidence become
rules for all other URLs. They are matched through an inverted index from
token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host, path and verdict; a rule also covers all subdomains of its host.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
# Rows that a frequent set of tokens is written out to at once.
EXAMPLES = 10_000
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)), F.lit(""))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of rule text and verdict; null if none fits."""
    chosen = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        value = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def on_ruled_host(host: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Whether some rule is about this host, whatever the path."""
    return F.greatest(F.lit(False), F.lit(False), *((host == name) | host.endswith(f".{name}") for name, _, _ in rules))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: every domain above and including the host, path words, and the path's depth.

    Numbers in paths are read as one token, so they cannot stand for single pages.
    """
    parts = F.split(host, r"\.")
    size = F.size(parts)
    domains = F.transform(
        F.sequence(F.lit(1), size), lambda n: F.concat(F.lit("host:"), F.array_join(F.slice(parts, size - n + 1, n), "."))
    )
    pieces = F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    return F.array_sort(F.array_distinct(F.concat(domains, F.transform(pieces, lambda w: F.concat(F.lit("path:"), w)))))


def joint_items(sets: DataFrame, least: float) -> DataFrame:
    """``token, item`` for tokens in at least so many rows; tokens that always occur together share an item.

    ``sets`` holds distinct tokens with their number of rows, n. Without the
    sharing, each further word of a common path would double the combinations.
    There are at most as many tokens as the support allows for.
    """
    place = [F.sum(F.xxhash64(F.lit(i), "tokens", "verdict").cast("decimal(38,0)")).alias(f"place{i}") for i in (1, 2)]
    frequent = sets.select("tokens", "verdict", "n", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("n").alias("rows"), *place)
    frequent = frequent.filter(F.col("rows") >= least)
    items = frequent.groupBy("place1", "place2").agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
    return items.select("item", F.explode("members").alias("token"))


def learn_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rule_id, tokens, verdict, confidence, support`` from ``labelled`` (tokens, verdict).

    ``tokens`` lists groups; a URL fits if it holds one token of each. Tokens of
    a group always occurred together, so each would be as good a rule. Confidence is judged against the base rate: it is the share of a verdict
    among the rows with these tokens, had all verdicts been equally frequent. So
    a rare verdict can be learned too. A combination that holds a smaller one
    with the same verdict and no less confidence adds nothing and is dropped.
    Their number is bounded by the support, not by the number of URLs. No
    labelled rows give no rules.
    """
    schema = "rule_id long, tokens array<array<string>>, verdict string, confidence double, support double"
    sets = labelled.groupBy("tokens", "verdict").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rows_of = {r["verdict"]: r["n"] for r in sets.groupBy("verdict").agg(F.sum("n").alias("n")).collect()}
    if not rows_of:
        return labelled.sparkSession.createDataFrame([], schema)
    total = sum(rows_of.values())
    items = joint_items(sets, min_support * total).checkpoint()
    held = sets.select("tokens", "verdict", "n", F.explode("tokens").alias("token")).join(items, "token", "left")
    whole = held.groupBy("tokens", "verdict", "n").agg(F.collect_set("item").alias("items"))
    # A frequent set stands for many rows, which are spread before they are written out.
    parts = whole.select("verdict", "items", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(EXAMPLES))).alias("from")).repartition("items", "verdict", "from")
    times = F.explode(F.sequence(F.lit(1), F.least(F.lit(EXAMPLES), F.col("n") - F.col("from"))))
    examples = parts.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"), times.alias("_")).drop("_").checkpoint()

    others = {verdict: max(1, total - n) for verdict, n in rows_of.items()}
    odds = min_confidence / (1 - min_confidence)
    least = min(odds * n / (odds * n + others[verdict]) for verdict, n in rows_of.items())
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=least * 0.999).fit(examples)
    verdict = F.substring(F.col("consequent")[0], 9, 100)
    counts = F.broadcast(labelled.sparkSession.createDataFrame([(v, n, others[v]) for v, n in rows_of.items()], "verdict string, mine long, other long"))
    balanced = F.col("confidence") * F.col("other") / (F.col("confidence") * F.col("other") + (1 - F.col("confidence")) * F.col("mine"))
    found = (
        mined.associationRules.filter(F.col("consequent")[0].startswith("verdict:") & ~F.exists("antecedent", lambda t: t.startswith("verdict:")))
        .select("antecedent", verdict.alias("verdict"), "confidence", "support").join(counts, "verdict")
        .withColumn("confidence", balanced).filter(F.col("confidence") >= min_confidence)
    )
    rules = found.select(
        F.xxhash64(F.array_sort("antecedent"), "verdict").alias("rule_id"), F.array_sort("antecedent").alias("items"), "verdict", "confidence", "support"
    ).checkpoint()
    less = rules.select(F.col("items").alias("t"), "verdict", F.col("confidence").alias("c"), F.col("items")[0].alias("item"))
    covered = rules.withColumn("item", F.explode("items")).join(less, ["verdict", "item"]).filter(
        (F.size("t") < F.size("items")) & (F.size(F.array_except("t", "items")) == 0) & (F.col("c") >= F.col("confidence"))
    )
    kept = rules.join(covered.select("rule_id").distinct(), "rule_id", "left_anti")
    members = items.groupBy("item").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return kept.withColumn("item", F.explode("items")).join(members, "item").groupBy("rule_id", "verdict", "confidence", "support").agg(
        F.array_sort(F.collect_list("tokens")).alias("tokens")
    ).select("rule_id", "tokens", "verdict", "confidence", "support")


def apply_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, learned`` for every distinct token set in ``sets`` that holds one token of each group of a rule.

    The most confident rule wins, then the one of more groups, then the one of greater support.
    """
    index = rules.select("*", F.size("tokens").alias("need"), F.posexplode("tokens").alias("part", "group")).withColumn("token", F.explode("group"))
    held = sets.select("tokens", F.explode("tokens").alias("token")).join(index.drop("tokens", "group"), "token")
    whole = held.groupBy("tokens", "rule_id").agg(
        F.count_distinct("part").alias("have"), *(F.first(c).alias(c) for c in ("need", "verdict", "confidence", "support"))
    ).filter("have = need")
    return whole.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "need", "support", "rule_id")).alias("learned"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` (with url) plus host, path, rule and verdict.

    The longest fitting given rule decides; rule is null where none fits, and
    then the learned rules decide, or "allow" if none of them fits either. A
    null URL or one without :// has an empty host and path. All rows stay;
    columns of the same names are replaced.
    """
    url = F.col("url")
    read = pages.drop("host", "path", "rule", "verdict").withColumn("host", host_of(url)).withColumn("path", path_of(url))
    read = read.withColumn("_given", given_rule(F.col("host"), F.col("path"), rules)).withColumn("_tokens", tokens_of(F.col("host"), F.col("path")))
    label = F.coalesce("_given.verdict", F.when(on_ruled_host(F.col("host"), rules), F.lit(DEFAULT)))
    learned = learn_rules(read.select(F.col("_tokens").alias("tokens"), label.alias("verdict")).filter("verdict is not null"))
    open_sets = read.filter("_given is null").select(F.col("_tokens").alias("tokens")).distinct()
    found = apply_rules(open_sets, learned).withColumnRenamed("tokens", "_tokens")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return read.join(found, "_tokens", "left").select(
        *kept, "host", "path", F.col("_given.rule").alias("rule"), F.coalesce("_given.verdict", "learned", F.lit(DEFAULT)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")).drop("url")
