"""A dataset manifest as a Merkle tree: every document a leaf, one root for the whole table.

A leaf is the SHA-256 digest of a document's fields. The leaves of a language
stand in order of doc_id; runs of eight are digested together, level by level,
until one node is left, and the languages' nodes are joined to the root the same
way. Levels are stored as rows that name their parent. To check a copy of the
dataset, a recursive query climbs from the leaves' parents and gathers the
siblings on the way; each leaf then folds the copy's digest with them, and ends
at the root only if the document is unchanged.

Leaves share most of their way. It is climbed once for the up to eight leaves of
a parent, and high up, where all leaves meet in few nodes, once per node; those
ways are sent to all tasks, so no task has to hold the rows of a whole language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.ranking import add_rank

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
DIGEST = 64
# A node's number is its level times this, plus its place among all nodes of the level.
LEVEL = 1 << 48
# First level of the tree over the languages.
JOINING = 64
# A level of at most so many nodes, and all above it, are climbed once per node.
SHARED_NODES = 4096
NODES = "first long, group_no long, size long, position long, children string, digest string, node long, parent long, place int"

STEPS = "array<struct<before: binary, after: binary>>"

# ``item`` climbs from its parent to the first node from ``cut`` on, or to the top.
CLIMB = """
WITH RECURSIVE climb (item, parent, place, steps) AS (
    SELECT item, parent, place, CAST(array() AS array<struct<before: binary, after: binary>>) FROM {items}
    UNION ALL
    SELECT c.item, n.parent, n.place, array_append(c.steps, named_struct(
        'before', unhex(substr(n.children, 1, 64 * c.place)), 'after', unhex(substr(n.children, 64 * c.place + 65))))
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT item, parent, place, steps FROM climb WHERE parent IS NULL OR parent >= :cut LIMIT ALL
"""


def document_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; ``-`` for null."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(part(name) for name in fields)), 256)


def _link(level: int, n_groups: int) -> tuple[Column, Column]:
    """Parent and place of a node: in the level above, or, for a group's last node, in the tree over the groups."""
    above = F.lit((level + 1) * LEVEL) + F.col("first") + F.floor(F.col("position") / RUN)
    joined = F.lit(JOINING * LEVEL) + F.floor(F.col("group_no") / RUN) if level < JOINING and n_groups > 1 else F.lit(None)
    inside = F.col("size") > 1
    place = F.pmod(F.when(inside, F.col("position")).otherwise(F.col("group_no")), F.lit(RUN))
    return F.when(inside, above).otherwise(joined).cast("long").alias("parent"), place.cast("int").alias("place")


def _build(spark: SparkSession, nodes: DataFrame, level: int, largest: int, n_groups: int, folder: str) -> None:
    """Write the levels above ``nodes`` (first, position, size, group_no, digest), one folder each."""
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("position", "digest")))
        above = nodes.filter("size > 1").groupBy(
            "first", "group_no", F.ceil(F.col("size") / RUN).alias("n"), F.floor(F.col("position") / RUN).alias("at")
        ).agg(F.array_join(F.transform(run, lambda r: r["digest"]), "").alias("children"))
        above = above.select(
            "first", "group_no", F.col("n").alias("size"), F.col("at").alias("position"), "children", F.sha2("children", 256).alias("digest")
        )
        level, largest = level + 1, -(-largest // RUN)
        node = (F.lit(level * LEVEL) + F.col("first") + F.col("position")).alias("node")
        path = f"{folder}/nodes/level={level}"
        above.select("*", node, *_link(level, n_groups)).write.parquet(path)
        nodes = spark.read.parquet(path)


def build_manifest(documents: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS) -> None:
    """Write the manifest of ``documents`` to a new folder: ``leaves``, ``nodes`` by level, ``groups`` and ``root``.

    Leaves are ordered by lang (null first, then by bytes), doc_id and digest,
    so a table has one root however its rows are stored. Rows without a doc_id
    and rows that repeat one are leaves too. A language's only leaf is its node
    in the tree over the languages, and the only language's node is the root.
    An empty table gives a null root.
    """
    spark = documents.sparkSession
    slim = documents.select("lang", "doc_id", document_digest(fields).alias("digest"))
    ranked = add_rank(slim, [F.col("lang"), F.col("doc_id"), F.col("digest")])
    groups = ranked.groupBy("lang").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = add_rank(groups, [F.col("lang")]).withColumnRenamed("rank", "group_no").checkpoint()
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    placed = ranked.join(_sent(groups.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang"))).withColumn(
        "position", F.col("rank") - F.col("first")
    )
    placed.select("doc_id", "first", "position", "size", "group_no", "digest", *_link(0, n_groups)).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    # A table of lone leaves has no nodes above them, but its folder is there.
    spark.createDataFrame([], NODES).write.parquet(f"{folder}/nodes/level=0")
    _build(spark, leaves, 0, largest or 0, n_groups, folder)
    last = leaves.filter("size = 1").select("first", "group_no", "digest")
    if (largest or 0) > 1:
        last = last.unionByName(read_nodes(spark, folder).filter(f"size = 1 and node < {JOINING * LEVEL}").select("first", "group_no", "digest"))
    last.write.parquet(f"{folder}/groups")
    subroots = spark.read.parquet(f"{folder}/groups")
    heads = subroots.select(
        F.lit(0).cast("long").alias("first"), F.col("group_no").alias("position"), F.lit(n_groups).cast("long").alias("size"),
        F.lit(0).cast("long").alias("group_no"), "digest",
    )
    # The groups' nodes stand just below the first joining level.
    _build(spark, heads, JOINING - 1, n_groups, n_groups, folder)
    top = subroots if n_groups <= 1 else read_nodes(spark, folder).filter("parent is null")
    top.agg(F.first("digest").alias("root")).write.parquet(f"{folder}/root")


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """All stored nodes above the leaves."""
    return spark.read.schema(f"{NODES}, level int").parquet(f"{folder}/nodes")


def _sent(table: DataFrame, rows: int = 50_000) -> DataFrame:
    """The table, marked to be sent to every executor if its counted rows are few."""
    return F.broadcast(table) if table.count() <= rows else table


def _fold(digest: Column, steps: Column) -> Column:
    """The digest at the top of a way whose siblings are ``steps``."""

    def up(below: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(step["before"])), below, F.lower(F.hex(step["after"]))), 256)

    return F.aggregate(steps, digest, up)


def check_documents(documents: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Every leaf of the manifest in ``folder``, checked against ``documents``, a copy of the dataset.

    Returns doc_id, leaf, subroot (the digest of its language), root,
    proof_sha256 (digest of all siblings from leaf to root), folded_root (what
    the copy's document folds to) and ``verified``, whether that is the root. A
    document that the copy lacks folds to null and is not verified; documents
    that only the copy has are not listed. Rows that share a doc_id are told
    apart by their order of digests.
    """
    spark = documents.sparkSession
    leaves = spark.read.parquet(f"{folder}/leaves").select("doc_id", "group_no", F.col("digest").alias("leaf"), "parent", "place")
    found = _matched(leaves, documents.select("doc_id", document_digest(fields).alias("digest")))
    ways = _ways(read_nodes(spark, folder))
    met = found.join(ways, F.col("parent") == F.col("node"), "left")
    steps = F.when(F.col("node").isNull(), F.array().cast(STEPS)).otherwise(F.concat(F.array(_siblings()), "above"))
    siblings = F.array_join(F.transform("way", lambda s: F.concat(F.lower(F.hex(s["before"])), F.lower(F.hex(s["after"])))), "")
    subroots = spark.read.parquet(f"{folder}/groups").select(F.col("group_no").alias("_group"), F.col("digest").alias("subroot"))
    root = F.lit(spark.read.parquet(f"{folder}/root").first()["root"]).cast("string")
    return met.select("doc_id", "leaf", "found", "group_no", steps.alias("way")).join(_sent(subroots), F.col("group_no") == F.col("_group")).select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), _fold(F.col("found"), F.col("way")).alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def _siblings() -> Column:
    """The other digests of a run: those before and after the one at ``place``."""
    before = F.substring("children", F.lit(1), DIGEST * F.col("place"))
    after = F.substring("children", DIGEST * F.col("place") + DIGEST + 1, F.lit(DIGEST * RUN))
    return F.struct(F.unhex(before).alias("before"), F.unhex(after).alias("after"))


def _ways(nodes: DataFrame) -> DataFrame:
    """``node, children`` and ``above``, the siblings from there to the root, for all nodes right above leaves."""
    spark = nodes.sparkSession
    cut = _first_shared_level(nodes) * LEVEL
    shared = nodes.filter(F.col("node") >= cut)
    above = spark.sql(CLIMB, args={"cut": JOINING * 2 * LEVEL}, items=shared.select(F.col("node").alias("item"), "parent", "place"), nodes=shared)
    high = above.select(F.col("item").alias("_node"), F.col("steps").alias("_above")).join(shared.select(F.col("node").alias("_node"), "children"), "_node")
    # The up to eight leaves below a node have the rest of their way in common.
    low = nodes.filter(F.col("level").isin(1, JOINING)).select(F.struct("node", F.col("children").alias("run")).alias("item"), "parent", "place")
    climbed = spark.sql(CLIMB, args={"cut": cut}, items=low, nodes=nodes.filter(F.col("node") < cut))
    met = climbed.join(F.broadcast(high), F.col("parent") == F.col("_node"), "left")
    way = F.when(F.col("_node").isNull(), F.col("steps")).otherwise(F.concat("steps", F.array(_siblings()), "_above"))
    return met.select("item.node", F.col("item.run").alias("children"), way.alias("above"))


def _matched(leaves: DataFrame, copy: DataFrame) -> DataFrame:
    """``leaves`` with ``found``, the digest that the copy's document has."""
    if leaves.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return leaves.join(copy.groupBy("doc_id").agg(F.min("digest").alias("found")), "doc_id", "left")
    given = _numbered(copy).select("_id", "_copy", F.col("digest").alias("found"))
    return _numbered(leaves.withColumn("digest", F.col("leaf"))).join(given, ["_id", "_copy"], "left").drop("_id", "_copy", "digest")


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with ``_id``, their doc_id or, without one, their digest, and a number among the rows of that id."""
    key = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.col("digest"))
    return rows.withColumn("_id", key).withColumn("_copy", F.row_number().over(Window.partitionBy("_id").orderBy("digest")))


def _first_shared_level(nodes: DataFrame) -> int:
    """The lowest level that has, with all above it, at most SHARED_NODES nodes."""
    cut, total = JOINING * 2, 0
    for level, count in sorted(map(tuple, nodes.groupBy("level").count().collect()), reverse=True):
        total += count
        if total > SHARED_NODES:
            break
        cut = level
    return cut
