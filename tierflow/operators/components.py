"""Connected components of any graph of long ids in logarithmically many rounds.

Each round turns every vertex's neighbourhood into a star around its least
member, first towards larger neighbours, then towards smaller ones. Paths of
any length shrink by a constant factor per round, so long chains need few
rounds. A round groups by aggregation and joins one row per vertex back, so a
vertex with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex, and the vertex, to the least of them all."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a vertex, and the vertex, to the least of them; needs u > v."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").select(
        F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
    ).select("col.u", "col.v").filter("u > v")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of a link; component is the least id it reaches.

    ``links`` has two long columns; their order, repeated links and loops do
    not matter, and links with a null end are ignored. No links give no rows.
    Each round is checkpointed to the session's shared checkpoint folder; the
    loop ends when a round changes nothing.
    """
    a, b = links.columns[:2]
    given = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).filter(
        "u is not null and v is not null"
    )
    loops = given.filter("u = v").select("u").distinct()
    state = (
        given.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    summary = [F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    before = None
    while True:
        now = tuple(state.agg(*summary).collect()[0])
        if now == before or not now[0]:
            break
        before = now
        state = _small_star(_large_star(state).distinct()).distinct().checkpoint()
    stars = state.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
    roots = state.select(F.col("v").alias("id")).union(loops).distinct().join(stars, "id", "left_anti")
    return stars.union(roots.select("id", F.col("id").alias("component")))
