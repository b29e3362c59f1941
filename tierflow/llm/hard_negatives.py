"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The score is the inner product. Each vector gets one more component that brings
all vectors to one length; then the inner product with an anchor depends only on
the angle between them, and near neighbours score alike. Rows are dealt by their
nearest pivot into blocks of bounded size. A task builds a cover tree over its
block: the centres of a level lie apart, and each covers its rows within a known
radius, which bounds the scores of all rows below it. Anchors go down the tree,
skip what lies outside their window of scores, visit leaves best first, and
score the rows there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of one tree, on average.
BLOCK_ROWS = 16_384
LEAF_ROWS = 256
# Centres that a node is divided into at most.
CENTRES = 16
# Pivots are chosen among so many rows at most; every row is dealt to one.
PIVOT_SAMPLE = 8_192
MAX_PIVOTS = 512
# Scores computed at once: queries times rows of a block.
SCORES = 4_000_000
# Bytes of anchors that tasks hold at once; more anchors are searched in turn.
ANCHOR_BYTES = 32_000_000
HIT = "anchor_id long, query int, vec_id long, score long"


def spread_out(points: np.ndarray, most: int, within: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among the points, each point's nearest centre, and its distance.

    The point farthest from all centres becomes the next one, so centres lie at
    least as far apart as any point lies from its centre. Ends with ``most``
    centres, or when all points lie within the given distance.
    """
    centres = [0]
    distance = np.linalg.norm(points - points[0], axis=1)
    nearest = np.zeros(len(points), np.int64)
    while len(centres) < most:
        far = int(distance.argmax())
        if distance[far] <= within:
            break
        new = np.linalg.norm(points - points[far], axis=1)
        closer = new < distance
        nearest[closer], distance[closer] = len(centres), new[closer]
        centres.append(far)
    return np.array(centres), nearest, distance


@dataclass
class Node:
    """A centre, the radius that covers its rows, and its children or, in a leaf, the rows."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """A cover tree over some rows of ``points``; ``centre`` is one of them."""
    radius = float(np.linalg.norm(points[rows] - points[centre], axis=1).max(initial=0.0))
    node = Node(points[centre], radius, rows, [])
    if len(rows) <= LEAF_ROWS or radius == 0:
        return node
    # The centre stays a centre one level down.
    rows = np.concatenate(([centre], rows[rows != centre]))
    centres, nearest, distance = spread_out(points[rows], CENTRES, radius / 2)
    # Where more centres cover their rows hardly closer, bounds would exclude nothing.
    if np.median(distance) < 0.8 * radius:
        node.children = [cover_tree(points, np.sort(rows[nearest == k]), int(rows[c])) for k, c in enumerate(centres)]
        node.rows = rows[:0]
    return node


@dataclass
class Queries:
    """Anchors, one row per search: vector, anchor_id, label, and the least and greatest score wanted."""

    vector: np.ndarray
    anchor: np.ndarray
    number: np.ndarray
    label: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def in_turn(self, size: int) -> Iterator[Queries]:
        """The queries in slices of the given size."""
        for at in range(0, len(self.anchor), size):
            yield Queries(*(getattr(self, f.name)[at : at + size] for f in fields(self)))


class Block:
    """Some rows with their cover tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        self.length = float(np.sqrt(squares.max()))
        # The component that brings every vector to the length of the longest.
        self.points = np.column_stack((self.vectors, np.sqrt(np.maximum(self.length**2 - squares, 0.0))))
        self.tree = cover_tree(self.points, np.arange(len(ids)), 0)

    def bounds(self, node: Node, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that rows below the node can have, per query."""
        size = np.linalg.norm(vectors, axis=1) * self.length
        inner = vectors @ node.centre[:-1]
        angle = np.arccos(np.clip(np.divide(inner, size, out=np.zeros_like(inner), where=size > 0), -1, 1))
        spread = 2 * np.arcsin(min(1.0, node.radius / (2 * self.length))) if self.length else 0.0
        slack = 1e-6 * size + 1e-6
        return (
            size * np.cos(np.minimum(np.pi, angle + spread)) - slack,
            size * np.cos(np.maximum(0.0, angle - spread)) + slack,
        )

    def leaves(self, queries: Queries) -> tuple[list[Node], np.ndarray, np.ndarray, np.ndarray]:
        """Leaves, and the (query, leaf, greatest score) of each pair that the bounds leave open."""
        found, of, at, best = [], [], [], []
        todo = [(self.tree, np.arange(len(queries.anchor)))]
        while todo:
            node, open_ = todo.pop()
            low, high = self.bounds(node, queries.vector[open_])
            inside = (high >= queries.least[open_]) & (low <= queries.most[open_])
            open_, high = open_[inside], high[inside]
            if not len(open_):
                continue
            if node.children:
                todo += [(child, open_) for child in node.children]
                continue
            of.append(open_)
            at.append(np.full(len(open_), len(found)))
            best.append(high)
            found.append(node)
        if not found:
            return [], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return found, np.concatenate(of), np.concatenate(at), np.concatenate(best)

    def search(self, queries: Queries, same_label: bool, count: int) -> pd.DataFrame:
        """Each query's first ``count`` rows of the same or of other labels whose scores are in its window."""
        found, of, at, best = self.leaves(queries)
        order = np.lexsort((-best, of))
        of, at, best = of[order], at[order], best[order]
        turn = np.arange(len(of)) - np.searchsorted(of, of)
        least = queries.least.copy()
        hits = np.zeros((3, 0), np.int64)
        for visit in range(int(turn.max(initial=-1)) + 1):
            now = (turn == visit) & (best >= least[of])
            new = [hits]
            for leaf in np.unique(at[now]):
                asked, rows = of[now & (at == leaf)], found[leaf].rows
                scores = np.rint(queries.vector[asked] @ self.vectors[rows].T.astype(np.float64)).astype(np.int64)
                fits = (scores >= least[asked, None]) & (scores <= queries.most[asked, None])
                fits &= (self.labels[rows] == queries.label[asked, None]) == same_label
                if same_label:
                    fits &= self.ids[rows] != queries.anchor[asked, None]
                q, r = np.nonzero(fits)
                new.append(np.stack((asked[q], rows[r], scores[q, r])))
            hits = _first(np.concatenate(new, axis=1), count)
            # A query with enough rows needs none below its last.
            full = np.flatnonzero(np.bincount(hits[0], minlength=len(least)) == count)
            last = np.searchsorted(hits[0], full, side="right") - 1
            least[full] = hits[2][last]
        query, row, score = hits
        return pd.DataFrame({"anchor_id": queries.anchor[query], "query": queries.number[query], "vec_id": self.ids[row], "score": score})


def _first(hits: np.ndarray, count: int) -> np.ndarray:
    """The first rows of each query: (query, row, score) by greater score, then smaller row."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < count]


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can be scored, one per vec_id.

    Left out are rows without an id, a label or a vector, and those with a null
    or non-finite component or a length above 2**26, whose scores a double
    would not hold exactly. Of rows that share an id, the least by label and
    vector stays. Shorter vectors count as continued with zeros.
    """
    bad = F.exists("vector", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    kept = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector")).dropna()
    kept = kept.filter(~bad & (square <= 2.0**52))
    return kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column, strict=True):
        row[: len(vector)] = vector
    return out


def deal_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Add ``pivot``, the nearest of some spread-out rows, and ``part``, so that pivot and part name a bounded block."""
    spark, total = rows.sparkSession, rows.count()
    sample = rows.select("vector").filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, total // PIVOT_SAMPLE))) == 0).limit(PIVOT_SAMPLE)
    points = _matrix(sample.toPandas()["vector"], width)
    wanted = min(MAX_PIVOTS, -(-total // BLOCK_ROWS))
    pivots = points[spread_out(points, wanted)[0]] if len(points) else np.zeros((1, width))
    half = (pivots**2).sum(axis=1) / 2

    @F.pandas_udf("int")
    def nearest(vector: pd.Series) -> pd.Series:
        return pd.Series((half - _matrix(vector, width) @ pivots.T).argmin(axis=1))

    dealt = rows.withColumn("pivot", nearest("vector")).checkpoint()
    sizes = dealt.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    # One row per pivot: at most MAX_PIVOTS.
    return dealt.join(F.broadcast(sizes), "pivot").withColumn("part", part).drop("parts")


def _search(blocks: DataFrame, queries: Queries, width: int, same_label: bool, count: int) -> DataFrame:
    """Each query's first rows in the whole table."""
    sent = blocks.sparkSession.sparkContext.broadcast(queries)

    def in_block(rows: pa.Table) -> pa.Table:
        frame = rows.to_pandas()
        block = Block(frame["vec_id"].to_numpy(), frame["label"].to_numpy(), _matrix(frame["vector"], width))
        found = pd.concat([block.search(q, same_label, count) for q in sent.value.in_turn(max(1, SCORES // len(frame)))])
        return pa.Table.from_pandas(found, preserve_index=False).cast(
            pa.schema([("anchor_id", pa.int64()), ("query", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
        )

    found = blocks.groupBy("pivot", "part").applyInArrow(in_block, HIT)
    order = Window.partitionBy("anchor_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _anchor_groups(anchors: DataFrame, width: int) -> Iterator[pd.DataFrame]:
    """The anchors in groups that fit in ANCHOR_BYTES."""
    groups = -(-anchors.count() * width * 8 // ANCHOR_BYTES)
    for group in range(groups):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id", F.lit("group")), F.lit(groups)) == group).toPandas()
        if len(part):
            yield part


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and each of its best positives, the first rows of other labels within a window of scores.

    ``vectors`` has vec_id, label and vector, of whole numbers; see ``usable``
    for the rows left out. Positives are the ``positives`` other rows of the
    anchor's label with the greatest inner products; ties go to the smaller
    vec_id. A negative's score lies between ``low`` and ``high`` percent of the
    positive's. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without a negative has no row.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).checkpoint()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = deal_blocks(rows, width).checkpoint()
    results = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for anchors in _anchor_groups(rows.filter(is_anchor), width):
        matrix, ids, labels = _matrix(anchors["vector"], width), anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        any_score = np.full(len(ids), 1 << 53)
        first = Queries(matrix, ids, np.zeros(len(ids), np.int64), labels, -any_score, any_score)
        # At most ``positives`` rows per anchor of the group.
        near = _search(blocks, first, width, True, positives).checkpoint()
        best = near.toPandas()
        if not len(best):
            continue
        at = pd.Series(np.arange(len(ids)), index=ids)[best["anchor_id"]].to_numpy()
        score = best["score"].to_numpy()
        windows = Queries(
            matrix[at], best["anchor_id"].to_numpy(), best["rank"].to_numpy(), labels[at], -(-score * low // 100), score * high // 100
        )
        chosen = near.select("anchor_id", F.col("rank").alias("query"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = _search(blocks, windows, width, False, negatives).join(chosen, ["anchor_id", "query"])
        results = results.unionByName(
            found.select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
        )
    return results
