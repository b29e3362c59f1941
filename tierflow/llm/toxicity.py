"""Toxicity scores from a counterfactual-regularised linear classifier.

The classifier learns from labelled texts. For every labelled text that names
an identity group, a second text is made in which each identity term is
swapped for another of its family, and training penalises the difference
between the two scores. Naming a group then carries no weight of its own, so
neutral mentions are not held against a text.

Training sees a bounded sample of the labelled rows; scoring reads whole texts
in every partition with the learned weights (a fixed-size array).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import words

# Families of identity terms that may stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["girl", "boy"], ["female", "male"],
    ["gay", "straight", "lesbian", "bisexual", "heterosexual", "queer"], ["transgender", "cisgender"],
    ["black", "white", "asian", "latino", "hispanic", "african", "european", "arab"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics"],
    ["immigrant", "native", "foreigner", "refugee"], ["immigrants", "natives", "foreigners", "refugees"],
    ["deaf", "blind", "disabled"], ["old", "young", "elderly"],
    ["femmes", "hommes"], ["femme", "homme"], ["frauen", "männer"], ["frau", "mann"],
    ["mujeres", "hombres"], ["mujer", "hombre"],
]
SPACE_BITS = 18
PREFIX_BYTES = (4, 5, 6, 7, 8)
# Labelled texts that training reads at most.
SAMPLE_ROWS = 12_000
ROUNDS = 150
RIDGE = 2e-4
# Weight of the penalty on score changes under swapped identity terms.
PAIR_WEIGHT = 1.0
# Standard deviations from an even spread over both labels that a feature needs.
LEAST_DEVIATION = 5.0
TOXIC_FROM = 0.7


@lru_cache(maxsize=1)
def _identity_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms, ascending, and for each that of the next term of its family."""
    swaps = {}
    for family in IDENTITY_TERMS:
        found = words.all_words(pa.array([" ".join(family)]), words.ALPHANUMERIC).hashes
        swaps.update(zip(found.tolist(), np.roll(found, -1).tolist(), strict=True))
    known = np.array(sorted(swaps), dtype=np.uint64)
    return known, np.array([swaps[k] for k in known.tolist()], dtype=np.uint64)


def features(texts: pa.Array, wanted: np.ndarray | None = None, swap: bool = False):
    """Text number, feature number and value: damped counts of words and of word beginnings.

    ``wanted`` marks the features to return, all by default. With ``swap``,
    identity terms are read as the next term of their family, and only texts
    that hold one are returned.
    """
    found = words.all_words(texts, words.ALPHANUMERIC)
    hashes = found.hashes
    known, other = _identity_hashes()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    named = known[at] == hashes
    if swap:
        holds = np.bincount(found.text[named], minlength=len(texts)) > 0
        read = holds[found.text]
        hashes = np.where(named, other[at], hashes)
    else:
        read = np.ones(len(hashes), dtype=bool)
    kinds, of = [hashes[read]], [found.text[read]]
    for size in PREFIX_BYTES:
        long = read & (found.end - found.start > size) & ~named
        kinds.append(words.run_hashes(texts, words.ALPHANUMERIC, found.start[long], size) + np.uint64(size))
        of.append(found.text[long])
    slots = words.mix(np.concatenate(kinds)) >> np.uint64(64 - SPACE_BITS)
    row = np.concatenate(of).astype(np.uint64)
    if wanted is not None:
        keep = wanted[slots.astype(np.int64)]
        slots, row = slots[keep], row[keep]
    keys, counts = np.unique((row << np.uint64(SPACE_BITS)) | slots, return_counts=True)
    return (
        (keys >> np.uint64(SPACE_BITS)).astype(np.int64),
        (keys & np.uint64((1 << SPACE_BITS) - 1)).astype(np.int64),
        np.log1p(counts).astype(np.float32),
    )


def telling(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Features held by clearly more or fewer toxic texts than an even spread would give."""
    seen, positive, at = np.zeros(1 << SPACE_BITS), np.zeros(1 << SPACE_BITS), 0
    for part in words.slices(texts):
        row, column, _ = features(part)
        seen += np.bincount(column, minlength=len(seen))
        positive += np.bincount(column, weights=toxic[row + at], minlength=len(seen))
        at += len(part)
    share = toxic.mean()
    spread = np.sqrt(np.maximum(seen * share * (1 - share) * (1 - seen / len(toxic)), 0)) + 0.5
    return (seen >= 3) & (np.abs(positive - seen * share) >= LEAST_DEVIATION * spread)


def _all_features(texts: pa.Array, wanted: np.ndarray, swap: bool):
    parts, at = [], 0
    for part in words.slices(texts):
        row, column, value = features(part, wanted, swap)
        parts.append((row + at, column, value))
        at += len(part)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def fit(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Weights of the features, then the intercept.

    Minimises the logistic loss with both labels weighing the same, plus a
    ridge term, plus PAIR_WEIGHT times the mean squared difference between the
    raw scores of a text and of its swapped form. Without texts of both labels
    there is nothing to learn: all weights are 0 and the intercept says so.
    """
    size, n, target = 1 << SPACE_BITS, len(texts), toxic.astype(np.float64)
    positive = target.sum()
    if positive in (0, n):
        return np.append(np.zeros(size), 30.0 if n and positive else -30.0)
    wanted = telling(texts, target)
    row, column, value = _all_features(texts, wanted, swap=False)
    row2, column2, value2 = _all_features(texts, wanted, swap=True)
    paired = np.isin(row, row2)
    keys, place = np.unique(
        np.concatenate((row[paired] * size + column[paired], row2 * size + column2)), return_inverse=True
    )
    change = np.bincount(place, weights=np.concatenate((value[paired], -value2)), minlength=len(keys))
    pair_row, pair_column = keys // size, keys % size

    share = np.where(target == 1, n / positive, n / (n - positive)) / 2
    weight, intercept = np.zeros(size), 0.0
    first, second, rate = np.zeros(size + 1), np.zeros(size + 1), 0.05
    for step in range(1, ROUNDS + 1):
        raw = np.bincount(row, weights=value * weight[column], minlength=n) + intercept
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target) * share / n
        gradient = np.bincount(column, weights=value * error[row], minlength=size) + RIDGE * weight
        gap = np.bincount(pair_row, weights=change * weight[pair_column], minlength=n)
        gradient += 2 * PAIR_WEIGHT / n * np.bincount(pair_column, weights=change * gap[pair_row], minlength=size)
        gradient = np.append(gradient, error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weight -= move[:-1]
        intercept -= move[-1]
    return np.append(weight, intercept)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance that each text is toxic; a null or empty text gets the intercept's."""
    wanted, out = weights[:-1] != 0, []
    for part in words.slices(texts):
        row, column, value = features(part, wanted)
        raw = np.bincount(row, weights=value * weights[column], minlength=len(part)) + weights[-1]
        out.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches), schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
    weights = fit(table.column("text").combine_chunks(), table.column("toxic").to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn weights from ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    Reads at most about ``sample_rows`` labelled texts, picked by a hash of
    doc_id. Labels with a null are left out.
    """
    usable = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = sample_rows / max(1, usable.count())
    if share < 1:
        usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about sample_rows small rows, so every executor can hold them.
    sample = documents.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("text", "toxic")
    fitted = sample.repartition(1).mapInArrow(_fit_partition, "weights binary").collect()
    return np.frombuffer(bytes(fitted[0].weights)) if fitted else np.append(np.zeros(1 << SPACE_BITS), -30.0)


def toxicity(spark: SparkSession, weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A column function giving the chance that a text is toxic."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, shared.value))

    return of


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by their id's checksum, that learning never sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every document, learned from the labels of the documents that are not held out.

    ``doc_id, held_out, score, predicted``; predicted is 1 from a score of 0.7.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out(F.col("doc_id")))
    of = toxicity(spark, train(documents, labels))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), of("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
