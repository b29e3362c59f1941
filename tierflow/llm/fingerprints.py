"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: every run of five words counts 1 per occurrence,
every single word a quarter. Runs tell order, words keep short or heavily
edited texts comparable. Each sample draws, for every term, two gamma values
and a uniform one from the term's hash, and takes the term of least value. Two
texts take the same sample with a chance equal to their generalised Jaccard
similarity: the sum of the lesser weights over the sum of the greater ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from tierflow.llm import words

SAMPLES = 64
RUN_WORDS = 5
WORD_WEIGHT = 0.25
# Terms handled at once, so that they stay in the processor's cache.
_BLOCK = 8_192
_LEVELS = 1 << 12
# Marks an empty text, whose set has no terms.
EMPTY = "0" * (4 * SAMPLES)


def _gamma_quantiles(share: np.ndarray, upper: bool = False) -> np.ndarray:
    """Where the gamma distribution of shape 2 and scale 1 has a share below it, or above it if ``upper``."""
    x = np.geomspace(1e-6, 60, 400_001)
    above = (1 + x) * np.exp(-x)
    below = np.where(x < 1e-3, x**2 / 2 - x**3 / 3, 1 - above)
    return np.interp(share, above[::-1], x[::-1]) if upper else np.interp(share, below, x)


# The first steps hold the tails that decide in long texts: the greatest values of one table, the least of
# the other. Whoever draws such a step is told apart further by 16 more bits.
_STEPS = (np.arange(_LEVELS) + 0.5) / _LEVELS
_TAIL = (np.arange(1 << 16) + 0.5) / (1 << 16) / _LEVELS
_GAMMA = _gamma_quantiles(_STEPS, upper=True).astype(np.float32)
_GAMMA_TAIL = _gamma_quantiles(_TAIL, upper=True).astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles(_STEPS)).astype(np.float32)
_LOG_TAIL = np.log(_gamma_quantiles(_TAIL)).astype(np.float32)
_SEEDS = words.mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of every text's distinct terms, in text order."""
    found = words.all_words(texts, words.SPACED)
    runs, run_text = words.shingles(found, len(texts), RUN_WORDS)
    hashes = np.concatenate((runs, found.hashes))
    of = np.concatenate((run_text, found.text))
    weight = np.concatenate((np.ones(len(runs)), np.full(len(found.hashes), WORD_WEIGHT)))
    # Sort by text, then by 50 bits of the hash; the lowest bit left over marks single words.
    keys = np.sort((of.astype(np.uint64) << np.uint64(50)) | (hashes >> np.uint64(15) << np.uint64(1)) | (weight < 1))
    if not len(keys):
        return of, hashes, weight
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    count = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(50)).astype(np.int64), keys << np.uint64(14), np.where(keys & np.uint64(1), WORD_WEIGHT, 1.0) * count


def samples(hashes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value of every term in every sample; the least one of a text is its sample.

    The value depends on the weight only through a rounded level, so texts
    whose weights of the term reach the same level get the same value.
    """
    drawn = words.mix(hashes[:, None] ^ _SEEDS[None, :])
    beta = np.right_shift(drawn, np.uint64(40)).view(np.int64).astype(np.float32)
    beta *= np.float32(2.0**-24)
    more = lambda at: (drawn.ravel()[at] >> np.uint64(24) & np.uint64(0xFFFF)).view(np.int64)
    step = (drawn & np.uint64(_LEVELS - 1)).view(np.int64)
    r = _GAMMA.take(step, mode="clip")
    tail = np.flatnonzero(step == 0)
    r.ravel()[tail] = _GAMMA_TAIL[more(tail)]
    np.right_shift(drawn, np.uint64(12), out=step.view(np.uint64))
    step &= _LEVELS - 1
    value = _LOG_GAMMA.take(step, mode="clip")
    tail = np.flatnonzero(step == 0)
    value.ravel()[tail] = _LOG_TAIL[more(tail)]
    other = np.flatnonzero(weight != 1)  # a weight of 1 is always at level 0
    level = np.floor(np.log(weight[other]).astype(np.float32)[:, None] / r[other] + beta[other])
    beta -= 1
    beta[other] -= level
    beta *= r
    value += beta
    return value


def signatures(texts: pa.Array) -> np.ndarray:
    """SAMPLES 16-bit samples per text, read from the least values; 0 throughout for a text without words.

    A term that several of the texts hold with the same weight is drawn once.
    """
    of, hashes, weight = _terms(texts)
    keys = words.mix(hashes ^ (weight * 4).astype(np.uint64))
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    values = np.empty((len(first), SAMPLES), dtype=np.float32)
    for at in range(0, len(first), _BLOCK):
        term = first[at : at + _BLOCK]
        values[at : at + _BLOCK] = samples(hashes[term], weight[term])
    least = np.full((len(texts), SAMPLES), np.inf, dtype=np.float32)
    for at in range(0, len(hashes), _BLOCK):
        text = of[at : at + _BLOCK]
        starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        rows = text[starts]
        least[rows] = np.minimum(least[rows], np.minimum.reduceat(values.take(place[at : at + _BLOCK], axis=0), starts, axis=0))
    short = words.mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    short = np.maximum(short, np.uint64(1)).astype(">u2")
    short[np.isinf(least[:, 0])] = 0
    return short


@F.arrow_udf(ArrayType(StringType()))
def _fingerprints(lists: pa.Array) -> pa.Array:
    texts, out = lists.flatten(), []
    for part in words.slices(texts):
        digits = signatures(part).tobytes().hex()
        out += [digits[at : at + 4 * SAMPLES] for at in range(0, len(digits), 4 * SAMPLES)]
    width = len(texts) // max(1, len(lists))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1) * width, pa.int32()), pa.array(out, pa.string()))


def fingerprints(*texts: Column | str) -> Column:
    """Fingerprints of the whole texts of some columns, as an array in their order.

    A fingerprint has four hexadecimal digits per sample. Equal texts, also
    texts that differ only in white space or the case of A-Z, have equal ones.
    Null, empty and blank texts give all zeros.
    """
    return _fingerprints(F.array(*texts))


@F.arrow_udf(DoubleType())
def _equal_samples(a: pa.Array, b: pa.Array) -> pa.Array:
    one, two = (np.frombuffer("".join(x.to_pylist()).encode(), dtype="S4").reshape(-1, SAMPLES) for x in (a, b))
    return pa.array((one == two).mean(axis=1))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1; two empty texts are alike."""
    return _equal_samples(F.coalesce(a, F.lit(EMPTY)), F.coalesce(b, F.lit(EMPTY)))
