"""Words of whole text columns as 64-bit hashes, found with NumPy on Arrow buffers.

A word is a longest run of bytes outside a separator set. Both separator sets
hold ASCII bytes only, so cutting the UTF-8 bytes cuts the same words as
cutting the characters. A text is read in chunks that end at a separator:
memory stays bounded however long one text or one Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Every Python worker holds arrays over the words of one chunk, together about 80 times its size.
CHUNK_BYTES = 500_000
MAX_TEXTS = 1 << 14
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _table(separators: list[tuple[int, int]], lower: bool) -> np.ndarray:
    """Byte to its letter value; 0 marks a separator."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    for first, last in separators:
        table[first : last + 1] = 0
    return table


# Cut at white space only: blank, and tab to carriage return.
SPACED = _table([(0x20, 0x20), (0x09, 0x0D)], lower=True)
# Cut at every ASCII character that is neither a letter nor a digit.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)], lower=True)


@dataclass
class Words:
    """Words of some texts in order: hash, text number and byte range within the column's buffer."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    shifted = x >> np.uint64(30)
    x = x ^ shifted
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= np.right_shift(x, np.uint64(27), out=shifted)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= np.right_shift(x, np.uint64(31), out=shifted)
    return x


def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(CHUNK_BYTES * 2, _BASE, dtype=np.uint64)
    up[0] = 1
    down = np.full(CHUNK_BYTES * 2, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_cache: list[tuple[np.ndarray, np.ndarray]] = []


def _hash_runs(letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each run letters[start:end], by differences of one running sum."""
    if not _cache:
        _cache.append(_powers())
    up, down = _cache[0]
    if len(letters) > len(up):  # a single word longer than the chunk
        return np.array([_long_hash(letters[s:e]) for s, e in zip(start, end, strict=True)], dtype=np.uint64)
    total = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(letters * up[: len(letters)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def _long_hash(letters: np.ndarray) -> int:
    up, _ = _cache[0]
    total, scale = 0, 1
    for at in range(0, len(letters), len(up)):
        part = letters[at : at + len(up)]
        total += scale * int((part * up[: len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, len(part), 1 << 64) & _MASK
    return int(mix(np.array([total & _MASK], dtype=np.uint64))[0])


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and text offsets of a string column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def read_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Words of the column, chunk by chunk; one text may continue in the next chunk."""
    raw, bounds = buffer_of(texts)
    at, size = 0, len(raw)
    while at < size:
        stop = min(size, at + CHUNK_BYTES)
        while stop < size and table[raw[stop]] and table[raw[stop - 1]]:
            step = np.flatnonzero(table[raw[stop : stop + 65536]] == 0)
            stop = stop + int(step[0]) if len(step) else min(size, stop + 65536)
        letters = table[raw[at:stop]].astype(np.uint64)
        inside = letters != 0
        first, last = np.searchsorted(bounds, [at, stop], side="left")
        cuts = bounds[first:last] - at  # texts that begin in this chunk
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = cuts[cuts < len(inside)]
        opens[cuts] = inside[cuts]
        closes[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(
            _hash_runs(letters, start, end),
            np.searchsorted(bounds, start + at, side="right") - 1,
            start + at,
            end + at,
        )
        at = stop


def all_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of the whole column at once."""
    parts = list(read_words(texts, table))
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    return Words(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("hashes", "text", "start", "end")))


def run_hashes(texts: pa.Array, table: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hash of the size bytes from each start, read through the table."""
    raw, _ = buffer_of(texts)
    total = np.zeros(len(start), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + table[raw[start + k]]
    return mix(total)


def slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column, each of about max_bytes or one text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds = buffer_of(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1)
        stop = min(stop, at + MAX_TEXTS)
        yield column.slice(at, stop - at)
        at = stop


def shingles(words: Words, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of width words; of all words where a text has fewer."""
    count = np.bincount(words.text, minlength=n_texts)
    h, size = words.hashes, len(words.hashes)
    runs = max(0, size - width + 1)
    mixed = np.zeros(runs, dtype=np.uint64)
    for k in range(width):
        mixed = mix(mixed + h[k : k + runs])
    whole = words.text[:runs] == words.text[width - 1 : width - 1 + runs] if runs else np.zeros(0, bool)
    found, of = mixed[whole], words.text[:runs][whole]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        first = np.concatenate(([0], np.cumsum(count)))[short]
        value = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            more = count[short] > k
            value[more] = mix(value[more] + h[(first + k)[more]])
        value = mix(value ^ np.uint64(0x5851F42D4C957F2D))
        found, of = np.concatenate((found, value)), np.concatenate((of, short))
    return found, of


TOKEN_BITS = 50


def distinct_sets(texts: pa.Array, table: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending 50-bit hashes, text after text, and the bounds of each.

    Takes at most 2**14 texts at once, so that text number and hash sort as one 64-bit key.
    """
    bits = np.uint64(TOKEN_BITS)
    found, of = shingles(all_words(texts, table), len(texts), width)
    keys = np.sort((of.astype(np.uint64) << bits) | (found >> np.uint64(64 - TOKEN_BITS)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    counts = np.bincount((keys >> bits).astype(np.int64), minlength=len(texts))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), np.concatenate(([0], np.cumsum(counts)))
