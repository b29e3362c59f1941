"""Benchmark passages inside training documents, found with an Aho-Corasick automaton.

Test items are cut into windows of consecutive normalised words; one automaton
holds all windows, and each document is normalised and read through it once.
Matches are mapped back to words and characters of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm import words

WINDOW = 10
# Characters of all windows in one automaton, which bounds its memory. A larger
# set of items is searched in blocks, each by an automaton of its own.
AUTOMATON_CHARS = 4_000_000
_SCHEMA = (
    "n_words long, n_hit long, items array<string>, "
    "spans array<struct<start:long,end:long>>, runs array<struct<first:long,last:long>>"
)
_PLACES = [pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())])) for a, b in (("start", "end"), ("first", "last"))]
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", _PLACES[0]), ("runs", _PLACES[1]),
])


def _joined(texts: pa.Array) -> tuple[words.Words, str, np.ndarray]:
    """The words, one string of them between single blanks, and where each word ends in it."""
    found = words.all_words(texts, words.ALPHANUMERIC)
    raw, _ = words.buffer_of(texts)
    size = found.end - found.start
    ends = np.cumsum(size + 1)
    out = np.full(int(ends[-1]) + 1 if len(ends) else 1, ord(" "), dtype=np.uint8)
    number = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(number)) - np.repeat(np.cumsum(size) - size, size)
    out[(ends - size)[number] + within] = words.ALPHANUMERIC[raw[found.start[number] + within]] - 1
    return found, out.tobytes().decode("latin-1"), ends


def windows_of(items: list[tuple[str | None, str | None]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Normalised window to its number of words and the ids of the items that hold it, if they have any."""
    held = defaultdict(set)
    for item, text in items:
        _, line, _ = _joined(pa.array([text or ""], pa.string()))
        # Only blanks part words here: other bytes that look like white space belong to characters such as "à".
        tokens = line.strip(" ").split(" ") if line.strip(" ") else []
        for at in range(max(1, len(tokens) - window + 1) if tokens else 0):
            held[tuple(tokens[at : at + window])].update([] if item is None else [item])
    return {f" {' '.join(k)} ": (len(k), sorted(v)) for k, v in held.items()}


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int):
    automaton = ahocorasick.Automaton()
    for line, value in windows_of(list(items), window).items():
        automaton.add_word(line, value)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def scan(texts: pa.Array, items: tuple[tuple[str | None, str | None], ...], window: int) -> list[dict]:
    """For each text its words, those inside a window, the items met and the places."""
    automaton, n = _automaton(items, window), len(texts)
    found, line, ends = _joined(texts)
    counts = np.bincount(found.text, minlength=n)
    before = np.cumsum(counts) - counts
    hit, met = np.zeros(len(ends) + 1, dtype=np.int64), defaultdict(set)
    if len(automaton) and len(ends):
        for end, (size, holders) in automaton.iter(line):
            last = int(np.searchsorted(ends, end))
            first = last - size + 1
            if found.text[first] == found.text[last]:
                hit[first] += 1
                hit[last + 1] -= 1
                met[int(found.text[last])].update(holders)
    inside = np.cumsum(hit)[:-1] > 0
    totals = np.bincount(found.text[inside], minlength=n)
    rows = [{"n_words": int(w), "n_hit": int(h), "items": [], "spans": [], "runs": []} for w, h in zip(counts, totals, strict=True)]
    _, bounds = words.buffer_of(texts)
    for number, holders in met.items():
        low, high = before[number], before[number] + counts[number]
        edge = np.flatnonzero(np.diff(np.concatenate(([False], inside[low:high], [False])).astype(np.int8)))
        raw = (texts[number].as_py() or "").encode()
        place = lambda at: len(raw[: at - bounds[number]].decode())
        rows[number]["items"] = sorted(holders)
        for first, stop in edge.reshape(-1, 2):
            rows[number]["runs"].append({"first": int(first), "last": int(stop - 1)})
            rows[number]["spans"].append(
                {"start": place(int(found.start[low + first])), "end": place(int(found.end[low + stop - 1]))}
            )
    return rows


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[tuple[str | None, str | None], ...]]:
    """The items in blocks whose windows fit one automaton; at least one block."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    chars = items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    n = max(1, -(-chars * window // AUTOMATON_CHARS))
    for block in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block).collect()
        yield tuple(sorted(((r.item, r.text) for r in rows), key=lambda x: (x[0] or "", x[1] or "")))


def _search(shared, window: int):
    """A column function that scans texts for the broadcast items."""

    @F.arrow_udf(_SCHEMA)
    def of(texts: pa.Array) -> pa.Array:
        rows = [row for part in words.slices(texts) for row in scan(part, shared.value, window)]
        return pa.array(rows, type=_ARROW)

    return of


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with a struct column ``hits`` telling which words repeat a benchmark window.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased. A window is ``window`` consecutive words of an item's
    text; a shorter item is one window, an item without words none. The struct
    holds n_words, n_hit (words inside any occurrence), items (ids as text,
    sorted), runs (first and last word of each stretch) and spans (its start
    and end characters in the original text). Null and empty texts have no
    words; items sharing an id count once; words of items without an id are hit,
    but add nothing to the list of items; an empty benchmark hits nothing.
    All rows and columns of ``documents`` stay, but one named ``hits`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    columns = [_search(context.broadcast(items), window) for items in _blocks(benchmark, window)]
    out = documents.withColumn("hits", columns[0]("text"))
    for of in columns[1:]:
        # Each further block is a pass of its own, so one automaton is in memory at a time.
        out = out.checkpoint().withColumn("more", of("text")).withColumn("hits", _merged("hits", "more")).drop("more")
    return out


def _merged(a: str, b: str):
    """Hits of two blocks of items; stretches of different blocks may overlap."""
    runs = F.concat(f"{a}.runs", f"{b}.runs")
    inside = F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"]))))
    return F.struct(
        F.col(f"{a}.n_words").alias("n_words"), F.size(inside).cast("long").alias("n_hit"),
        F.array_sort(F.array_union(f"{a}.items", f"{b}.items")).alias("items"),
        F.array_sort(F.concat(f"{a}.spans", f"{b}.spans")).alias("spans"), F.array_sort(runs).alias("runs"),
    )


def contamination_report(spark, tables: str) -> DataFrame:
    """Per document how much of it repeats benchmark items, and which."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )
