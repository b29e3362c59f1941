"""Licence notices in documents, found by a positional index of rare licence words.

Each notice template keeps the positions of its rarest words, by document
frequency over the whole corpus. Where a text holds such words at the same
distances as a template, the template is laid over the text there; the place
counts once a mandatory key phrase stands in it word for word. Short phrases
are templates that must match throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import words

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening passages of common licence notices: label, text, key phrases of which one must be there.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
     ["permission is hereby granted free of charge", "deal in the software without restriction"]),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at",
     ["licensed under the apache license", "except in compliance with the license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
     "any later version", ["terms of the gnu general public license", "published by the free software foundation"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies",
     ["for any purpose with or without fee is hereby granted"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at", ["terms of the mozilla public license"]),
]
# Words looked up per template, and how many of them must agree on a place.
RARE_WORDS = 10
AGREEING = 3


@dataclass
class Index:
    """Rare words of all templates, ascending, with the templates and positions that hold each."""

    rare: np.ndarray
    postings: dict[int, list[tuple[int, int]]]
    templates: list[tuple[str, np.ndarray, list[np.ndarray], int]]  # label, words, key phrases, words that must agree


def _hashes(text: str) -> np.ndarray:
    return words.all_words(pa.array([text]), words.ALPHANUMERIC).hashes


def vocabulary(phrases: dict[str, str], templates: list) -> np.ndarray:
    """All words of the templates, as ascending hashes."""
    return np.unique(np.concatenate([_hashes(t) for t in [*phrases, *(t[1] for t in templates)]]))


def build_index(phrases: dict[str, str], templates: list, frequency: dict[int, int]) -> Index:
    """Index the rarest words of every template; a phrase is looked up by its single rarest word."""
    entries = [(label, _hashes(text), [_hashes(text)], 1) for text, label in phrases.items()]
    entries += [(label, _hashes(text), [_hashes(k) for k in keys], AGREEING) for label, text, keys in templates]
    postings: dict[int, list[tuple[int, int]]] = {}
    for number, (_, tokens, _, agreeing) in enumerate(entries):
        by_rarity = sorted(set(tokens.tolist()), key=lambda w: (frequency.get(w, 0), w))
        for word in by_rarity[: 1 if agreeing == 1 else RARE_WORDS]:
            for position in np.flatnonzero(tokens == np.uint64(word)):
                postings.setdefault(word, []).append((number, int(position)))
    return Index(np.array(sorted(postings), dtype=np.uint64), postings, entries)


def _contains(text: np.ndarray, phrase: np.ndarray) -> bool:
    starts = np.flatnonzero(text[: max(0, len(text) - len(phrase) + 1)] == phrase[0])
    return any(np.array_equal(text[s : s + len(phrase)], phrase) for s in starts)


def scan(texts: pa.Array, index: Index, n_phrases: int) -> list[dict]:
    """For each text its words, the places of the phrases, and the notices laid over it."""
    found = words.all_words(texts, words.ALPHANUMERIC)
    counts = np.bincount(found.text, minlength=len(texts))
    before = np.cumsum(counts) - counts
    rows = [{"n_words": int(n), "phrases": [], "notices": []} for n in counts]
    at = np.minimum(np.searchsorted(index.rare, found.hashes), len(index.rare) - 1)
    votes: dict[tuple[int, int, int], int] = {}
    for word in np.flatnonzero(index.rare[at] == found.hashes).tolist():
        text = int(found.text[word])
        for number, position in index.postings[int(found.hashes[word])]:
            place = (text, number, word - position)
            votes[place] = votes.get(place, 0) + 1
    for (text, number, start), agreed in sorted(votes.items()):
        label, tokens, keys, agreeing = index.templates[number]
        low, high = int(before[text]), int(before[text] + counts[text])
        first, stop = max(start, low), min(start + len(tokens), high)
        if agreed < agreeing or first >= stop:
            continue
        under = found.hashes[first:stop]
        if not any(_contains(under, key) for key in keys):
            continue
        same = float((under == tokens[first - start : stop - start]).sum() / len(tokens))
        kind = "phrases" if number < n_phrases else "notices"
        rows[text][kind].append({"label": label, "start": first - low, "score": same})
    return rows


def _count_documents(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each known word stands."""
    total = np.zeros(len(known), dtype=np.int64)
    for batch in batches:
        for texts in words.slices(batch.column(0)):
            found = words.all_words(texts, words.ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
            held = known[at] == found.hashes
            pairs = np.unique(found.text[held] * len(known) + at[held])
            total += np.bincount(pairs % len(known), minlength=len(known))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "texts"])


_PLACE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())]))
_ARROW = pa.struct([("n_words", pa.int64()), ("phrases", _PLACE), ("notices", _PLACE)])
_SCHEMA = (
    "n_words long, phrases array<struct<label:string,start:long,score:double>>, "
    "notices array<struct<label:string,start:long,score:double>>"
)


def license_scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: list = TEMPLATES) -> DataFrame:
    """``documents`` with a struct column ``licenses``: n_words, phrases and notices.

    Words are runs of ASCII letters and digits and of all non-ASCII characters,
    with A-Z lower-cased. ``phrases`` lists every place where a phrase's words
    follow each other, ``notices`` every place of a longer template; each has
    the label, the number of its first word in the text and the share of the
    template's words that stand in place (1 for phrases). Null and empty texts
    have no words and no places. Whole texts are read, all rows and columns
    stay, and a column named licenses is replaced.
    """
    known = vocabulary(phrases, templates)
    counted = documents.select("text").mapInArrow(lambda it: _count_documents(it, known), "word long, texts long")
    frequency = {int(known[r.word]): r.texts for r in counted.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}
    index = build_index(phrases, templates, frequency)
    n_phrases = len(phrases)

    @F.arrow_udf(_SCHEMA)
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in words.slices(texts) for row in scan(part, index, n_phrases)], type=_ARROW)

    return documents.withColumn("licenses", of("text"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted by each document."""
    found = license_scan(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    base, notices = F.col("licenses.phrases"), F.col("licenses.notices")
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "licenses.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"), F.array_max(base["start"]).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.coalesce(F.array_max(F.concat(base, notices)["score"]), F.lit(0.0)).alias("score"),
    )
