"""Manifests against a plain tree built with hashlib."""

from __future__ import annotations

import hashlib

import pytest

from tierflow.llm import merkle_manifest
from tierflow.llm.merkle_manifest import FIELDS, build_manifest, check_documents
from tierflow.workspace import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc: dict) -> str:
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    return digest("".join(part(doc[name]) for name in FIELDS))


def plain_levels(digests: list[str]) -> tuple[str, list[list[str]]]:
    """Top digest, and each leaf's siblings as (before, after), level by level."""
    ways = [[] for _ in digests]
    at = list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i : i + 8] for i in range(0, len(digests), 8)]
        for leaf_no, node in enumerate(at):
            run, place = runs[node // 8], node % 8
            ways[leaf_no].append(("".join(run[:place]), "".join(run[place + 1 :])))
        at = [node // 8 for node in at]
        digests = [digest("".join(run)) for run in runs]
    return digests[0], ways


def plain_manifest(docs: list[dict], copy: dict) -> list[tuple]:
    langs = sorted({d["lang"] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    rows, subroots = [], []
    for lang in langs:
        mine = sorted((d for d in docs if d["lang"] == lang), key=lambda d: d["doc_id"])
        subroot, ways = plain_levels([leaf(d) for d in mine])
        subroots.append(subroot)
        rows.append(list(zip(mine, ways, strict=True)))
    root, above = plain_levels(subroots)
    out = []
    for subroot, top, group in zip(subroots, above, rows, strict=True):
        for doc, way in group:
            folded = leaf(copy[doc["doc_id"]])
            for before, after in way + top:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in way + top))
            out.append((doc["doc_id"], leaf(doc), subroot, root, proof, folded, folded == root))
    return sorted(out)


def made_documents(sizes: dict) -> list[dict]:
    docs, number = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            number += 1
            text = None if number % 11 == 0 else "" if number % 7 == 0 else f"Été {number} Text" * (number % 5)
            docs.append({"doc_id": number * 37 % 1009, "text": text, "lang": lang, "source": None if number % 3 == 0 else "s", "n_chars": number})
    return docs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 70, None: 1, "": 8, "é": 3}, {f"l{i}": 9 - i % 9 for i in range(70)} | {"en": 130}])
@pytest.mark.parametrize("shared", [3, 4096])
def test_matches_a_plain_tree(spark, monkeypatch, sizes, shared):
    monkeypatch.setattr(merkle_manifest, "SHARED_NODES", shared)
    docs = made_documents(sizes)
    changed = [d | {"text": d["text"].lower()} if d["text"] and d["doc_id"] % 3 == 0 else d for d in docs]
    folder = fresh_dir(spark, "manifest")
    build_manifest(spark.createDataFrame(docs, SCHEMA), folder)
    found = check_documents(spark.createDataFrame(changed, SCHEMA), folder)
    assert sorted(map(tuple, found.collect())) == plain_manifest(docs, {d["doc_id"]: d for d in changed})


def test_rows_without_or_with_repeated_ids_and_missing_documents(spark):
    rows = [(None, "a", "en", None, 1), (None, "b", "en", None, 1), (5, "x", "en", "s", 1), (5, "x", "en", "s", 1), (6, "y", None, "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = fresh_dir(spark, "manifest")
    build_manifest(docs, folder)
    assert [r["verified"] for r in check_documents(docs, folder).collect()] == [True] * 5
    part = check_documents(docs.filter("doc_id = 5"), folder)
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in part.collect()) == [(0, False), (0, False), (5, True), (5, True), (6, False)]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = fresh_dir(spark, "manifest")
    build_manifest(none, folder)
    assert check_documents(none, folder).collect() == []
    assert spark.read.parquet(f"{folder}/root").first()["root"] is None
