"""The pipeline's stages keep right when the cluster changes, and with columns of any name. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, hits string, _key string, _size string"
WORDS = "river stone light garden window paper winter market song bridge cloud story table morning".split()


def made_rows() -> list[tuple]:
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=60)) for _ in range(120)]
    texts += [t + " end" for t in texts[:30]] + texts[:10]
    texts += ["you are a stupid worthless idiot " + " ".join(draw.choices(WORDS, k=9)) for _ in range(40)] + [None, ""]
    ids = [None if i % 50 == 3 else 7 if i % 40 == 5 else i for i in range(len(texts))]
    return [(i, t, "en", f"s{n % 3}", len(t or ""), "r", "s", "h", "k", "z") for n, (i, t) in enumerate(zip(ids, texts, strict=True))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = made_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{out}/documents.parquet")
    labels = [(r[0], 1, int("idiot" in (r[1] or ""))) for r in rows if r[0] not in (None, 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    passage = " ".join(rows[50][1].split()[5:20])
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.fixture
def shifting_scans(spark, monkeypatch):
    """Cut every scan after the first job of a stage differently, as when executors join or leave."""
    sizes = iter([3, 1, 5, 2, 7, 4] * 200)
    first = spark.conf.get("spark.sql.files.maxPartitionBytes")
    frame = type(spark.range(0))

    def after(method):
        def run(self, *args, **kwargs):
            out = method(self, *args, **kwargs)
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(next(sizes)))
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(next(sizes) * 2000))
            return out
        return run

    for name in ("checkpoint", "collect", "count", "isEmpty", "first"):
        monkeypatch.setattr(frame, name, after(getattr(frame, name)))
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.set("spark.sql.files.maxPartitionBytes", first)


def by_stage(spark, folder, out):
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
        found.append((docs.columns, sorted(map(str, docs.drop("slot").toPandas().itertuples(index=False)))))
    return found


@pytest.fixture(scope="module")
def expected(spark, folder, tmp_path_factory):
    return by_stage(spark, folder, str(tmp_path_factory.mktemp("steady")))


def test_same_rows_when_scans_shift(spark, folder, expected, shifting_scans, tmp_path):
    for (name, _), a, b in zip(corpus_pipeline.STAGES, expected, by_stage(spark, folder, str(tmp_path)), strict=True):
        assert a == b, name


def test_each_stage_does_its_work(spark, folder, expected):
    toxic, single, clean, mixed, dealt = (rows for _, rows in expected)
    n = len(made_rows())
    assert len(toxic) == n - 40 and not any("idiot" in r for r in toxic)
    assert len(single) == 120 + 2
    assert len(clean) == len(single) - 1
    assert 0 < len(set(mixed)) <= len(clean) and set(mixed) <= set(clean)
    assert len(dealt) == len(mixed)
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    assert [columns for columns, _ in expected] == [names] * 4 + [[*names, "shard", "slot"]]


def test_run_chains_the_stages(spark, folder, expected):
    out = corpus_pipeline.run(spark, folder)
    assert out.agg(F.countDistinct("shard", "slot"), F.count(F.lit(1))).first() == (len(expected[-1][1]),) * 2
