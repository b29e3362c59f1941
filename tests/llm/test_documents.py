"""Corpus operators on small made-up rows, odd ones included, against plain versions in Python."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierflow.llm import decontaminate, fingerprints, licenses, mixing, pseudonyms, sharding, toxicity, url_filter, words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


FOREIGN = "il va à Paris, są tu хорошо Россия 我们在学校里学习 voilà 中国 老师 и Рим"

# Each text and the same with one word more: at the least similarity that links, for runs of 3 and of 5 words.
PAIRS = [" ".join(f"{name}{i}" for i in range(n)) for name, least in (("p", 11), ("q", 8)) for n in (least, least + 1)]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def some_texts():
    """Made-up texts: near copies of one another, repeats, blanks, odd characters and nulls."""
    base = [f"w{i % 37}é{i}" for i in range(120)]
    texts = [" ".join(base), " ".join(base), "\t" + "  ".join(base).upper().replace("É", "é") + "\n"]
    for k in range(1, 12):
        changed = list(base)
        changed[k * 7] = f"new{k}"
        changed[k * 3] = "other"
        texts.append(" ".join(changed[: 120 - k]))
    return texts + ["", None, " \n ", "one", "ONE", "one two", "a b c d", "a b c d e f", "\x00odd\x00", "x " * 500, "ünï cödé " * 40, FOREIGN, *PAIRS]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id long")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_words_are_those_of_the_pattern():
    texts = [*some_texts(), "long" * 1_200_000, "a" + " b" * 1_500_000]
    for table, pattern in ((words.SPACED, SPACED), (words.ALPHANUMERIC, PLAIN)):
        found = words.all_words(pa.array(texts), table)
        raw, _ = words.buffer_of(pa.array(texts))
        cut = [lower(bytes(raw[s:e]).decode()) for s, e in zip(found.start[:3000], found.end[:3000], strict=True)]
        want = [w for t in texts for w in pattern.findall(lower(t))]
        assert cut == want[:3000] and len(found.hashes) == len(want)
        by_word = dict(zip(want[:3000], found.hashes[:3000].tolist(), strict=True))
        assert len(set(by_word.values())) == len(by_word)


def test_reading_large_columns_takes_little_memory():
    texts = pa.array([" ".join(f"w{n * k % 9973}" for k in range(300)) for n in range(3000)])
    tracemalloc.start()
    try:
        toxicity.score(texts, np.ones((1 << toxicity.SPACE_BITS) + 1))
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()


def test_fingerprints_estimate_similarity(spark, documents):
    made = documents.select("text", fingerprints.fingerprints("text").alias("f")).collect()
    prints = {" ".join(SPACED.findall(lower(r.text))): r.f[0] for r in made}
    assert len({r.f[0] for r in made if not (r.text or "").split()}) == 1
    assert made[0].f == made[1].f == made[2].f and len(set(prints.values())) == len(prints)
    hashes, weight = np.arange(1, 2001, dtype=np.uint64), np.ones(2000)
    a, b = (fingerprints.samples(hashes[x], weight[x]).min(axis=0) for x in (slice(0, 1500), slice(500, 2000)))
    assert abs((a == b).mean() - 0.5) < 0.25


def test_contamination_equals_brute_force(spark, documents, nothing):
    items = [(1, " ".join(f"W{i % 37}é{i}" for i in range(20, 45))), (20, "one"), (3, None), (4, ""), (None, "a b"), (None, "Odd"), (5, "a, b! C d"), (6, FOREIGN)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = PLAIN.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).update([] if item is None else [str(item)])
    for r in decontaminate.benchmark_hits(documents, benchmark).collect():
        w, inside, met = PLAIN.findall(lower(r.text)), set(), set()
        for window, holders in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    inside |= set(range(i, i + len(window)))
                    met |= holders
        assert (r.hits.n_words, r.hits.n_hit, r.hits["items"]) == (len(w), len(inside), sorted(met))
        spans = [w for s in r.hits.spans for w in PLAIN.findall(lower(r.text[s.start : s.end]))]
        assert spans == [w[i] for i in sorted(inside)]
    assert decontaminate.benchmark_hits(documents, benchmark.limit(0)).filter("hits.n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0


def test_mix_meets_targets(spark, nothing):
    rows = [(i, [None, "a", "b", "c"][i % 4 if i < 300 else 1], i % 17) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, n long")
    weights = mixing.cycled_weights(documents)
    assert {(r.source, r.weight) for r in weights.collect()} == {("a", 1.0), ("b", 2.0), ("c", 3.0), (None, 1.0)}
    mixed = mixing.mix(documents, F.col("n"), weights).collect()
    assert mixed == mixing.mix(documents.repartition(5), F.col("n"), weights).orderBy("doc_id").collect() or sorted(mixed) == sorted(
        mixing.mix(documents.repartition(5), F.col("n"), weights).collect()
    )
    taken, target, size = Counter(), {}, {}
    for r in mixed:
        taken[r.source] += r.copies * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 17 for s in target)
    assert mixing.mix(nothing, F.lit(1), mixing.cycled_weights(nothing)).count() == 0


def test_repeated_and_missing_ids_in_the_pipeline(spark, tmp_path):
    long = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcdef"]
    rows = [(7, long[0]), (7, long[0]), (7, long[1]), (3, long[1]), (None, long[1]), (None, long[2]), (None, long[2]), (None, long[3]), (9, long[4])]
    spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/near")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/near"), "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(7, long[0]), (3, long[1]), (None, long[2]), (None, long[3]), (9, long[4])])

    rows = [(5 if i % 2 else None, long[i % 6], "ab"[i % 4 > 1]) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/mix")
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{tmp_path}/mix"), "").collect()
    taken = Counter(r.source for r in mixed)
    # 30 texts of equal length each: a third of all words go to source a, the rest to b.
    assert taken == {"a": 20, "b": 40} and {r.doc_id for r in mixed} == {5, None}


def test_shards_are_even_and_keep_equal_texts_together(spark, documents, nothing):
    many = documents.crossJoin(spark.range(40)).select((F.col("doc_id") * 100 + F.col("id")).alias("doc_id"), F.concat("text", F.lit(" "), F.col("id") % 20).alias("text"))
    rows = sharding.assign_shards(many, F.coalesce("text", F.lit("")), sharding.text_bytes(F.col("text")), 3).collect()
    load, shards, slots = Counter(), {}, {}
    for r in rows:
        load[r.shard] += len((r.text or "").encode()) + 1
        shards.setdefault(r.text or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(nothing, F.col("text"), F.lit(1), 3).count() == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    # All values are made up for the test.
    texts = ["card 4111111111111111, then 4111 1111 1111 1111 not 4111111111111112", "+1 (555) 123-4567 10.0.0.1 x", "on 1980-02-29, 1980-02-30", "a.b@mail.example.com", "", None, "id 12345678"]
    rows = [r for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    one, two = re.match(r"card (\d{16}), then ([\d ]{19}) not 4111111111111112$", rows[0].text).groups()
    assert one == two.replace(" ", "") != "4111111111111111"
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(one)]
    assert sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    assert re.match(r"\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+ x$", rows[1].text) and rows[1].n_replaced == 2
    assert rows[2].text.endswith(", 1980-02-30") and "1980-02-29" not in rows[2].text
    assert [r.text for r in rows[4:]] == texts[4:] and [r.n_replaced for r in rows] == [2, 2, 1, 1, 0, 0, 0]
    domain = spark.range(600).select(pseudonyms.permute(F.col("id"), F.lit(20).cast("long"), F.lit(30).cast("long"), "k").alias("p"))
    assert {r.p for r in domain.collect()} == set(range(600))
    assert pseudonyms.pseudonymise(nothing, "key").count() == 0


def test_licences_are_found_in_place(spark, nothing):
    texts = ["Under the MIT  License. mit license", licenses.TEMPLATES[3][1] + " and more", "licence mit", None, "", "gnu GENERAL public, license"]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.label, p.start) for p in r.licenses.phrases] for r in rows] == [[("mit", 2), ("mit", 4)], [], [], [], [], [("gpl", 1)]]
    assert [(n.label, n.start, n.score) for n in rows[1].licenses.notices] == [("bsd", 0, 1.0)]
    assert licenses.license_scan(nothing).count() == 0


def test_url_rules(spark):
    urls = ["https://WWW.example.com/en/1", "http://a.example.com/en/2?x#y", "ftp://x.net/es/3", "b.org/en", None, "https://c.org", "http://mycom/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("a.example.com", "/en/2", "example.com/en/"), 2: ("x.net", "/es/3", "net/es/"),
        3: ("", "", None), 4: ("", "", None), 5: ("c.org", "", None), 6: ("mycom", "/en/", None),
    }
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_learned_url_rules_spare_other_paths(spark):
    """One path of a host is blocked: other paths of it pass, and so do hosts without a rule."""
    urls = [f"http://a.net/{path}/{i}" for path in ("es", "en") for i in range(20)] + ["http://b.org/en/1", "http://c.net/de/2"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.verdict for r in url_filter.judge_urls(pages, [("net", "/es/", "block")]).collect()}
    assert got == {u: "block" if "/es/" in u else "allow" for u in urls}


def test_toxicity_learns_insults_and_not_groups(spark, nothing):
    # Made-up sentences: the group is named mostly in toxic ones, the insult only there.
    texts = [f"the muslim neighbour is awful{' ' + 'pad' * (i % 5)} garbage {i}" for i in range(120)]
    texts += [f"the christian neighbour is kind {i}" for i in range(240)] + [f"a garden in spring {i}" for i in range(240)]
    weights = toxicity.fit(pa.array(texts), np.array([1] * 120 + [0] * 480))
    bad, one, other = toxicity.score(pa.array(["an awful garbage man", "the muslim neighbour is kind", "the christian neighbour is kind"]), weights)
    assert bad > 0.7 and max(one, other) < 0.5 and abs(one - other) < 0.1
    assert 0 <= toxicity.score(pa.array([None, ""], pa.string()), weights)[0] <= 1
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(pa.array(["x"]), toxicity.train(nothing, labels))[0] < 0.5


def test_held_out_accuracy(spark, sf001):
    """Documents the classifier never saw: nearly all it calls toxic are, and most toxic ones are found."""
    scores = toxicity.toxicity_scores(spark, sf001).filter("held_out")
    rows = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    called = [r.toxic for r in rows if r.predicted]
    assert sum(called) >= 0.9 * len(called) and sum(called) >= 0.6 * sum(r.toxic for r in rows)


def test_digest_of_items_in_report(spark, sf001):
    clean = decontaminate.contamination_report(spark, sf001).filter("not contaminated").select("items_sha256", "n_items").distinct().collect()
    assert [tuple(r) for r in clean] == [(hashlib.sha256(b"").hexdigest(), 0)]
