"""Learned URL rules: what they decide, and how long common paths take."""

from __future__ import annotations

import time

from tierflow.llm.url_filter import judge_urls, learn_rules

RULES = [("a.com", "/casino/", "block"), ("b.com", "/casino/", "block"), ("com", "/", "allow")]


def verdicts(spark, urls, rules=RULES):
    return {r.url: r.verdict for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}


def test_a_learned_rule_blocks_an_undecided_url(spark):
    decided = [f"http://{h}.com/{p}/{i}" for h in "abcdefghij" for p in ("news", "sport") for i in range(10)]
    # Blocked on two hosts and allowed, once, on a third: far above the base rate.
    decided += [f"http://{h}.com/casino/{i}" for h in "ab" for i in range(6)] + ["http://c.com/casino/1"]
    got = verdicts(spark, [*decided, "http://x.org/casino/9", "http://x.org/news/9", "http://x.org/"])
    assert [got[u] for u in ("http://x.org/casino/9", "http://x.org/news/9", "http://x.org/")] == ["block", "allow", "allow"]
    assert got["http://c.com/casino/1"] == "allow"


def test_long_common_paths_take_no_longer(spark):
    def seconds(words):
        path = "/".join(f"w{i}x" for i in range(words)).replace("0", "o")
        start = time.monotonic()
        got = verdicts(spark, [f"http://a.com/casino/{path}/{i}" for i in range(400)] + ["http://x.org/casino/1"])
        assert set(got.values()) == {"block"}
        return time.monotonic() - start

    seconds(8)
    assert seconds(40) < 3 * seconds(8) + 5


def test_tokens_that_always_occur_together_share_a_rule(spark):
    rows = [(["a", "b", "c"], "block")] * 5 + [(["c", "d"], "allow")] * 20 + [(["d"], "allow")]
    rules = {str(r.tokens): (r.verdict, round(r.confidence, 3)) for r in learn_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()}
    assert rules == {"[['a', 'b']]": ("block", 1.0), "[['d']]": ("allow", 1.0)}
    assert learn_rules(spark.createDataFrame([], "tokens array<string>, verdict string")).collect() == []
