"""ARC parsing, conversion and reading back of made-up archives."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from tierflow.llm.web_archives import arc_records, choose_revisits, convert, read_arc, read_warc
from tierflow.workspace import fresh_dir


def arc(version, captures):
    head = f"{version} 0 Test\nfields\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(head), head)
    for url, body in captures:
        more = " 200 - - 0 t.arc" if version == 2 else ""
        out += f"{url} 192.0.2.1 20200102030405 text/html{more} {len(body)}\n".encode() + body + b"\n"
    return out


CAPTURES = [
    ("http://a.example/1", b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + b"same\r\n\r\nWARC/1.1\r\n" * 100),
    ("http://a.example/2", b"HTTP/1.1 200 OK\r\nX: 2\r\n\r\n" + b"same\r\n\r\nWARC/1.1\r\n" * 100),
    ("http://a.example/3", b""), ("http://a.example/4", "plain é\n\n".encode()), ("http://a.example/5", b"HTTP/1.1 204 None\r\n\r\n"),
]


@pytest.mark.parametrize("pack", [lambda x: x, gzip.compress, lambda x: gzip.compress(x[:90]) + gzip.compress(x[90:])])
@pytest.mark.parametrize("version", [1, 2])
def test_records_follow_declared_lengths(version, pack):
    found = [(h["url"], c) for h, c in arc_records(pack(arc(version, CAPTURES)))]
    assert found == CAPTURES


def test_cut_archives_raise():
    with pytest.raises(ValueError, match="cut short"):
        list(arc_records(arc(1, CAPTURES)[:-700]))


def test_round_trip_with_revisits(spark, tmp_path):
    for version in (1, 2):
        (tmp_path / f"v{version}.arc").write_bytes(arc(version, CAPTURES if version == 1 else CAPTURES[:1]))
    captures = read_arc(spark, str(tmp_path)).checkpoint()
    out = fresh_dir(spark, "warc")
    convert(spark, str(tmp_path), out, choose_revisits(captures, F.col("url")))
    rows = read_warc(spark, out).collect()
    want = {(r.url, r.payload_bytes, r.payload_digest) for r in captures.collect()}
    assert {(r.url, r.payload_bytes, r.payload_digest) for r in rows} == want and len(rows) == 6
    kept = {r.record_id for r in rows if r.url.endswith("/2")}
    assert {r.refers_to for r in rows if r.record_type == "revisit"} == kept
    assert {r.url[-1] for r in rows if r.record_type == "revisit"} == {"1"}


def test_repeated_captures_stay_apart(spark, tmp_path):
    for name in ("a.arc", "b.arc"):
        (tmp_path / name).write_bytes(arc(1, CAPTURES[:2] + CAPTURES[:1] * 2))
    (tmp_path / "c.arc").write_bytes(arc(2, []))
    captures = read_arc(spark, str(tmp_path)).checkpoint()
    assert captures.select("record_id").distinct().count() == captures.count() == 8
    out = fresh_dir(spark, "warc")
    convert(spark, str(tmp_path), out, choose_revisits(captures, F.col("url")))
    rows = read_warc(spark, out).collect()
    assert sorted(r.record_type for r in rows) == ["response"] + ["revisit"] * 7
    assert {r.refers_to for r in rows if r.record_type == "revisit"} == {r.record_id for r in rows if r.record_type == "response"}
