"""Only exactly one JSON object decodes, and members of another JSON type are null."""

from __future__ import annotations

import pytest
from tierflow.sources.topic import decode_topic

# Made-up record values, deliberately corrupted: value, athlete_id and pos as decoded, reason for quarantine.
CASES = [
    (b'{"athlete_id": 1, "pos": "=3"}', 1, "=3", None),
    (b'{"athlete_id": 1, "pos": {"a": 1}}', 1, None, None),
    (b'{"athlete_id": 1, "pos": [1, 2]}', 1, None, None),
    (b'{"athlete_id": 1, "pos": "[1, 2]"}', 1, "[1, 2]", None),
    (b'{"athlete_id": 1, "pos": 7}', 1, "7", None),
    (b'{"athlete_id": 1, "pos": 1.50}', 1, "1.50", None),
    (b'{"athlete_id": 1, "athlete": "a \\"7\\" 2.50, \\"pos\\": 3.10", "pos" : -0.10e+2 }', 1, "-0.10e+2", None),
    (b'{"athlete_id": 1, "pos": "1.50"}', 1, "1.50", None),
    (b'{"athlete_id": 1, "pos": 1e3}', 1, "1e3", None),
    (b'{"athlete_id": 1, "pos": 12345678901234567890123}', 1, "12345678901234567890123", None),
    (b'{"athlete_id": 1, "pos": true}', 1, "true", None),
    (b'{"athlete_id": "1", "pos": "1"}', None, "1", "missing_athlete_id"),
    (b'{"athlete_id": 1} junk', None, None, "malformed"),
    (b'{"athlete_id": 1}{"athlete_id": 2}', None, None, "malformed"),
    (b'{"athlete_id": 1},{"athlete_id": 2}', None, None, "malformed"),
    (b"{'athlete_id': 1}", None, None, "malformed"),
    (b'{"athlete_id": 1, "pos": "\xff"}', None, None, "malformed"),
    (b'[{"athlete_id": 1}]', None, None, "malformed"),
    (b"null", None, None, "malformed"),
    (b"", None, None, "malformed"),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(0, i, None, bytearray(c[0])) for i, c in enumerate(CASES)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_members_decode_by_their_type(topic):
    got = [(r.athlete_id, r.pos) for r in decode_topic(topic).orderBy("offset").collect()]
    assert got == [c[1:3] for c in CASES]
