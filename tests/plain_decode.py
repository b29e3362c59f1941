"""A plain-Python reading of topic records, written from the record rules, to check Spark against."""

from __future__ import annotations

import json
import math
import re

TEXT = ["edition", "country_noc", "sport", "event", "athlete", "pos", "medal"]
IDS = ["edition_id", "result_id", "athlete_id"]
FIELDS = ["edition", "edition_id", "country_noc", "sport", "event", "result_id", "athlete", "athlete_id",
          "pos", "medal", "isTeamSport"]

STRICT = re.compile(r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$")


def decode(value: bytes | None) -> dict | None:
    """Decoded members, or None when the value is not exactly one JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in IDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
            out[f] = v if ok else None
        elif f == "isTeamSport":
            out[f] = v if isinstance(v, bool) else None
        else:
            out[f] = v if isinstance(v, str) or v is None else None if isinstance(v, (dict, list)) else _text(v)
    return out


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def strict(text):
    if text is None or not STRICT.match(text):
        return None
    t = text.strip()
    if t == "NaN":
        return math.nan
    return float(t)
