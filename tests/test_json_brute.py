"""JSON-reading jobs against Python's JSON parser, line by line."""

from __future__ import annotations

import json
import os

import pandas as pd

from clickguard.plans import quality


def _strip(text: str) -> str:
    lo, hi = 0, len(text)
    while lo < hi and ord(text[lo]) <= 32:
        lo += 1
    while hi > lo and ord(text[hi - 1]) <= 32:
        hi -= 1
    return text[lo:hi]


def _strict(text: str):
    """(judged, ok, fields): judged is False where Python's parser cannot decide
    (single-quoted strings are valid here but not for Python's parser)."""
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return ("'" not in text, False, (None, None, None, None))
    if not isinstance(obj, dict):
        return (True, False, (None, None, None, None))

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    def string(v):
        return v if isinstance(v, str) else None

    return (True, True, (integer(obj.get("unix_time")), integer(obj.get("category_id")),
                         string(obj.get("ip")), string(obj.get("event"))))


def test_log_line_reasons_match_python(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "log_lines.parquet"))
    got = quality.log_line_quarantine(spark, sf001).toPandas().set_index(["file_name", "line_no"])
    for row in lines.itertuples():
        text = _strip(row.line)
        judged, ok, (t, c, ip, ev) = _strict(text) if text else (True, False, (None,) * 4)
        if not judged:
            continue
        if text == "":
            want = "blank"
        elif not ok:
            want = "not_json"
        elif ev not in ("click", "view"):
            want = "bad_event"
        elif ip is None:
            want = "no_ip"
        elif t is None:
            want = "no_time"
        else:
            want = None
        have = got.loc[(row.file_name, row.line_no), "reason"]
        assert (None if pd.isna(have) else have) == want, (text, have, want)
