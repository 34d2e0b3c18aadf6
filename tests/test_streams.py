"""Streaming jobs: results equal the batch definitions, and a restart adds nothing."""

from __future__ import annotations

import os

from reviewlens.plans import ingest
from reviewlens.sources.tables import read_table


def _folders(tmp_path, name):
    return str(tmp_path / name / "checkpoint"), str(tmp_path / name / "table")


def _expected_fields(line: str):
    import json
    import math

    try:
        obj = json.loads(line)
    except ValueError:
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    r = obj.get("rating")
    if isinstance(r, (int, float)) and not isinstance(r, bool):
        rating = float(r)
    elif r == "NaN":
        rating = math.nan
    else:
        rating = None
    text = obj.get("text") if isinstance(obj.get("text"), str) else None
    title = obj.get("title") if isinstance(obj.get("title"), str) else None
    return (rating, title, text)


def test_read_reviews_matches_json_module(spark, odd):
    import math

    raw = {r["line_id"]: r["line"] for r in read_table(spark, odd, "review_feed").collect()}
    got = {r["line_id"]: (r["rating"], r["title"], r["text"]) for r in ingest.read_reviews(spark, odd).collect()}
    assert set(got) == set(raw)
    for line_id, line in raw.items():
        want = _expected_fields(line)
        g = got[line_id]
        if want[0] is not None and math.isnan(want[0]):
            assert g[0] is not None and math.isnan(g[0])
        else:
            assert g[0] == want[0], (line_id, line[:80])
        assert g[1:] == want[1:], (line_id, line[:80])


def test_quarantine_reasons_match_json_module(spark, odd, tmp_path):
    from tests.test_features_models import _expected_reason

    raw = {r["line_id"]: r["line"] for r in read_table(spark, odd, "review_feed").collect()}
    got = {r["line_id"]: r["reason"] for r in
           ingest.invalid_feed_lines_to(spark, odd, str(tmp_path / "quarantine")).collect()}
    want = {i: _expected_reason(line) for i, line in raw.items()}
    assert got == {i: r for i, r in want.items() if r is not None}
