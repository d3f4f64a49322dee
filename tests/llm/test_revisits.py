"""Revisits get the latest earlier response of their page, whatever the time spans."""

from datetime import datetime, timedelta

import pytest

from quarry.llm import revisits

START = datetime(2024, 1, 1)
SCHEMA = ("record_id long, url string, captured_at timestamp, kind string, status int, "
          "headers map<string,string>, digest string")


def _row(k, url, hours, kind, status=200, digest=None, **headers):
    at = None if hours is None else START + timedelta(hours=hours)
    return k, url, at, kind, status, {h.replace("_", "-"): v for h, v in headers.items()} or None, digest


@pytest.mark.parametrize("span", [600, 3600, 10 ** 9])
def test_resolution(spark, span):
    rows = [
        _row(1, "http://www.Site.example/a/?utm_source=x", 0, "response", etag='W/"1"', server="s", date="d1"),
        _row(2, "https://site.example/a#top", 5, "revisit", 304, etag='"1"', date="d2", server="other"),
        _row(3, "https://site.example/a", 6, "response", etag='"2"', date="d3"),
        _row(4, "https://site.example/a", 6, "response", 404, etag='"9"'),
        _row(5, "https://site.example/a", 6, "revisit", 304, etag='"1"'),  # same time as 3: 1 counts
        _row(6, "https://site.example/a", 7.1, "revisit", 304, etag='"1"'),
        _row(7, "https://site.example/b", 1, "revisit", 304, etag='"1"'),
        _row(8, None, 1, "revisit", 304), _row(9, "https://site.example/a", None, "revisit", 304),
        _row(10, "https://site.example/a", 8, "revisit", 304),
    ]
    out = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(rows, SCHEMA), span_seconds=span).collect()}
    assert {k: (r.response_id, r.outcome) for k, r in out.items()} == {
        2: (1, "resolved"), 5: (1, "resolved"), 6: (None, "changed"), 10: (None, "changed"),
        **{k: (None, "no earlier response") for k in (7, 8, 9)}}
    assert out[2].headers == {"etag": '"1"', "date": "d2", "server": "s"}
    assert revisits.resolve(spark.createDataFrame([], SCHEMA)).count() == 0
