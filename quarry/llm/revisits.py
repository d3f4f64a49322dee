"""Completing "not modified" captures of a web archive.

A crawler that asks for a page it already holds may be told that it has not changed; the
archive then stores a *revisit* without a body.  ``resolve`` gives every revisit the full
response it stands for: the latest earlier one of the same canonical URL, provided the
validators (payload digest, entity tag or modification date) agree.  Its headers are those
of that response, updated with the few that a "not modified" answer may change.

The search is an as-of join.  To keep a URL that holds a large part of all captures from
ending in one task, each URL is cut into time spans of ``span_seconds``.  Within a span a window
finds the latest response; across spans only the last response of each is passed on.

Defined results: captures without URL or time stay unresolved, as do revisits without an
earlier response; of several responses at one time the largest id counts; a response at
the very time of the revisit isn't earlier; repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "304 Not Modified" answer sends to update a stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
# Query parameters that only track where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: no scheme, fragment, default port, ``www.``,
    tracking parameters or final slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    rest = F.regexp_replace(rest, rf"(?i)([?&]){TRACKING}=[^&]*", "$1")
    rest = F.regexp_replace(F.regexp_replace(rest, r"([?&])&+", "$1"), r"[?&]+$", "")
    return F.concat(host, F.regexp_replace(rest, r"/$", ""))


def _tag(headers: Column, name: str) -> Column:
    return F.regexp_replace(headers[name], r"^W/", "")


def resolve(captures: DataFrame, *, span_seconds: int = 3600) -> DataFrame:
    """``captures`` needs ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``status``, ``headers`` (map with names in lower case) and ``digest``.

    Returns every revisit with ``canonical_url``, ``response_id`` (null if unresolved),
    ``outcome`` (``resolved``, ``no earlier response`` or ``changed``) and merged
    ``headers``.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), at.alias("at"), "kind",
        "status", "headers", "digest",
        F.floor(at / (span_seconds * 1_000_000)).alias("span"))
    is_full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("at").isNotNull()
    response = F.when(is_full, F.struct("record_id", "at", "headers", "digest"))
    order = F.when(is_full, F.struct("at", "record_id"))
    here = (Window.partitionBy("canonical_url", "span").orderBy("at")
            .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("near", F.max_by(response, order).over(here))
    ends = (rows.filter(is_full).groupBy("canonical_url", "span")
            .agg(F.max_by(response, order).alias("last")))
    spans = rows.select("canonical_url", "span").distinct().join(ends, ["canonical_url", "span"], "left")
    before = Window.partitionBy("canonical_url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("canonical_url", "span", F.last("last", ignorenulls=True).over(before).alias("far"))
    found = (rows.filter("kind = 'revisit'").join(carried, ["canonical_url", "span"], "left")
             .withColumn("found", F.coalesce("near", "far")))
    own, old = F.col("headers"), F.col("found.headers")
    agree = F.coalesce(F.col("digest") == F.col("found.digest"), _tag(own, "etag") == _tag(old, "etag"),
                       own["last-modified"] == old["last-modified"], F.lit(False))
    outcome = (F.when(F.col("found").isNull(), "no earlier response")
               .when(agree, "resolved").otherwise("changed"))
    updates = F.map_filter(own, lambda k, v: k.isin(UPDATED_HEADERS))
    kept = F.map_filter(old, lambda k, v: ~F.coalesce(F.map_contains_key(updates, k), F.lit(False)))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", F.when(resolved, F.col("found.record_id")).alias("response_id"),
        "outcome", F.when(resolved, F.map_concat(kept, F.coalesce(updates, F.create_map()))).otherwise(own)
        .alias("headers"))
