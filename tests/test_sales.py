"""Repeated loads add nothing, every used line is loaded or rejected, and late data is caught up."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import sales


def test_loading_again_and_later(spark, data_root):
    folder = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="quarry-sales-")
    names = ("order_lines", "order_headers", "accounts", "account_updates")
    for month, part in (("early", F.col("order_id") % 3 > 0), ("all", F.lit(True))):
        os.makedirs(f"{root}/{month}")
        for name in names:
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            rows = rows.filter(part) if name == "order_headers" else rows
            rows.write.parquet(f"{root}/{month}/{name}.parquet")
    count = lambda name: spark.read.parquet(f"{root}/out/{name}").count()
    sales.load_sales_facts(spark, f"{root}/early", f"{root}/out")
    facts, rejected = count("facts"), count("rejected")
    used = sales.latest_lines(spark, folder).count()
    assert facts + rejected == used and rejected > used / 4
    sales.load_sales_facts(spark, f"{root}/early", f"{root}/out")
    assert (count("facts"), count("rejected")) == (facts, rejected)
    # lines whose orders came later are loaded then, and the table equals a single load of all
    caught_up = sales.load_sales_facts(spark, f"{root}/all", f"{root}/out")
    assert sorted(caught_up.collect()) == sorted(sales.load_sales_facts(spark, folder).collect())
    reasons = {r.reason for r in spark.read.parquet(f"{root}/out/rejected").select("reason").distinct().collect()}
    assert reasons == {"no_order", "no_account", "no_amount"}


LINES = "line_id long, order_id long, line_no int, sku string, qty int, unit_price decimal(12,2), discount decimal(4,2)"
HEADERS = "order_id long, account_id long, order_ts timestamp_ntz"
DETAILS = "name string, nation_key int, balance decimal(12,2), segment string"
DAY = [dt.datetime(2024, 1, day) for day in range(1, 10)]


def _folder(spark, lines, headers, accounts=(), updates=()):
    root = tempfile.mkdtemp(prefix="quarry-sales-")
    for name, rows, schema in (
            ("order_lines", [(*line, Decimal(2), Decimal(0)) for line in lines], LINES), ("order_headers", headers, HEADERS),
            ("accounts", accounts, f"account_id long, updated_at timestamp_ntz, {DETAILS}"),
            ("account_updates", updates, f"change_id long, account_id long, changed_at timestamp_ntz, {DETAILS}")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_load_is_returned_as_written(spark):
    headers, accounts = [(1, 7, DAY[1]), (None, 7, DAY[1])], [(7, DAY[0], "a", 1, None, "x")]
    old = [(1, 1, 1, "p", 1), (2, 1, 1, "q", 1), (2, 1, 1, "q", 1), (3, 1, 2, None, 1), (4, None, 1, "r", 1), (5, 1, None, "s", 1),
           (6, 1, 3, "t", None)]
    out = f"{tempfile.mkdtemp(prefix='quarry-sales-')}/out"
    first = sales.load_sales_facts(spark, _folder(spark, old, headers, accounts), out)
    assert "Exchange" not in _plan(first)
    got = lambda facts: sorted((r.line_id, r.sku, r.net_amount) for r in facts.collect())
    assert got(first) == [(2, "q", 2), (3, None, 2), (5, "s", 2)]
    # a later load brings newer versions, also of the line without a number, and one that can't be loaded
    new = [*old, (8, 1, 1, "q", 3), (9, 1, None, "s", 4), (10, 1, 2, "u", None)]
    later = sales.load_sales_facts(spark, _folder(spark, new, headers, accounts), out)
    assert got(later) == [(3, None, 2), (8, "q", 6), (9, "s", 8)]
    assert spark.read.parquet(f"{out}/facts").count() == 5


def test_owner_details_of_many_orders_at_once(spark):
    headers = [(k, 7, DAY[4]) for k in range(50)] + [(60, 7, DAY[0]), (61, 7, DAY[6]), (62, None, DAY[4]), (63, 9, DAY[4]),
                                                    (64, 8, DAY[4])]
    accounts = [(7, DAY[1], "a", 1, None, "x"), (8, DAY[1], "b", None, None, None)]
    folder = _folder(spark, [(o[0], o[0], 1, "p", 1) for o in headers], headers, accounts,
                     [(1, 7, DAY[4], "a", 2, None, None), (2, None, DAY[4], "a", 3, None, "z")])
    lines = sales.sales_lines(spark, folder)
    # the order times meet the periods in one shuffle, in which equal times become one
    assert len(re.findall(r"Exchange hashpartitioning\(account_id#\d+L?, at#", _plan(lines))) == 1
    got = {r.order_id: (r.segment, r.nation_key, r.reason) for r in lines.collect()}
    assert got == {**{k: (None, 2, None) for k in range(50)}, 60: ("x", 1, None), 61: (None, 2, None),
                   62: (None, None, "no_account"), 63: (None, None, "no_account"), 64: (None, None, None)}
