"""Account totals don't depend on the order of files, batch sizes or restarts, and are right after
every batch."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from quarry.sources import schemas
from quarry.streaming import accounts


def _expected(orders, cancels):
    gone, out = {c for c, in cancels}, {}
    for order, account, _, _, total, at, _ in orders:
        n, money, last, lost = out.get(account, (0, Decimal(0), None, 0))
        if order in gone:
            out[account] = n, money, last, lost + 1
        else:
            out[account] = n + 1, money + (total or 0), max(at, last or at), lost
    return out


def test_totals_after_every_batch(spark, monkeypatch):
    monkeypatch.setattr(accounts, "FULL_EVERY", 2)
    rng, day = random.Random(8), dt.datetime(2024, 1, 1)
    orders = [(k, rng.choice([1, 1, 2, 3, None]), None, None, rng.choice([None, Decimal("3.25"), Decimal("-1.10")]),
               day + dt.timedelta(days=rng.randint(0, 9)), day) for k in range(40)] + [(77, 9, None, None, None, day, day)]
    cancels = [(rng.randint(0, 45),) for _ in range(25)] + [(None,), (77,), (77,)]
    root = tempfile.mkdtemp(prefix="quarry-totals-")
    os.makedirs(f"{root}/orders")
    os.makedirs(f"{root}/cancels")
    read_orders, read_cancels = [], []
    # Cancellations arrive before, with and after their orders; the stream restarts every time.
    steps = [(orders[:15], cancels[:9]), ([], cancels[9:]), (orders[15:30], []), (orders[30:], cancels[:3])]
    for batch, (new_orders, new_cancels) in enumerate(steps):
        for name, rows, schema in (("orders", new_orders, schemas.ORDER_HEADERS), ("cancels", new_cancels, "order_id long")):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        read_orders += new_orders
        read_cancels += new_cancels
        accounts.start_account_totals_stream(spark, f"{root}/orders", f"{root}/cancels", f"{root}/out").awaitTermination()
        got = {r.account_id: tuple(r)[1:] for r in accounts.totals_after(spark, f"{root}/out", batch).collect()}
        assert got == _expected(read_orders, read_cancels)
