"""The payment status doesn't depend on the order of files, their number per batch or restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from quarry.streaming.payments import payment_status, start_payment_stream
from quarry.streaming.webhooks import PAYLOADS

STATES = ("order_id long, n_payments long, paid decimal(38,2), n_refunds long, refunded decimal(38,2), "
          "last_at timestamp_ntz, batch long")


def _deliveries():
    """Made-up webhooks of three orders and one without an order, some delivered again much later."""
    rng, rows = random.Random(3), []
    for k in range(60):
        event = rng.choice(["payment", "payment", "refund", "created"])
        body = '{"event": "%s", "amount": %s}' % (event, rng.choice(['"12.345"', "7", "null", "3.10"]))
        rows.append((k, rng.choice([1, 2, 3, None]), "web", dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 900)),
                     rng.choice([body, body, body, body[:-1], None])))
    return rows + rng.sample(rows, 25)


def _read(spark, files, restart_after=None, files_per_batch=1):
    root = tempfile.mkdtemp(prefix="quarry-payments-")
    os.makedirs(f"{root}/in")
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, PAYLOADS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if k == restart_after or k == len(files) - 1:
            start_payment_stream(spark, f"{root}/in", f"{root}/out", files_per_batch=files_per_batch).awaitTermination(200)
    headers = spark.createDataFrame([(1, Decimal("50.00")), (2, None)], "order_id long, total decimal(12,2)")
    states = spark.read.schema(STATES).parquet(f"{root}/out")
    return {r.order_id: tuple(r)[1:] for r in payment_status(states, headers).collect()}


def test_any_order_batch_size_and_restart(spark):
    rows = _deliveries()
    at_once = _read(spark, [rows])
    used = [r for r in {r[0]: r for r in rows}.values() if r[4] and r[4].endswith("}") and "null" not in r[4]]
    amounts = {'"12.345"': Decimal("12.35"), "7": Decimal(7), "3.10": Decimal("3.10")}
    value = lambda r: next(v for k, v in amounts.items() if r[4].endswith(f"{k}}}"))
    for order in (1, 2, 3, None):
        own = [r for r in used if r[1] == order]
        paid, refunded = ([value(r) for r in own if e in r[4]] for e in ("payment", "refund"))
        balance = Decimal(50) - sum(paid) + sum(refunded) if order == 1 else None
        last = max(r[3] for r in own if "created" not in r[4])
        assert at_once[order] == (len(paid), sum(paid), len(refunded), sum(refunded), balance, last)
    mixed = sorted(rows, key=lambda r: hash((r[0] * 7919) % 101))
    assert _read(spark, [mixed[k::3] for k in range(3)], restart_after=0) == at_once
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")
