"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NET_AMOUNT_TYPE = DecimalType(38, 4)


def exact_net_amount(qty: str | Column, unit_price: str | Column,
                     discount: str | Column) -> Column:
    """qty * unit_price * (1 - discount) in exact decimal arithmetic, as decimal(38,4).

    Null when any factor is null.  Integer quantities are widened to decimals first,
    so no step rounds.
    """
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    return (q.cast(DecimalType(10, 0)) * p * (F.lit(1) - d)).cast(NET_AMOUNT_TYPE)
