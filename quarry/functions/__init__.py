"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from quarry.functions.money import exact_net_amount
from quarry.functions.text import normalized_label
from quarry.functions.time import days_between, hours_between, micros_between

__all__ = ["exact_net_amount", "normalized_label", "micros_between", "hours_between",
           "days_between"]
