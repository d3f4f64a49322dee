"""Physical-plan properties that matter at scale, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from quarry.plans import analytics, relations, retrieval, star, table_work

READ_ONLY_JOBS = {
    "revenue_by_region_year": star.revenue_by_region_year,
    "scan_project": retrieval.line_net_amounts,
    "filter_rows": retrieval.urgent_orders_2024,
    "join_inner": retrieval.lines_with_owner,
    "join_outer": retrieval.line_counts_per_order,
    "join_semi": retrieval.orders_with_returns,
    "join_anti": retrieval.orders_without_lines,
    "group_aggregate": retrieval.product_volume,
    "distinct_rows": retrieval.unique_lines,
    "top_k": retrieval.largest_orders,
    "set_operations": retrieval.buyers_2024_vs_2025,
    "derive_columns": retrieval.order_calendar,
    "rank_per_group": analytics.top_orders_per_account,
    "running_aggregate": analytics.account_spend,
    "neighbor_delta": analytics.order_gaps,
    "compare_to_group": analytics.lines_above_sku_mean,
    "subtotals": analytics.order_subtotals,
    "pivot_unpivot": analytics.priority_counts,
    "percentiles": analytics.quantity_percentiles,
    "percentiles_approx": analytics.price_percentiles,
    "json_fields": analytics.webhook_fields,
    "parameterized_query": table_work.accounts_by_segment,
    "check_constraints": relations.order_rule_violations,
    "nest_children": relations.orders_with_lines,
    "flatten_children": relations.order_lines_flattened,
    "order_sessions": analytics.order_sessions,
    "late_ingestion_report": retrieval.late_ingestion_report,
    "priority_counts_long": analytics.priority_counts_long,
    "event_type_counts": analytics.event_type_counts,
    "events_by_prop_k": analytics.events_by_prop_k,
    "payload_quality_by_source": analytics.payload_quality_by_source,
    "account_directory": retrieval.account_directory,
    "dormant_accounts": retrieval.dormant_accounts,
    "fulfilment_times": analytics.fulfilment_times,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_python_udf_or_cartesian_product(spark, folder, name):
    text = plan_text(READ_ONLY_JOBS[name](spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_time_range_reaches_the_scan(spark, folder):
    text = plan_text(retrieval.urgent_orders_2024(spark, folder))
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in text


def test_projection_prunes_columns(spark, folder):
    text = plan_text(retrieval.line_net_amounts(spark, folder))
    schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "line_status" not in schema and "shipped_at" not in schema


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    text = plan_text(analytics.top_orders_per_account(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_hot_groups_are_split_into_chunks(spark, folder):
    from quarry.functions.time import MICROS_PER_DAY
    from quarry.operators import windows
    h = (spark.read.parquet(os.path.join(folder, "order_headers.parquet"))
         .filter("account_id IS NOT NULL"))
    # With a small row budget the busiest accounts are hot: rows shuffle by
    # (account, chunk) and only per-chunk summaries by account.
    small = windows.running_totals(h, "account_id", "order_ts", "order_id", "total",
                                   7 * MICROS_PER_DAY, rows_per_task=50)
    assert re.search(r"hashpartitioning\(account_id#\d+L, _q_chunk#\d+L", plan_text(small))
    # With the default budget no account is hot and each keeps one window partition.
    plain = windows.neighbors(h, "account_id", "order_ts", "order_id")
    text = plan_text(plain)
    assert "_q_chunk" not in text
    assert re.search(r"hashpartitioning\(account_id#\d+L, \d+\)", text)
