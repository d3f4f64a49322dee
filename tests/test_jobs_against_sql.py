"""Every job with a SQL statement returns exactly the statement's rows and columns,
on a regular sample and on a sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from quarry.plans import activity, analytics, customers, relations, retrieval, sales, star, statement, table_work
from quarry.streaming.accounts import read_account_totals
from quarry.streaming.payments import read_payment_status
from tests.oracle import assert_same_rows, duckdb_over

JOBS = {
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
    "json_fields": analytics.webhook_fields,
    "hierarchy_paths": analytics.category_paths,
    "parameterized_query": table_work.accounts_by_segment,
    "export_import": table_work.export_round_trip,
    "bulk_upsert": table_work.apply_account_changes,
    "bulk_delete": table_work.delete_cancelled_orders,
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
    "account_history": customers.account_history,
    "cohort_retention": customers.cohort_retention,
    "daily_funnel": customers.daily_funnel,
    "order_reconciliation": customers.order_reconciliation,
    "product_affinity": customers.product_affinity,
    "sales_fact_load": sales.load_sales_facts,
    "category_revenue_rollup": sales.category_revenue,
    "account_exposure": sales.account_exposure,
    "failed_visits": activity.failed_visits,
    "payment_status_stream": read_payment_status,
    "account_totals_stream": read_account_totals,
}

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sample, name):
    folder, con = sample
    assert_same_rows(JOBS[name](spark, folder), con, statement(name))
