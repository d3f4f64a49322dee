"""Every job by name, for running jobs from the command line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (activity, analytics, corpus, customers, products, relations, retrieval, sales, star,
                          table_work)
from quarry.streaming import accounts, payments

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "revenue_by_region_year": star.revenue_by_region_year,
    "line_net_amounts": retrieval.line_net_amounts,
    "urgent_orders_2024": retrieval.urgent_orders_2024,
    "lines_with_owner": retrieval.lines_with_owner,
    "line_counts_per_order": retrieval.line_counts_per_order,
    "orders_with_returns": retrieval.orders_with_returns,
    "orders_without_lines": retrieval.orders_without_lines,
    "product_volume": retrieval.product_volume,
    "unique_lines": retrieval.unique_lines,
    "largest_orders": retrieval.largest_orders,
    "buyers_2024_vs_2025": retrieval.buyers_2024_vs_2025,
    "order_calendar": retrieval.order_calendar,
    "late_ingestion_report": retrieval.late_ingestion_report,
    "account_directory": retrieval.account_directory,
    "dormant_accounts": retrieval.dormant_accounts,
    "top_orders_per_account": analytics.top_orders_per_account,
    "account_spend": analytics.account_spend,
    "order_gaps": analytics.order_gaps,
    "order_sessions": analytics.order_sessions,
    "lines_above_sku_mean": analytics.lines_above_sku_mean,
    "order_subtotals": analytics.order_subtotals,
    "priority_counts": analytics.priority_counts,
    "priority_counts_long": analytics.priority_counts_long,
    "event_type_counts": analytics.event_type_counts,
    "events_by_prop_k": analytics.events_by_prop_k,
    "quantity_percentiles": analytics.quantity_percentiles,
    "fulfilment_times": analytics.fulfilment_times,
    "price_percentiles": analytics.price_percentiles,
    "webhook_fields": analytics.webhook_fields,
    "payload_quality_by_source": analytics.payload_quality_by_source,
    "category_paths": analytics.category_paths,
    "accounts_by_segment": table_work.accounts_by_segment,
    "export_round_trip": table_work.export_round_trip,
    "apply_account_changes": table_work.apply_account_changes,
    "delete_cancelled_orders": table_work.delete_cancelled_orders,
    "order_rule_violations": relations.order_rule_violations,
    "orders_with_lines": relations.orders_with_lines,
    "order_lines_flattened": relations.order_lines_flattened,
    "account_history": customers.account_history,
    "cohort_retention": customers.cohort_retention,
    "daily_funnel": customers.daily_funnel,
    "order_reconciliation": customers.order_reconciliation,
    "product_affinity": customers.product_affinity,
    "customer_groups": customers.customer_groups,
    "demand_forecast": products.demand_forecast,
    "product_rank": products.product_rank,
    "read_account_totals": accounts.read_account_totals,
    "read_payment_status": payments.read_payment_status,
    "load_sales_facts": sales.load_sales_facts,
    "category_revenue": sales.category_revenue,
    "account_exposure": sales.account_exposure,
    "active_users": activity.active_users,
    "failed_visits": activity.failed_visits,
    "benchmark_passages": corpus.benchmark_passages,
}
