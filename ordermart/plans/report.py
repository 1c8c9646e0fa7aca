"""The full sales analysis report: every core analysis written to its own output, resumable.

The raw tables are turned into the model once (written, so the dedup of order versions and lines is
paid once rather than by each analysis), then each analysis reads the written model and writes its
result write-once. A stop part way followed by a rerun finds the committed outputs, writes only the
missing ones, and never doubles a finished one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import customers, employees, orders, products, suppliers, trends
from ordermart.sources.load import load_sales_model, read_model
from ordermart.sources.model import SalesModel
from ordermart.sources.store import input_fingerprint, write_once
from ordermart.sources.tables import TABLE_NAMES

ANALYSES: dict[str, Callable[[SalesModel], DataFrame]] = {
    "top_customers_by_country": customers.top_customers_by_country,
    "average_spend_by_city": customers.average_spend_by_city,
    "employee_sales_contribution": employees.employee_sales_contribution,
    "employee_order_size": employees.employee_order_size,
    "pareto_products": products.pareto_products,
    "never_ordered_products": products.never_ordered_products,
    "top_shipper_by_order_value": orders.top_shipper_by_order_value,
    "order_overview": orders.order_overview,
    "customer_top_product": customers.customer_top_product,
    "top_suppliers": suppliers.top_suppliers,
    "category_units_ordered": products.category_units_ordered,
    "multi_category_order_lines": orders.multi_category_order_lines,
    "top_categories_by_revenue": products.top_categories_by_revenue,
    "customer_spend_rank": customers.customer_spend_rank,
    "monthly_revenue_trend": trends.monthly_revenue_trend,
    "product_peak_month": products.product_peak_month,
    "customers_above_average_order": customers.customers_above_average_order,
    "multi_category_customers": customers.multi_category_customers,
    "dormant_suppliers": suppliers.dormant_suppliers,
    "daily_cumulative_sales": trends.daily_cumulative_sales,
    "category_cumulative_sales": trends.category_cumulative_sales,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "consistent_monthly_customers": customers.consistent_monthly_customers,
    "customer_value_segments": customers.customer_value_segments,
    "orders_above_monthly_average": orders.orders_above_monthly_average,
}


def full_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str,
                         only: list[str] | None = None) -> DataFrame:
    """Run the core analyses (all, or ``only`` these) and write each to ``<out_dir>/results/<name>``.

    Returns analysis_name and row_count, the number of rows of each committed output.
    """
    load_sales_model(spark, tables_dir, f"{out_dir}/model")
    source = input_fingerprint(spark, tables_dir, TABLE_NAMES)
    model = read_model(spark, f"{out_dir}/model", source)
    rows = []
    for name, analysis in ANALYSES.items():
        if only is not None and name not in only:
            continue
        path = write_once(analysis(model), f"{out_dir}/results/{name}", source)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "analysis_name string, row_count bigint")
