"""Runnable jobs: each takes a session and the folder holding the raw Parquet tables, reads them with
declared schemas, derives the sales model and returns the analysis as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the analyses themselves take a
:class:`~ordermart.sources.model.SalesModel`, so they also run on a model read from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import (anomalies, approx, behaviour, customers, employees, geography, graph, history,
                             maintenance, mart, models, orders, products, report, rollups, suppliers, trends)
from ordermart.sources import load
from ordermart.sources.model import load_raw_model
from ordermart.sources.store import input_fingerprint, output_dir, write_once
from ordermart.streaming import orders as streams


def top_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.top_customers_by_country(load_raw_model(spark, tables_dir))


def average_spend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.average_spend_by_city(load_raw_model(spark, tables_dir))


def employee_sales_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_sales_contribution(load_raw_model(spark, tables_dir))


def employee_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_order_size(load_raw_model(spark, tables_dir))


def pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pareto_products(load_raw_model(spark, tables_dir))


def never_ordered_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.never_ordered_products(load_raw_model(spark, tables_dir))


def top_shipper_by_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.top_shipper_by_order_value(load_raw_model(spark, tables_dir))


def order_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_overview(load_raw_model(spark, tables_dir))


def customer_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_top_product(load_raw_model(spark, tables_dir))


def top_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.top_suppliers(load_raw_model(spark, tables_dir))


def category_units_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_units_ordered(load_raw_model(spark, tables_dir))


def multi_category_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.multi_category_order_lines(load_raw_model(spark, tables_dir))


def top_categories_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_categories_by_revenue(load_raw_model(spark, tables_dir))


def customer_spend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend_rank(load_raw_model(spark, tables_dir))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue_trend(load_raw_model(spark, tables_dir))


def product_peak_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_peak_month(load_raw_model(spark, tables_dir))


def customers_above_average_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customers_above_average_order(load_raw_model(spark, tables_dir))


def multi_category_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.multi_category_customers(load_raw_model(spark, tables_dir))


def dormant_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.dormant_suppliers(load_raw_model(spark, tables_dir))


def daily_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.daily_cumulative_sales(load_raw_model(spark, tables_dir))


def category_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_cumulative_sales(load_raw_model(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(load_raw_model(spark, tables_dir))


def consistent_monthly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.consistent_monthly_customers(load_raw_model(spark, tables_dir))


def customer_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value_segments(load_raw_model(spark, tables_dir))


def orders_above_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_above_monthly_average(load_raw_model(spark, tables_dir))


def employee_order_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_order_contribution(load_raw_model(spark, tables_dir))


def employee_average_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_average_order_size(load_raw_model(spark, tables_dir))


def employee_customer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.employee_customer_coverage(load_raw_model(spark, tables_dir))


def pareto_products_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.pareto_products_exact(load_raw_model(spark, tables_dir))


def product_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_scorecard(load_raw_model(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.top_products_per_country(load_raw_model(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_scorecard(load_raw_model(spark, tables_dir))


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_size_distribution(load_raw_model(spark, tables_dir))


def shipper_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.shipper_monthly_share(load_raw_model(spark, tables_dir))


def late_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.late_order_arrivals(load_raw_model(spark, tables_dir))


def product_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_cumulative_sales(load_raw_model(spark, tables_dir))


def country_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.country_monthly_revenue(load_raw_model(spark, tables_dir))


def category_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_year_over_year(load_raw_model(spark, tables_dir))


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.new_vs_returning_revenue(load_raw_model(spark, tables_dir))


def revenue_rollup_by_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.revenue_rollup_by_geography(load_raw_model(spark, tables_dir))


def category_shipper_year_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.category_shipper_year_cube(load_raw_model(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_cohort_retention(load_raw_model(spark, tables_dir))


def customer_order_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_order_intervals(load_raw_model(spark, tables_dir))


def customers_active_every_recent_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customers_active_every_recent_month(load_raw_model(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.customer_360(load_raw_model(spark, tables_dir))


def customer_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keyed customer table under the shared folder and return it."""
    path = write_once(geography.customer_location_keys(load_raw_model(spark, tables_dir)),
                      output_dir(spark, "customer_location_keys", tables_dir),
                      input_fingerprint(spark, tables_dir, ("customers",)))
    return spark.read.parquet(path)


def average_spend_by_city_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.average_spend_by_city_ci(load_raw_model(spark, tables_dir))


def duplicate_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.duplicate_customer_groups(load_raw_model(spark, tables_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(load_raw_model(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(load_raw_model(spark, tables_dir))


def approx_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products_by_units(load_raw_model(spark, tables_dir))


def sampled_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_revenue_by_category(load_raw_model(spark, tables_dir))


def load_sales_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model under the shared folder; one row of counts per raw table."""
    return load.load_sales_model(spark, tables_dir, output_dir(spark, "load_sales_model", tables_dir))


def validate_sales_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.validate_sales_model(spark, tables_dir, output_dir(spark, "validate_sales_model", tables_dir))


def quarantine_bad_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load.quarantine_bad_order_lines(spark, tables_dir,
                                           output_dir(spark, "quarantine_bad_order_lines", tables_dir))


def full_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.full_analysis_report(spark, tables_dir, output_dir(spark, "full_analysis_report", tables_dir))


def stream_order_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_order_upserts(spark, tables_dir, output_dir(spark, "stream_order_upserts", tables_dir))


def stream_daily_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_daily_order_counts(spark, tables_dir, output_dir(spark, "stream_daily_order_counts", tables_dir))


def stream_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_late_orders(spark, tables_dir, output_dir(spark, "stream_late_orders", tables_dir))


def stream_hourly_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_hourly_load_volume(spark, tables_dir, output_dir(spark, "stream_hourly_load_volume", tables_dir))


def stream_revenue_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_revenue_by_order_date(spark, tables_dir, output_dir(spark, "stream_revenue_by_order_date", tables_dir))


def merge_order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.merge_order_corrections(spark, tables_dir, output_dir(spark, "merge_order_corrections", tables_dir),
                           backfill=True)


def incremental_monthly_revenue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.incremental_monthly_revenue_refresh(spark, tables_dir, output_dir(spark, "incremental_monthly_revenue_refresh", tables_dir),
                           backfill=True)


def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_kmeans_segments(load_raw_model(spark, tables_dir))


def customer_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_churn_model(load_raw_model(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.product_recommendations(load_raw_model(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(load_raw_model(spark, tables_dir))


def product_copurchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.product_copurchase_rank(load_raw_model(spark, tables_dir))


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table under the shared folder and return it."""
    path = write_once(history.order_version_history(load_raw_model(spark, tables_dir)),
                      output_dir(spark, "order_version_history", tables_dir),
                      input_fingerprint(spark, tables_dir, ("order_headers",)))
    return spark.read.parquet(path)


def monthly_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_close_restatement(load_raw_model(spark, tables_dir))


def daily_revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.daily_revenue_anomalies(load_raw_model(spark, tables_dir))


def build_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide sales table under the shared folder and return its columns without the folders' own."""
    return mart.build_sales_mart(spark, tables_dir, output_dir(spark, "build_sales_mart", tables_dir)).select(*mart.COLUMNS)
