"""Multi-level revenue subtotals: geography rollup and a category x shipper x year cube.

Both pre-aggregate the lines to the finest grain first (per customer, or per category, shipper and
year), so the rollup's row expansion runs on a small table rather than on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money
from ordermart.plans.facts import sales_lines
from ordermart.plans.oracle import MODEL_CTE
from ordermart.plans.products import priced, product_units
from ordermart.sources.model import SalesModel


def revenue_rollup_by_geography(m: SalesModel) -> DataFrame:
    """Revenue and distinct orders by (country, city), by country, and in total, in one result.

    ``level`` is 2 for (country, city) rows, 1 for country subtotals and 0 for the grand total, so
    subtotal rows stay distinguishable from groups whose values are NULL. An order belongs to one
    customer, so per-customer distinct order counts add up exactly to each subtotal.
    """
    per_customer = sales_lines(m).groupBy("customer_id").agg(
        F.sum("revenue").alias("_rev"), F.countDistinct("order_id").alias("_orders"))
    located = per_customer.join(m.customers.select("customer_id", "country", "city"), "customer_id", "left")
    rolled = located.rollup("country", "city").agg(
        F.grouping_id("country", "city").alias("_gid"), money(F.sum("_rev")).alias("revenue"),
        F.sum("_orders").cast("long").alias("orders"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "country", "city", "revenue", "orders")


REVENUE_ROLLUP_BY_GEOGRAPHY_SQL = MODEL_CTE + """
, l AS (SELECT s.order_id, s.revenue, c.country, c.city FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id)
SELECT CAST(CASE grouping(country, city) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level, country, city,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM l GROUP BY ROLLUP (country, city)
"""


def category_shipper_year_cube(m: SalesModel) -> DataFrame:
    """Revenue and units for every combination of category, shipper and year, with all subtotals.

    NULL dimension values are ordinary values; a dimension left out of a subtotal is NULL and its bit
    is set in ``grouping_mask`` (category 4, shipper 2, year 1).
    """
    orders = m.orders.select("order_id", "shipper_id", F.year("new_order_date").alias("year"))
    units = product_units(m, "shipper_id", "year", lines=m.lines.join(orders, "order_id"))
    base = (priced(units, m, "category_id").groupBy("category_id", "shipper_id", "year")
            .agg(F.sum("revenue").alias("_rev"), F.sum("units").alias("_units")))
    cube = base.cube("category_id", "shipper_id", "year").agg(
        F.grouping_id("category_id", "shipper_id", "year").cast("int").alias("grouping_mask"),
        money(F.sum("_rev")).alias("revenue"), F.sum("_units").cast("long").alias("units"))
    return cube.select("grouping_mask", "category_id", "shipper_id", "year", "revenue", "units")


CATEGORY_SHIPPER_YEAR_CUBE_SQL = MODEL_CTE + """
SELECT CAST(grouping(category_id, shipper_id, year(new_order_date)) AS INTEGER) AS grouping_mask,
       category_id, shipper_id, year(new_order_date) AS year,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum(quantity) AS units
FROM sales GROUP BY CUBE (category_id, shipper_id, year(new_order_date))
"""
