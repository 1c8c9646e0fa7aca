"""Shared inputs of the analyses: order lines priced, joined to their orders, and the anchor date.

* priced lines = distinct lines inner-joined to products, with ``revenue = quantity * price``.
* sales lines = priced lines inner-joined to the current orders.
* dated lines = priced lines left-joined to the current orders (an orphan line gets NULL order
  columns, hence a NULL date).
* customer-product revenue = sales lines summed per (order customer, product) before pricing, for
  analyses that only need a customer's spend: the product join then sees one row per buyer and
  product instead of one per line.

Only the columns an analysis selects are read: Catalyst prunes the rest down to the Parquet scans.
Joins on product_id and order_id are left to the planner: both tables grow with the data, product 1
sits on about a tenth of all lines, and adaptive execution splits such skewed partitions or turns a
small side into a broadcast from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import revenue
from ordermart.sources.model import SalesModel

PRODUCT_COLUMNS = ("product_id", "product_name", "supplier_id", "category_id", "price")
ORDER_COLUMNS = ("order_id", "customer_id", "employee_id", "shipper_id", "new_order_date")


def priced_lines(m: SalesModel) -> DataFrame:
    products = m.products.select(*PRODUCT_COLUMNS)
    return (m.lines.join(products, "product_id")
            .withColumn("revenue", revenue("quantity", "price")))


def sales_lines(m: SalesModel) -> DataFrame:
    orders = m.orders.select(*ORDER_COLUMNS)
    products = m.products.select(*PRODUCT_COLUMNS)
    return (m.lines.join(orders, "order_id").join(products, "product_id")
            .withColumn("revenue", revenue("quantity", "price")))


def dated_lines(m: SalesModel) -> DataFrame:
    orders = m.orders.select(*ORDER_COLUMNS)
    products = m.products.select(*PRODUCT_COLUMNS)
    return (m.lines.join(products, "product_id").join(orders, "order_id", "left")
            .withColumn("revenue", revenue("quantity", "price")))


def customer_product_revenue(m: SalesModel, *product_columns: str) -> DataFrame:
    """Units and exact revenue per (order customer_id, product) over sales lines.

    Lines meet their orders, are summed per (customer, product) (a shuffle on both keys, so neither a
    large account nor a best-selling product concentrates in one task) and are priced at that grain:
    revenue = price * units, exactly the sum of the line revenues. NULL customer ids are one group.
    """
    orders = m.orders.select("order_id", "customer_id")
    units = (m.lines.join(orders, "order_id").groupBy("customer_id", "product_id")
             .agg(F.sum("quantity").alias("units")))
    products = m.products.select("product_id", "price", *product_columns)
    return units.join(products, "product_id").withColumn("revenue", F.col("units") * F.col("price"))


def anchor_date(m: SalesModel) -> Column:
    """The latest order date of all current orders, as a scalar subquery (computed once)."""
    return m.orders.agg(F.max("new_order_date")).scalar()


def full_name(first: str, second: str) -> Column:
    """``first`` + space + ``second``; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(second))
