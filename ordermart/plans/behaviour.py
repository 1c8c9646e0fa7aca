"""Customer behaviour over time: cohorts, ordering rhythm, recent regularity and 360 profiles.

Per-customer windows (gaps between order days) run on one row per (customer, day), so even the
largest account's partition is bounded by the number of calendar days, not by its order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import month_index, month_start
from ordermart.functions.money import money
from ordermart.plans.facts import anchor_date
from ordermart.plans.oracle import MODEL_CTE
from ordermart.sources.model import SalesModel

COHORT_START = "2019-01-01"


def customer_cohort_retention(m: SalesModel, start: str = COHORT_START) -> DataFrame:
    """For each first-order-month cohort, how many of its customers order in each later month.

    Orders with a customer and a date on or after ``start`` take part (unknown customer ids count).
    ``months_since`` is whole calendar months from the cohort month; retention is active customers
    over cohort size.
    """
    active = (m.orders.where(F.col("customer_id").isNotNull() & (F.col("new_order_date") >= F.lit(start).cast("date")))
              .select("customer_id", month_start(F.col("new_order_date")).alias("_month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (month_index(F.col("_month")) - month_index(F.col("cohort_month"))).cast("int")
    counts = (active.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = MODEL_CTE + """
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', new_order_date) AS DATE) AS m FROM cur_orders
        WHERE customer_id IS NOT NULL AND new_order_date >= DATE '2019-01-01'),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (SELECT f.cohort_month, CAST((year(a.m) * 12 + month(a.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
             AS months_since, count(*) AS active_customers
      FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY ALL)
SELECT c.cohort_month, c.months_since, s.cohort_size, c.active_customers,
       c.active_customers / s.cohort_size AS retention
FROM c JOIN s ON c.cohort_month = s.cohort_month
"""


def customer_order_intervals(m: SalesModel) -> DataFrame:
    """Per customer: distinct order days, mean and longest gap in days between consecutive days.

    The mean gap telescopes to (last - first) / (days - 1); the longest needs the previous day, a
    window over the customer's distinct days. NULL gaps with a single day.
    """
    days = (m.orders.where(F.col("customer_id").isNotNull() & F.col("new_order_date").isNotNull())
            .select("customer_id", F.col("new_order_date").alias("d")).distinct())
    gap = F.datediff(F.col("d"), F.lag("d").over(Window.partitionBy("customer_id").orderBy("d")))
    per = days.withColumn("_gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("d").alias("_first"), F.max("d").alias("_last"),
        F.max("_gap").alias("max_gap_days"))
    mean = F.when(F.col("order_days") > 1,
                  F.datediff("_last", "_first").cast("double") / (F.col("order_days") - 1))
    return per.select("customer_id", "order_days", mean.alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int"))


CUSTOMER_ORDER_INTERVALS_SQL = MODEL_CTE + """
, d AS (SELECT DISTINCT customer_id, new_order_date AS d FROM cur_orders WHERE customer_id IS NOT NULL AND new_order_date IS NOT NULL),
g AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id
"""


def customers_active_every_recent_month(m: SalesModel, months: int = 6) -> DataFrame:
    """Customers with at least one order in each of the ``months`` calendar months before the month
    of the latest order date. Orders in the anchor month or earlier than the window do not count."""
    anchor_month = month_index(anchor_date(m))
    idx = month_index(F.col("new_order_date"))
    recent = (m.orders.where(F.col("customer_id").isNotNull() & F.col("new_order_date").isNotNull())
              .where((idx < anchor_month) & (idx >= anchor_month - months)))
    return (recent.groupBy("customer_id").agg(F.countDistinct(idx).alias("_months"))
            .where(F.col("_months") == months).select("customer_id"))


CUSTOMERS_ACTIVE_EVERY_RECENT_MONTH_SQL = MODEL_CTE + """
, a AS (SELECT year(anchor_date) * 12 + month(anchor_date) AS am FROM anchor),
o AS (SELECT customer_id, year(new_order_date) * 12 + month(new_order_date) AS mi FROM cur_orders, a
      WHERE customer_id IS NOT NULL AND new_order_date IS NOT NULL)
SELECT customer_id FROM o, a WHERE mi < am AND mi >= am - 6 GROUP BY customer_id HAVING count(DISTINCT mi) = 6
"""


def customer_360(m: SalesModel) -> DataFrame:
    """One profile row per customer: orders, first and last order date, lines, units, spend and
    distinct categories bought; zeros when nothing matches."""
    orders = m.orders.select("order_id", "customer_id", "new_order_date")
    per_orders = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min("new_order_date").alias("first_order_date"),
        F.max("new_order_date").alias("last_order_date"))
    lines = (m.lines.join(orders.select("order_id", "customer_id"), "order_id")
             .join(m.products.select("product_id", "category_id", "price"), "product_id"))
    per_lines = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum(F.col("quantity") * F.col("price")).alias("_spend"), F.countDistinct("category_id").alias("_cats"))
    joined = (m.customers.select("customer_id").join(per_orders, "customer_id", "left")
              .join(per_lines, "customer_id", "left"))
    zero = F.lit(0)
    return joined.select(
        "customer_id", F.coalesce("_orders", zero).cast("long").alias("number_of_orders"),
        "first_order_date", "last_order_date", F.coalesce("_lines", zero).cast("long").alias("lines"),
        F.coalesce("_units", zero).cast("long").alias("units"),
        F.coalesce(money(F.col("_spend")), zero.cast("decimal(18,2)")).alias("spend"),
        F.coalesce("_cats", zero).cast("long").alias("categories_bought"))


CUSTOMER_360_SQL = MODEL_CTE + """
, po AS (SELECT customer_id, count(*) AS n, min(new_order_date) AS f, max(new_order_date) AS l FROM cur_orders GROUP BY customer_id),
pl AS (SELECT customer_id, count(*) AS n, sum(quantity) AS u, sum(revenue) AS s, count(DISTINCT category_id) AS c
       FROM sales GROUP BY customer_id)
SELECT c.customer_id, coalesce(po.n, 0) AS number_of_orders, po.f AS first_order_date, po.l AS last_order_date,
       coalesce(pl.n, 0) AS lines, coalesce(pl.u, 0) AS units, CAST(coalesce(pl.s, 0) AS DECIMAL(18,2)) AS spend,
       coalesce(pl.c, 0) AS categories_bought
FROM customers c LEFT JOIN po ON c.customer_id = po.customer_id LEFT JOIN pl ON c.customer_id = pl.customer_id
"""
