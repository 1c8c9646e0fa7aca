"""Orders as they were known at earlier moments: their versions, and revenue at each month's close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money
from ordermart.plans.facts import priced_lines
from ordermart.plans.oracle import MODEL_CTE
from ordermart.sources.model import SalesModel

TRACKED = ("customer_id", "employee_id", "shipper_id", "new_order_date")


def order_version_history(m: SalesModel) -> DataFrame:
    """Every version of each order with the period in which it was valid.

    An order's distinct deliveries are taken in order of ``loaded_at``. One opens a new version if a tracked
    column differs from the delivery before it, two NULLs being equal; a return to earlier values is a new
    version. ``valid_from`` is included and ``valid_to`` is not; the last version has none and is current.
    """
    by_time = Window.partitionBy("order_id").orderBy("loaded_at")
    state = F.struct(*TRACKED)
    opens = F.row_number().over(by_time) == 1
    changed = m.order_versions.distinct().withColumn("opens", opens | ~F.lag(state).over(by_time).eqNullSafe(state)).where("opens")
    valid_to = F.lead("loaded_at").over(by_time)
    return changed.select(
        "order_id", F.row_number().over(by_time).alias("version"), *TRACKED, F.col("loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


ORDER_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers),
c AS (
    SELECT *, row_number() OVER w AS n, lag(customer_id) OVER w AS c0, lag(employee_id) OVER w AS e0,
           lag(shipper_id) OVER w AS s0, lag(new_order_date) OVER w AS d0
    FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
),
v AS (
    SELECT * FROM c WHERE n = 1 OR customer_id IS DISTINCT FROM c0 OR employee_id IS DISTINCT FROM e0
                       OR shipper_id IS DISTINCT FROM s0 OR new_order_date IS DISTINCT FROM d0
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, employee_id, shipper_id, new_order_date,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
"""


def _close(day: str, days: int) -> Column:
    """Midnight UTC, ``days`` whole days after the month of ``day`` has ended, in any session time zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.last_day(day), days + 1)).cast("long") * 86400)


def monthly_close_restatement(m: SalesModel, days: int = 5) -> DataFrame:
    """Orders and revenue of each calendar month as known when its books closed, and as known today.

    Books close ``days`` whole days after the month's end, at midnight UTC. A delivery is an order's state at
    the close of the month it names if it is the last one loaded before that moment, so each is compared with
    one close only and all months take a single pass. Orders without lines count with revenue 0; lines count
    as soon as their order is known. Months with neither count have no row.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    at = _close("new_order_date", days)
    states = (m.order_versions.distinct().withColumn("following", following).where("new_order_date is not null")
              .select("order_id", F.year("new_order_date").alias("year"), F.month("new_order_date").alias("month"),
                      ((F.col("loaded_at") < at) & (F.col("following").isNull() | (F.col("following") >= at))).alias("closed"),
                      F.col("following").isNull().alias("current"))
              .where("closed or current"))
    value = priced_lines(m).groupBy("order_id").agg(F.sum("revenue").alias("value"))
    counted = states.join(value, "order_id", "left").groupBy("year", "month").agg(
        *(F.count_if(state).alias(f"{state}_orders") for state in ("closed", "current")),
        *(money(F.coalesce(F.sum(F.when(F.col(state), F.col("value"))), F.lit(0))).alias(f"{state}_revenue")
          for state in ("closed", "current")))
    return counted.withColumn("revenue_change", money(F.col("current_revenue") - F.col("closed_revenue")))


MONTHLY_CLOSE_RESTATEMENT_SQL = MODEL_CTE + """
, closes AS (
    SELECT DISTINCT date_trunc('month', new_order_date)::DATE AS m,
           (date_trunc('month', new_order_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY)::TIMESTAMP AS at
    FROM order_headers WHERE new_order_date IS NOT NULL
),
known AS (
    SELECT c.m, o.order_id, arg_max(coalesce(date_trunc('month', o.new_order_date)::DATE, DATE '0001-01-01'), o.loaded_at) AS own
    FROM closes c JOIN order_headers o ON o.loaded_at::TIMESTAMP < c.at GROUP BY c.m, o.order_id
),
value AS (SELECT order_id, sum(revenue) AS v FROM priced GROUP BY order_id),
states AS (
    SELECT m, order_id, 1 AS closed, 0 AS cur FROM known WHERE own = m
    UNION ALL
    SELECT date_trunc('month', new_order_date)::DATE, order_id, 0, 1 FROM cur_orders WHERE new_order_date IS NOT NULL
)
SELECT year(m) AS year, month(m) AS month, sum(closed) AS closed_orders, sum(cur) AS current_orders,
       coalesce(sum(v) FILTER (WHERE closed = 1), 0) AS closed_revenue, coalesce(sum(v) FILTER (WHERE cur = 1), 0) AS current_revenue,
       coalesce(sum(v) FILTER (WHERE cur = 1), 0) - coalesce(sum(v) FILTER (WHERE closed = 1), 0) AS revenue_change
FROM states LEFT JOIN value USING (order_id) GROUP BY m
"""
