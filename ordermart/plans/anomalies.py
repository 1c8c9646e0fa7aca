"""Days whose revenue departs sharply from the weeks before: missing loads, double loads, unusual sales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import WHOLE, money
from ordermart.plans.facts import priced_lines
from ordermart.plans.oracle import MODEL_CTE
from ordermart.sources.model import SalesModel


def daily_revenue_anomalies(m: SalesModel, days: int = 28, deviations: float = 3, since: str = "2019-01-01") -> DataFrame:
    """Days whose revenue differs from the mean of the ``days`` before by more than ``deviations`` standard deviations.

    Current orders dated before ``since`` (placeholders) or without a date are ignored. Every calendar day from
    the first to the last order date counts, one without revenue as 0; the first ``days`` are never reported.
    ``deviation`` is the difference in population standard deviations, NULL if all days before were equal.
    Sums and squares stay whole cents, so a day exactly on the limit is never reported. The windows run over
    one row per calendar day.
    """
    value = priced_lines(m).groupBy("order_id").agg(F.sum("revenue").alias("value"))
    orders = m.orders.where(F.col("new_order_date") >= F.lit(since).cast("date")).select("order_id", "new_order_date")
    sold = orders.join(value, "order_id", "left").groupBy("new_order_date").agg(
        money(F.coalesce(F.sum("value"), F.lit(0))).alias("revenue"))
    # A day of orders also stands for the days without any that follow it.
    following = F.coalesce(F.date_sub(F.lead("new_order_date").over(Window.orderBy("new_order_date")), 1), "new_order_date")
    calendar = (sold.withColumn("until", following).withColumn("order_date", F.explode(F.sequence("new_order_date", "until")))
                .select("order_date", F.when(F.col("order_date") == F.col("new_order_date"), F.col("revenue"))
                        .otherwise(0).cast("decimal(18,2)").alias("revenue")))
    before = Window.orderBy("order_date").rowsBetween(-days, -1)
    cents = (F.col("revenue") * 100).cast(WHOLE)
    known = calendar.select("order_date", "revenue", cents.alias("cents"), F.count("*").over(before).alias("known"),
                            F.sum(cents).over(before).cast(WHOLE).alias("total"),
                            F.sum((cents * cents).cast(WHOLE)).over(before).cast(WHOLE).alias("squares")).where(F.col("known") == days)
    # Both sides times days ** 2: the difference from the mean, and the variance.
    off = (F.col("cents") * days - F.col("total")).cast(WHOLE)
    spread = (F.col("squares") * days - F.col("total") * F.col("total")).cast(WHOLE)
    return known.where((off * off).cast(WHOLE) > spread * F.lit(Decimal(str(deviations)) ** 2)).select(
        "order_date", "revenue", (F.col("total").cast("double") / (100 * days)).alias("expected_revenue"),
        F.when(spread != 0, off.cast("double") / F.sqrt(spread.cast("double"))).alias("deviation"))


DAILY_REVENUE_ANOMALIES_SQL = MODEL_CTE + """
, o AS (SELECT order_id, new_order_date AS d FROM cur_orders WHERE new_order_date >= DATE '2019-01-01'),
calendar AS (SELECT unnest(generate_series((SELECT min(d) FROM o), (SELECT max(d) FROM o), INTERVAL 1 DAY))::DATE AS d),
daily AS (
    SELECT calendar.d, coalesce(sum(priced.revenue), 0) AS revenue
    FROM calendar LEFT JOIN o ON o.d = calendar.d LEFT JOIN priced ON priced.order_id = o.order_id GROUP BY calendar.d
),
w AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) AS x, count(*) OVER b AS n, sum(CAST(revenue * 100 AS HUGEINT)) OVER b AS s,
           sum(CAST(revenue * 100 AS HUGEINT) * CAST(revenue * 100 AS HUGEINT)) OVER b AS q
    FROM daily WINDOW b AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT d AS order_date, CAST(revenue AS DECIMAL(18,2)) AS revenue, s / 2800.0::DOUBLE AS expected_revenue,
       CASE WHEN 28 * q > s * s THEN (28 * x - s)::DOUBLE / sqrt((28 * q - s * s)::DOUBLE) END AS deviation
FROM w WHERE n = 28 AND (28 * x - s) * (28 * x - s) > 9 * (28 * q - s * s)
"""
