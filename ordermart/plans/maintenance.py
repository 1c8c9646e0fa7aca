"""Keeping derived tables current as order versions arrive day by day.

Both jobs apply the raw order headers in batches of UTC load days, in day order. Each applied batch
writes a new version of the target, named by the last load day it covers, write-once; the next run
starts after the newest committed version, so a stop between batches resumes with the next one and
rerunning a committed batch writes nothing. Consecutive pending days can be grouped into one batch
(``days_per_batch``), which bounds the number of jobs without changing any result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.functions.money import money
from ordermart.sources.model import current_orders, distinct_lines
from ordermart.sources.store import SUCCESS, read_committed, write_once
from ordermart.sources.tables import read_table

VERSION = "upto-"


def _load_day(c: str = "loaded_at") -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def _versions(spark: SparkSession, target_dir: str) -> list[tuple[dt.date, int, str]]:
    """Committed versions in order: last load day, rows that this day had, folder."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{target_dir.rstrip('/')}/{VERSION}*/attempt-*/{SUCCESS}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = set()
    for status in fs.globStatus(pattern) or []:
        version = status.getPath().getParent().getParent()
        day, _, rows = version.getName()[len(VERSION):].rpartition("-rows-")
        out.add((dt.date.fromisoformat(day), int(rows), version.toString()))
    return sorted(out)


def _pending_batches(headers: DataFrame, versions: list[tuple[dt.date, int, str]], days_per_batch: int,
                     backfill: bool) -> list[tuple[dt.date, dt.date, str]]:
    """First day, last day and version name of each batch still to apply.

    A load day is pending if it follows the last version, or if it is that version's last day and has
    gained rows since. ``backfill`` takes all days together while there is no version. Only days and
    their row counts reach the driver.
    """
    rows = {r.d: r["count"] for r in headers.groupBy(_load_day().alias("d")).count().collect() if r.d is not None}
    last, known = versions[-1][:2] if versions else (dt.date.min, 0)
    days = sorted(d for d, n in rows.items() if d > last or d == last and n != known)
    size = max(1, len(days)) if backfill and not versions else days_per_batch
    ends = [(days[i], days[min(i + size, len(days)) - 1]) for i in range(0, len(days), size)]
    return [(start, end, f"{VERSION}{end.isoformat()}-rows-{rows[end]}") for start, end in ends]


def merge_order_corrections(spark: SparkSession, tables_dir: str, target_dir: str,
                            days_per_batch: int = 1, max_batches: int | None = None,
                            backfill: bool = False) -> DataFrame:
    """Upsert each load day's order versions into a current-orders table keyed by order_id.

    A version replaces the target row of its order only if its ``loaded_at`` is later, so identical
    re-deliveries change nothing and applying a batch twice is harmless. Each load day is a batch;
    with ``backfill`` the first run applies all days at once. ``max_batches`` stops after that many
    batches (a later call resumes). Returns the newest committed target.
    """
    headers = read_table(spark, tables_dir, "order_headers")
    versions = _versions(spark, target_dir)
    last_path = versions[-1][2] if versions else None
    for i, (start, end, version) in enumerate(_pending_batches(headers, versions, days_per_batch, backfill)):
        if max_batches is not None and i >= max_batches:
            break
        batch = headers.where(_load_day().between(F.lit(start), F.lit(end)))
        merged = current_orders(batch if last_path is None else read_committed(spark, last_path).unionByName(batch))
        last_path = f"{target_dir}/{version}"
        write_once(merged, last_path)
    if last_path is None:
        return current_orders(headers.limit(0))
    return read_committed(spark, last_path)


def _monthly_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    dated = orders.where(F.col("new_order_date").isNotNull()).select(
        "order_id", F.year("new_order_date").alias("year"), F.month("new_order_date").alias("month"))
    priced = lines.join(dated, "order_id").join(products.select("product_id", "price"), "product_id")
    return priced.groupBy("year", "month").agg(
        money(F.sum(F.col("quantity") * F.col("price"))).alias("revenue"), F.countDistinct("order_id").alias("orders"))


def incremental_monthly_revenue_refresh(spark: SparkSession, tables_dir: str, target_dir: str,
                                        days_per_batch: int = 1, max_batches: int | None = None,
                                        backfill: bool = False) -> DataFrame:
    """Keep revenue and distinct orders per order month current, recomputing only touched months.

    A batch of load days touches the months of the order dates delivered in it (new orders and
    corrections). Those months are recomputed from the current orders as of the batch's last day;
    every other month is carried over from the previous version. After the last batch the table
    equals the full computation. Each load day is a batch; with ``backfill`` the first run computes
    the whole table at once.
    """
    headers = read_table(spark, tables_dir, "order_headers")
    lines = distinct_lines(read_table(spark, tables_dir, "order_details"))
    products = read_table(spark, tables_dir, "products")
    versions = _versions(spark, target_dir)
    last_path = versions[-1][2] if versions else None
    for i, (start, end, version) in enumerate(_pending_batches(headers, versions, days_per_batch, backfill)):
        if max_batches is not None and i >= max_batches:
            break
        delivered = headers.where(_load_day().between(F.lit(start), F.lit(end)))
        # Months of the delivered versions, and of the versions they replace (should a date move).
        before = current_orders(headers.where(_load_day() < F.lit(start))).join(
            delivered.select("order_id").distinct(), "order_id", "left_semi")
        touched = (delivered.select("new_order_date").unionByName(before.select("new_order_date"))
                   .where(F.col("new_order_date").isNotNull())
                   .select(month_start(F.col("new_order_date")).alias("_m")).distinct())
        as_of = current_orders(headers.where(_load_day() <= F.lit(end)))
        recent = as_of.join(touched, month_start(F.col("new_order_date")) == F.col("_m"), "left_semi")
        fresh = _monthly_revenue(recent, lines, products)
        if last_path is not None:
            kept = read_committed(spark, last_path).join(
                touched.select(F.year("_m").alias("year"), F.month("_m").alias("month")), ["year", "month"], "left_anti")
            fresh = kept.unionByName(fresh)
        last_path = f"{target_dir}/{version}"
        write_once(fresh, last_path)
    if last_path is None:
        return _monthly_revenue(headers.limit(0), lines.limit(0), products.limit(0))
    return read_committed(spark, last_path)


MONTHLY_REVENUE_SQL = """
WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
l AS (SELECT DISTINCT * FROM order_details)
SELECT year(o.new_order_date) AS year, month(o.new_order_date) AS month,
       CAST(sum(l.quantity * p.price) AS DECIMAL(18,2)) AS revenue, count(DISTINCT o.order_id) AS orders
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
WHERE o.new_order_date IS NOT NULL GROUP BY ALL
"""

CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, employee_id, shipper_id, new_order_date, loaded_at FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""
