"""Cheap estimates for dashboards over the full history: distinct buyers per month, order value
percentiles per country, heavy-hitter products and sampled category revenue.

Each is one pass with per-group state of fixed size: HyperLogLog++ sketches for distinct counts,
quantile summaries for percentiles, and a bounded number of counters for heavy hitters, all merged
map-side before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.facts import sales_lines
from ordermart.session import stable
from ordermart.sources.model import SalesModel

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(m: SalesModel, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month from the raw order headers (repeated
    versions do not change a distinct count), via a HyperLogLog++ sketch per month."""
    headers = m.order_versions if m.order_versions is not None else m.orders
    rows = headers.where(F.col("customer_id").isNotNull() & F.col("new_order_date").isNotNull())
    return rows.groupBy(F.year("new_order_date").alias("year"), F.month("new_order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("buyers_estimate"))


def approx_order_value_quantiles(m: SalesModel, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per customer country.

    Order value is the exact revenue of an order's priced lines; the country is the buyer's (NULL for
    unknown buyers). Each percentile is an actual order value whose rank is within n / accuracy of
    the exact rank; ``orders`` is the exact count.
    """
    per_order = (sales_lines(m).groupBy("order_id", "customer_id").agg(F.sum("revenue").alias("value"))
                 .where(F.col("value").isNotNull()))
    located = per_order.join(m.customers.select("customer_id", "country"), "customer_id", "left")
    pct = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per = located.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), pct.alias("_p"))
    return per.select("country", "orders", *[F.col("_p")[i].cast("decimal(18,2)").alias(name)
                                             for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(counters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that adds up (product_id, quantity) with at most ``counters`` products in memory.

    Whenever there are more, the weight of the largest that must go is taken off all of them, and those left
    without any are forgotten. Each time, this takes as much off ``counters`` others, so no product loses more
    than 1 / ``counters`` of the units that the task sees. Returns product_id and units, with the exact total
    of all units under a null id.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units, total = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            quantity = batch["quantity"].to_numpy().astype(np.int64)
            total += int(quantity.sum())
            named = batch["product_id"].is_valid().to_numpy(zero_copy_only=False)
            found = np.concatenate([ids, batch["product_id"].drop_null().to_numpy()])
            ids, places = np.unique(found, return_inverse=True)
            summed = np.zeros(len(ids), np.int64)
            np.add.at(summed, places, np.concatenate([units, quantity[named]]))
            units = summed
            if len(ids) > counters:
                units = units - np.partition(units, -counters - 1)[-counters - 1]
                ids, units = ids[units > 0], units[units > 0]
        yield pa.record_batch({"product_id": pa.array([*ids.tolist(), None], pa.int64()),
                               "units": np.append(units, total)})

    return add_up


def approx_top_products_by_units(m: SalesModel, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Products whose units sold reach ``share`` of all units, counting positive quantities of the order lines
    as delivered (repeats included). Lines without a product count in the total only.

    One scan keeps 1 / ``error`` counters per task, however many products there are; their sums are too low by
    at most ``error`` of all units. Every product that reaches ``share`` is returned, and none below ``share``
    less ``error``.
    """
    lines = m.delivered_lines if m.delivered_lines is not None else m.lines
    positive = lines.where(F.col("quantity") > 0).select(F.col("product_id").cast("long"), "quantity")
    sums = stable(positive.mapInArrow(heavy_hitters(math.ceil(1 / error)), "product_id long, units long")
                  .groupBy("product_id").agg(F.sum("units").alias("units_estimate")))
    total = sums.where("product_id is null").agg(F.max("units_estimate")).scalar()
    return sums.where(F.col("product_id").isNotNull() & (F.col("units_estimate") >= total * F.lit(share - error)))


def sampled_revenue_by_category(m: SalesModel, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of the order lines as delivered.

    Each line is kept independently with probability ``fraction``, by a seeded hash of its own values and,
    for repeated lines, of its number among them: the same rows give the same sample however they are
    split into files or partitions. Sampled revenue is scaled by 1 / fraction. Only the sample is joined to products.
    """
    lines = m.delivered_lines if m.delivered_lines is not None else m.lines
    copies = lines.groupBy(lines.columns).count().withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *lines.columns), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sample = copies.where(draw < fraction).select("product_id", "quantity")
    priced = sample.join(m.products.select("product_id", "category_id", "price"), "product_id")
    return priced.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum(F.col("quantity") * F.col("price")).cast("double") / fraction).alias("revenue_estimate"))
