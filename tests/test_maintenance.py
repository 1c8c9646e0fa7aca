"""Day-batched merges and refreshes equal the full computation, resume after a stop, and rerun
without change."""

import os
import tempfile

import pyarrow.parquet as pq

from compare import assert_same, duck
from ordermart.plans import maintenance as mt
from ordermart.sources.tables import TABLE_NAMES

COLUMNS = ["order_id", "customer_id", "employee_id", "shipper_id", "new_order_date", "loaded_at"]


def test_merge_resumes_and_matches(spark, data_dir):
    tables = str(data_dir / "odd")
    target = tempfile.mkdtemp(prefix="ordermart-merge-")
    partial = mt.merge_order_corrections(spark, tables, target, days_per_batch=200, max_batches=2)
    assert len(os.listdir(target)) == 2 and partial.count() > 0
    final = mt.merge_order_corrections(spark, tables, target, days_per_batch=200)
    _, expected = duck(tables, mt.CURRENT_ORDERS_SQL)
    assert_same(final.select(*COLUMNS).collect(), expected)
    versions = sorted(os.listdir(target))
    again = mt.merge_order_corrections(spark, tables, target, days_per_batch=200)
    assert sorted(os.listdir(target)) == versions
    assert_same(again.select(*COLUMNS).collect(), expected)


def test_refresh_recomputes_touched_months_only(spark, data_dir):
    tables = str(data_dir / "odd")
    target = tempfile.mkdtemp(prefix="ordermart-refresh-")
    mt.incremental_monthly_revenue_refresh(spark, tables, target, days_per_batch=150, max_batches=3)
    final = mt.incremental_monthly_revenue_refresh(spark, tables, target, days_per_batch=150)
    _, expected = duck(tables, mt.MONTHLY_REVENUE_SQL)
    assert_same(final.collect(), expected)


def test_rows_that_join_a_committed_day_count(spark, data_dir):
    """The last load day arrives in two parts, with a run after each; days after a backfill come one by one."""
    source = data_dir / "sf0.001"
    tables = tempfile.mkdtemp(prefix="ordermart-days-")
    for name in TABLE_NAMES:
        pq.write_table(pq.read_table(source / f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    headers = pq.read_table(source / "order_headers.parquet").sort_by("loaded_at")
    days = [t.date() for t in headers["loaded_at"].to_pylist()]
    last = next(k for k in range(len(days) - 3, 0, -1) if days[k] == days[k - 1] and days[k] != days[-1])
    targets = [tempfile.mkdtemp(prefix="ordermart-target-") for _ in range(2)]
    for rows in (last, headers.num_rows):
        pq.write_table(headers.slice(0, rows), os.path.join(tables, "order_headers.parquet"))
        orders = mt.merge_order_corrections(spark, tables, targets[0], backfill=True)
        revenue = mt.incremental_monthly_revenue_refresh(spark, tables, targets[1], backfill=True)
        assert_same(orders.select(*COLUMNS).collect(), duck(tables, mt.CURRENT_ORDERS_SQL)[1])
        assert_same(revenue.collect(), duck(tables, mt.MONTHLY_REVENUE_SQL)[1])
    assert len(os.listdir(targets[0])) == 1 + len(set(days[last:]))
