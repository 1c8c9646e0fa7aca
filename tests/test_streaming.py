"""Streaming jobs give the batch answer for any split of the input into micro-batches, and a job
stopped part way resumes from its checkpoint without losing or double counting rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from ordermart.plans.maintenance import CURRENT_ORDERS_SQL


def _split(src_dir, name, dst_dir, parts, sort_key=None):
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_key:
        table = table.sort_by(sort_key)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def staged(data_dir):
    """The odd tables with order headers and lines split into 6 files each, in load order."""
    src = str(data_dir / "odd")
    full = tempfile.mkdtemp(prefix="ordermart-stream-src-")
    for name in ("products", "customers"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), full)
    _split(src, "order_headers", full, 6, [("loaded_at", "ascending")])
    _split(src, "order_details", full, 6)
    return src, full


def test_changelog_compaction_keeps_latest_rows(spark):
    from pyspark.sql import types as T

    from ordermart.streaming.changelog import batch_writer, compact, read_latest

    table = tempfile.mkdtemp(prefix="ordermart-changelog-")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    write = batch_writer(table)
    batches = [[(1, 10), (2, 20)], [(2, 21)], [(3, 30)], [(1, 11)], [(4, 40), (3, 31)], [(2, 22)]]
    for batch_id, rows in enumerate(batches[:4]):
        write(spark.createDataFrame(rows, schema), batch_id)
    compact(spark, table, ["k"], min_batches=3)
    assert any(name.startswith("snapshot-") for name in os.listdir(table))
    for batch_id, rows in enumerate(batches[4:], start=4):
        write(spark.createDataFrame(rows, schema), batch_id)
    write(spark.createDataFrame(batches[5], schema), 5)
    latest = {r.k: r.v for r in read_latest(spark, table, ["k"], schema).collect()}
    assert latest == {1: 11, 2: 22, 3: 31, 4: 40}
    compact(spark, table, ["k"], min_batches=1)
    assert {r.k: r.v for r in read_latest(spark, table, ["k"], schema).collect()} == latest
