"""An idempotent update-mode sink: every micro-batch's updated rows are written once, keyed by batch.

Structured Streaming keeps the running state (latest version per order, counts per day, ...) in its
state store and, in update mode, emits only the keys a micro-batch touched. This sink writes those
rows to ``<table>/batch-<id>`` with :func:`~ordermart.sources.store.write_once`, so a batch replayed
after a restart (same id, same rows) finds its committed output and writes nothing. The current
table is the latest row per key across batches; each batch costs work in proportion to its own size,
never to the size of the table. :func:`compact` folds the batches into a snapshot now and then, so
reads do not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.store import SUCCESS, write_once

BATCH = "_batch"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A batch saves its changes, not the whole store, and writes keys without looking them up to count them.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_writer(table_dir: str, news: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch's rows, or what ``news`` keeps of them, once under ``table_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = news(batch) if news else batch
        write_once(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{table_dir}/batch-{batch_id:012d}")
    return write


def _committed(spark: SparkSession, table_dir: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, committed attempt path) of every committed ``<prefix>-<id>`` folder, by id."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{prefix}-*/attempt-*/{SUCCESS}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    by_id: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        batch_id = int(attempt.getParent().getName()[len(prefix) + 1:])
        path = attempt.toString()
        by_id[batch_id] = min(by_id.get(batch_id, path), path)
    return sorted(by_id.items())


def _current_rows(spark: SparkSession, table_dir: str, keys: list[str]) -> tuple[DataFrame | None, int]:
    """Latest row per key (with its batch id) from the newest snapshot and the batches after it."""
    snapshots = _committed(spark, table_dir, "snapshot")
    since, paths = -1, []
    if snapshots:
        since, snapshot_path = snapshots[-1]
        paths.append(snapshot_path)
    paths += [path for batch_id, path in _committed(spark, table_dir, "batch") if batch_id > since]
    if not paths:
        return None, since
    rows = spark.read.parquet(*paths)
    newest = rows.agg(F.max(BATCH)).first()[0]
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return latest, newest


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema) -> DataFrame:
    """The current table: for each key, its row from the latest committed batch."""
    latest, _ = _current_rows(spark, table_dir, keys)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.select(*schema.fieldNames())


def compact(spark: SparkSession, table_dir: str, keys: list[str], min_batches: int = 20) -> None:
    """Write the current table as a snapshot once ``min_batches`` batches follow the last one, so
    readers scan one snapshot plus a few batches instead of the whole history. Write-once like the
    batches: a compaction interrupted part way is simply redone."""
    snapshots = _committed(spark, table_dir, "snapshot")
    since = snapshots[-1][0] if snapshots else -1
    pending = [b for b, _ in _committed(spark, table_dir, "batch") if b > since]
    if len(pending) < min_batches:
        return
    latest, newest = _current_rows(spark, table_dir, keys)
    write_once(latest, f"{table_dir}/snapshot-{newest:012d}")


def run_to_end(stream_df: DataFrame, table_dir: str, checkpoint_dir: str,
               news: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress lives in ``checkpoint_dir``: a rerun resumes after the last committed batch, so nothing
    is lost or counted twice. State holds every key ever seen, so it lies in RocksDB on disk, with
    bounded memory, not on the heap of the executors. A checkpoint goes on with the store it began with.
    """
    conf = stream_df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            conf.set(name, value)
        # A query keeps the settings it starts with.
        query = (stream_df.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir, news))
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()
