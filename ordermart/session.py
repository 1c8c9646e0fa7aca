"""Session settings and the shared folder for checkpoints and written results."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job here relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes (small shuffled sides become broadcasts, skewed join partitions are split), and
# timestamps are read and bucketed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so the launcher decides; ``shuffle_partitions`` should then
    be sized so one partition of the largest shuffle fits in executor memory (AQE coalesces the rest).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local-mode session
    without the setting gets a fresh temporary folder (one per session, remembered here).
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        path = _LOCAL_FALLBACK.setdefault(id(spark.sparkContext), tempfile.mkdtemp(prefix="ordermart-"))
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times (counted, sampled, then scanned) so the upstream
    aggregation runs once, and so a lost executor re-reads the checkpoint instead of recomputing.
    The rows are cached while the checkpoint is written, so the plan runs once, not twice.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
