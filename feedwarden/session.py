"""SparkSession builders and the configuration the jobs are tuned for."""

import math
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from feedwarden.operators.sizes import (
    SHUFFLE_PARTITIONS_SETTING,
    get_conf_bytes,
    estimate_size_bytes,
    get_shuffle_partitions,
)

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short plans that share operators; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep keyed streaming state off-heap and checkpoint only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A reading takes about 8 bytes on disk but over 100 in a hash table or sort. With Spark's default
# partition sizes (128 MB for scans, 64 MB for shuffles), one task would need gigabytes of memory.
_MAX_SCAN_BYTES = 16 * 2**20
_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _MAX_SCAN_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}
_STORED_BYTES_PER_PARTITION = 8 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`.

    The master, memory and `spark.checkpoint.dir` are left to `spark-submit`. No result depends
    on these settings, so the library works in any other session too.
    """
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    return SparkSession.builder.appName("feedwarden").config(conf=conf).getOrCreate()


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a copy of `spark` limited to a few megabytes per task, leaving `spark` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    for key, max_bytes in _TASK_SIZE_LIMITS.items():
        session.conf.set(key, min(max_bytes, get_conf_bytes(spark, key)))
    return session


def get_session_for_table(df: DataFrame) -> SparkSession:
    """Return a stored table's session, or for a large table a copy with bounded partition sizes."""
    size_bytes = estimate_size_bytes(df)
    if size_bytes <= _MAX_SCAN_BYTES:
        return df.sparkSession
    session = with_small_tasks(df.sparkSession)
    num_partitions = math.ceil(size_bytes / _STORED_BYTES_PER_PARTITION)
    if num_partitions > get_shuffle_partitions(session):
        session.conf.set(SHUFFLE_PARTITIONS_SETTING, num_partitions)
    return session
