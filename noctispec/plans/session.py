"""SparkSession helpers and default configuration for the query plans."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Signals compress to under three bytes per sample. With Spark's default minimum partition sizes, a
# modest study would give one task millions of samples while other cores idle. Large inputs are
# unaffected by these minimums.
SMALL_TASK_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# By default, a query's shuffle files stay on the executors until the next JVM garbage collection.
# A DataFrame captures this setting when it is created, and should then be executed only once.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Several copies of each batch are held in off-heap memory while it is transferred to Python.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000k"}

# Streaming state grows with the study, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SCOPES_LOCK = threading.Lock()
_open_scopes: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the session has not set.

    Scopes may overlap across threads. Keys are reference-counted and unset when the last scope using them exits.
    """
    with _SCOPES_LOCK:
        applied_keys = [
            key
            for key in defaults
            if _open_scopes[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _open_scopes[spark, key] += 1
    try:
        yield
    finally:
        with _SCOPES_LOCK:
            for key in applied_keys:
                _open_scopes[spark, key] -= 1
                if not _open_scopes[spark, key]:
                    del _open_scopes[spark, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the shuffle partition count or the core count, whichever is greater.

    A local session that leaves shuffle partitions at Spark's cluster-sized default gets one task per core.
    """
    shuffle_partitions = (
        spark.conf.get(_SHUFFLE_PARTITIONS, "1")
        if is_local(spark)
        else spark.conf.get(_SHUFFLE_PARTITIONS)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def get_streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config: small Arrow batches, RocksDB state and the target shuffle partition count.

    The partition count is set up front because a stream cannot change it later.
    """
    return {
        **SMALL_ARROW_BATCH_CONF,
        **_ROCKSDB_STATE_CONF,
        _SHUFFLE_PARTITIONS: str(get_parallelism(spark)),
    }
