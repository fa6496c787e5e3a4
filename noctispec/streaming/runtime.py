"""Shared utilities for streaming jobs: checkpointing, and replaying a stored table as a stream.

Every job writes each micro-batch to ``KeyedTable``s under its batch ID. On restart Spark replays
at most the last batch, and the writes are idempotent, so no data is lost or double-counted.
No job sets a watermark: recordings and diagnoses may arrive months apart, and late data is never dropped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from noctispec.plans.session import (
    get_parallelism,
    scoped_defaults,
    get_streaming_defaults,
)
from noctispec.plans.workspace import new_scratch_path
from noctispec.sources.keyed_table import KeyedTable

VERSION_COLUMN = "as_of_batch"


def for_each_batch(
    updates_df: DataFrame, base_dir: str, write_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return an update-mode writer that tags each micro-batch with its batch ID and passes it to ``write_fn``.

    Either set a trigger on the writer and pass it to ``start``, or pass it to ``run_until_idle``.
    """

    def write_versioned_batch(batch: DataFrame, batch_id: int) -> None:
        write_fn(batch.withColumn(VERSION_COLUMN, F.expr(f"{batch_id}L")), batch_id)

    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    return writer.foreachBatch(write_versioned_batch)


def upsert_stateful(table: KeyedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a stateful query's output. A replayed batch is still executed so that the state store advances."""
    if table.has(batch_id):
        batch.write.format("noop").mode("append").save()
    return table.upsert(batch, batch_id)


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with a disk-backed state store, unless the session overrides it. The session config is restored.

    The shuffle partition count at a query's first start permanently fixes its number of state partitions.
    """
    with scoped_defaults(writer._spark, get_streaming_defaults(writer._spark)):
        return writer.start()


def run_until_idle(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    start(writer.trigger(availableNow=True)).awaitTermination()


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Read a Parquet table as a stream of about ``n_batches`` micro-batches, to backfill a streaming job.

    A table with at least that many files is streamed in place. Otherwise it is first copied, unchanged
    and without a shuffle, into enough files for every micro-batch to use the whole cluster.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = new_scratch_path(spark, "instalments")
        rows_per_file = df.count() / (n_batches * get_parallelism(spark))
        df.write.option("maxRecordsPerFile", math.ceil(rows_per_file)).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / n_batches))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
