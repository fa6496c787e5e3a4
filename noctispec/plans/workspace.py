"""Scratch tables in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from noctispec.plans.session import SMALL_ARROW_BATCH_CONF, is_local, scoped_defaults
from noctispec.sources.storage import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="noctispec-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/noctispec/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Truncate lineage by writing a Parquet scratch table, which is deleted when the application exits.

    Later scans benefit from column pruning, and the data survives executor loss.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    # Rebalance by the partition column to avoid many small files; a large partition is still split.
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    with scoped_defaults(spark, SMALL_ARROW_BATCH_CONF):
        output_df.write.parquet(path, partitionBy=partition_by)
    return _read_scratch_table(spark, path, df.schema)


def materialize_pages(pages: Iterable[DataFrame], prefix: str) -> DataFrame:
    """Like ``materialize``, but for one or more pages of a table. Each page is written before the next is fetched."""
    pages = iter(pages)
    table = materialize(next(pages), prefix)
    path = _scratch_folders.pop(table).path
    for page in pages:
        page.write.parquet(path, mode="append")
    return _read_scratch_table(table.sparkSession, path, table.schema)


def _read_scratch_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    table = spark.read.schema(schema).parquet(path)
    _scratch_folders[table] = Location(spark, path)
    _scratch_folders[table].remove_at_exit()
    return table


def drop_scratch_table(table: DataFrame) -> None:
    """Delete a scratch table that is no longer needed. ``table`` must have been returned by ``materialize``."""
    _scratch_folders.pop(table).remove()
