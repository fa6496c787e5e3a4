"""Parquet staging with one partition per batch, named ``batch_no=N``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stage_batches(df: DataFrame, folder: str, overwrite: bool = False) -> None:
    """Write ``df`` as Parquet, partitioned by ``batch_no``.

    Fails if the output exists, unless ``overwrite`` is set. In that case, dynamic partition overwrite
    replaces or adds the batches in ``df`` and leaves all others unchanged.
    """
    writer = df.write.partitionBy("batch_no")
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder)


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all staged batches as one table. Filters on ``batch_no`` use partition pruning.

    Pass ``schema`` to skip schema inference, or if there may be no staged batches.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    staged = reader.parquet(folder)
    return staged.withColumn("batch_no", staged["batch_no"].cast("bigint"))
