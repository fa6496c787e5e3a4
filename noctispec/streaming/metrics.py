"""Incrementally update confusion matrices from a stream of scored rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from noctispec.operators.metrics import (
    confusion_counts,
    filter_valid_scores,
    with_accuracy,
)
from noctispec.sources.keyed_table import KeyedTable
from noctispec.streaming.runtime import VERSION_COLUMN, for_each_batch, upsert_stateful

_KEYS = ("run_id", "split")


class StreamingConfusionMatrix:
    """Maintains confusion counts and accuracy per run and split, upserted after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/confusion", _KEYS, [VERSION_COLUMN])
        self._folder = folder

    def writer(self, scores: DataFrame) -> DataStreamWriter:
        counts = with_accuracy(confusion_counts(filter_valid_scores(scores), _KEYS))
        return for_each_batch(
            counts, self._folder, partial(upsert_stateful, self.table)
        )
