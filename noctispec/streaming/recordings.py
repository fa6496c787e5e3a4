"""Streaming ingestion of recording files and uploaded blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from noctispec.jobs.spectra_store import RecordingSpectra
from noctispec.operators.calibration import RECORD_KEYS, validate_blocks, to_physical
from noctispec.plans.concurrency import run_concurrently
from noctispec.settings import FEATURES, FeatureSpec
from noctispec.sources.keyed_table import KeyedTable
from noctispec.sources.watched_folder import WatchedFolder
from noctispec.streaming.runtime import for_each_batch


class StreamingRecordingSpectra(RecordingSpectra):
    """``RecordingSpectra`` fed by a stream of files from ``read_archive``, or by a watched folder."""

    def __init__(self, spark: SparkSession, folder: str, spec: FeatureSpec = FEATURES):
        super().__init__(spark, folder, spec)
        self._spark = spark
        self._folder = folder

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return for_each_batch(files, self._folder, self.merge)

    def watcher(self, recordings_dir: str) -> DataStreamWriter:
        """Return a writer that polls ``recordings_dir`` on each trigger and merges the new files."""
        watched_folder = WatchedFolder(
            self._spark, recordings_dir, f"{self._folder}/seen"
        )
        trigger_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return for_each_batch(
            trigger_stream,
            self._folder,
            lambda _, batch_id: watched_folder.poll(batch_id, self.merge),
        )


class StreamingBlockStore:
    """Stores each record's latest valid block in physical units, and quarantines invalid blocks."""

    def __init__(self, spark: SparkSession, folder: str):
        self.blocks = KeyedTable(spark, f"{folder}/blocks", RECORD_KEYS, ["block_no"])
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["block_no"], ["received_at"]
        )
        self._folder = folder

    def writer(self, blocks: DataFrame, headers: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            validated = validate_blocks(batch, headers)
            valid_blocks = to_physical(validated.filter("fault IS NULL"))
            calibrated = valid_blocks.select(
                *RECORD_KEYS, "block_no", "received_at", "channel", "start", "values"
            )
            invalid_blocks = validated.filter("fault IS NOT NULL").select(
                *blocks.columns, "fault"
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.blocks.upsert(calibrated, batch_id),
                lambda: self.quarantine.upsert(invalid_blocks, batch_id),
            )

        return for_each_batch(blocks, self._folder, upsert_batch)

    def describe(self) -> DataFrame:
        """Return each stored signal's record count, missing earlier records, latest arrival time and mean sample value."""
        block_totals = self.blocks.unmerged().selectExpr(
            "* EXCEPT (channel, start, values)",
            "aggregate(values, 0D, (a, b) -> a + b) AS total",
            "size(values) AS n",
        )
        return (
            self.blocks.merge(block_totals)
            .groupBy("id", "channel_idx")
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr("max(record_no) + 1 - count(*) AS n_lost"),
                F.expr("max(received_at) AS last_received_at"),
                F.expr("sum(total) / sum(n) AS mean"),
            )
        )
