"""Jobs that import spectra and incrementally upsert new batches into the spectra tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.functions import identifiers
from noctispec.jobs.extraction import FILE_COLUMNS, spectra_of
from noctispec.jobs.intake import take_spectrum_lines
from noctispec.jobs.output import JobOutput
from noctispec.operators.recordings import get_rejected_recordings, validate_recordings
from noctispec.operators.spectra import parse_lines
from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.workspace import materialize
from noctispec.settings import FEATURES, FeatureSpec
from noctispec.sources.keyed_table import KeyedTable

INPUT_SUBFOLDERS = ("data", "data/resent")


class RecordingSpectra:
    """Stores the spectra of each recording's latest valid file and quarantines invalid files.

    The file with the latest ``modified_at`` takes precedence. Ties go to the file whose subfolder
    is listed later in ``subfolders``. The result is independent of merge order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: FeatureSpec = FEATURES,
        subfolders: Sequence[str] = INPUT_SUBFOLDERS,
    ):
        self.spectra = KeyedTable(
            spark, f"{folder}/spectra", ["id", "channel"], ["modified_at", "precedence"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["path"], ["modified_at"]
        )
        self._spec = spec
        self._subfolders = subfolders

    def merge(self, files_df: DataFrame, batch_id: str | int) -> None:
        """Decode only the given files and upsert their spectra. Idempotent for a given batch."""
        subfolder_checks = ", ".join(
            identifiers.is_recording_file("path", name) for name in self._subfolders
        )
        validated_df = validate_recordings(
            files_df, self._spec.channels, self._subfolders
        ).selectExpr(
            "*", f"array_position(array({subfolder_checks}), true) AS precedence"
        )
        decoded_df = spectra_of(
            validated_df, self._spec, carry=(*FILE_COLUMNS, "modified_at", "precedence")
        )
        # A rejected file's row has no channel, so marking it as removed cannot delete a valid spectrum.
        stored_df = self.spectra.upsert(
            decoded_df.selectExpr("*", "status <> 'ok' AS removed"), batch_id
        )
        self.quarantine.upsert(
            get_rejected_recordings(stored_df, "modified_at"), batch_id
        )


def get_spectrum_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the target table of ``merge_line_batches``, keyed by recording and channel and versioned by line number."""
    return KeyedTable(spark, folder, ["id", "channel"], ["line_no"])


def merge_line_batches(lines_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert batches of spectrum lines in order and return merge metrics for each batch.

    Each batch is deduplicated to its last valid line per key. That line is inserted if the key is new,
    replaces an older line, or is discarded as stale. Batches already in the table are skipped, so an
    interrupted merge can be resumed.
    """
    # Parse all lines in one pass and stage the candidates, partitioned by batch. A batch's rejected lines
    # collapse into one null-key row, so a batch with no valid lines still appears in the report.
    parsed_df = parse_lines(lines_df).selectExpr(
        "batch_no",
        "if(status = 'ok', id, NULL) AS id",
        "if(status = 'ok', channel, NULL) AS channel",
        "line_no",
        "spectrum",
    )
    staged_df = parsed_df.groupBy("batch_no", "id", "channel").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("max(line_no) AS line_no"),
        F.expr("max_by(spectrum, line_no) AS spectrum"),
    )
    staged_df = materialize(staged_df, "spectrum-offers", partition_by="batch_no")
    counts_df = staged_df.groupBy("batch_no").agg(
        F.expr("count(id) AS n_offers"),
        F.expr("sum(if(id IS NULL, n_lines, 0)) AS n_rejected"),
    )
    for (batch_no,) in (
        counts_df.select("batch_no").orderBy("batch_no").toLocalIterator()
    ):
        if not table.has(batch_no):
            batch_df = staged_df.filter(
                f"batch_no = {batch_no} AND id IS NOT NULL"
            ).drop("n_lines")
            table.upsert(_filter_new_or_updated(batch_df, table), batch_no)
    return _build_merge_report(
        counts_df,
        table.history() if table.exists() else _filter_new_or_updated(staged_df, table),
    )


def _filter_new_or_updated(source_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the source rows that are inserts or updates. The table scan is filtered to the source keys."""
    if not table.exists():
        return source_df.selectExpr("*", "true AS inserted")
    keys = ["id", "channel"]
    target_df = (
        table.unmerged(matching=source_df.select(*keys))
        .groupBy(*keys)
        .agg(F.expr("max(line_no) AS stored_line"))
    )
    changed_df = source_df.join(target_df, keys, "left").filter(
        "line_no > stored_line OR stored_line IS NULL"
    )
    return changed_df.selectExpr(*source_df.columns, "stored_line IS NULL AS inserted")


def _build_merge_report(counts_df: DataFrame, upserted_df: DataFrame) -> DataFrame:
    """Return one row per batch in ``counts_df``. Batches found only in ``upserted_df`` were merged earlier."""
    changes_df = upserted_df.groupBy("batch_no").agg(
        F.expr("count_if(inserted) AS n_inserted"),
        F.expr("count_if(NOT inserted) AS n_updated"),
    )
    return (
        counts_df.join(changes_df, "batch_no", "full")
        .fillna(0, ["n_inserted", "n_updated"])
        .selectExpr(
            "batch_no",
            "n_inserted",
            "n_updated",
            "n_offers - n_inserted - n_updated AS n_stale",
            "n_rejected",
            "sum(n_inserted) OVER (ORDER BY isnotnull(n_offers), batch_no) AS n_stored",
        )
        .filter("n_stale IS NOT NULL")
    )


def import_spectra_csv(path: str, output: JobOutput) -> DataFrame:
    """Parse and write every record of the spectra CSV files. Malformed records and corrupt lines are also quarantined."""
    parsed_df = parse_lines(take_spectrum_lines(path, output))
    stored_df = output.table(
        "lines", parsed_df.withColumn("value", F.expr("if(status = 'ok', NULL, value)"))
    )
    output.table("quarantine", stored_df.filter("status <> 'ok'").drop("spectrum"))
    return stored_df.drop("value")


def append_spectra(
    archived_df: DataFrame, validated_df: DataFrame, output: JobOutput
) -> DataFrame:
    """Write archived and newly extracted spectra to one table, tagged with their ``origin``, without deduplicating."""
    partitions = {
        "spectra/part=archived": archived_df.selectExpr(
            "concat('line:', line_no) AS origin", "id", "channel", "spectrum"
        ),
        "spectra/part=extracted": spectra_of(
            validated_df, carry=("path", "id")
        ).withColumnRenamed("path", "origin"),
    }
    stored_df, _ = run_concurrently(
        output.spark,
        *[partial(output.table, name, df) for name, df in partitions.items()],
    )
    return output.spark.read.schema(stored_df.schema).parquet(
        *map(output.path, partitions)
    )
