"""Jobs that extract spectral features from EDF recordings and score recordings with trained models."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.functions.numbers import all_finite
from noctispec.jobs.output import JobOutput
from noctispec.operators.periodogram import periodogram
from noctispec.operators.recordings import get_rejected_recordings, validate_recordings
from noctispec.operators.resampling import downsampled_periodogram, downsampling_factors
from noctispec.operators.scoring import predict
from noctispec.operators.spectra import assemble_features, count_and_preview
from noctispec.operators.welch import welch_psd
from noctispec.plans.concurrency import run_concurrently
from noctispec.plans.session import get_parallelism
from noctispec.settings import FEATURES, FeatureSpec
from noctispec.sources import csv_files
from noctispec.sources.edf_body import EdfSignals, total_body_bytes
from noctispec.sources.recording_files import read_folder
from noctispec.sources.storage import Location

# Columns that identify a file and record its rejection reason, if any.
FILE_COLUMNS = ("id", "path", "status", "channels")

# Enough data for several tasks, so that decoding time outweighs the per-batch planning and commit overhead.
BATCH_BYTES_PER_PARTITION = 1 << 30


@dataclass(frozen=True)
class ExtractionResult:
    """Output of the feature extraction job. ``spectra`` has columns ``id``, ``channel`` and ``spectrum``.

    If the job was given nominal rates, ``factors`` holds the downsampling factor of each signal.
    """

    spectra: DataFrame
    quarantine: DataFrame
    csv_folder: str
    n_rows: int
    factors: DataFrame | None


def spectra_of(
    validated: DataFrame, spec: FeatureSpec = FEATURES, carry: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Compute the log spectrum of each channel of the valid recordings, with the ``carry`` columns first."""
    signals = EdfSignals(validated, carry)
    return (
        downsampled_periodogram(signals, spec)
        if spec.rates
        else periodogram(signals, spec.framing, spec.resolution)
    )


def extract_features(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    mode: str = "errorifexists",
    *,
    subfolder: str = "data",
    spec: FeatureSpec = FEATURES,
    n_batches: int | None = None,
    single_file: bool = False,
) -> ExtractionResult:
    """Compute log spectra for the recordings in ``input_folder/subfolder``, stage them as Parquet and export as CSV.

    Recordings are hash-partitioned into batches that are decoded and written sequentially, and a resumed run
    skips completed batches. Unless ``n_batches`` is given, the batch size is 1 GiB per shuffle partition.
    """
    validated = validate_recordings(
        read_folder(spark, input_folder, subfolder), spec.channels, [subfolder]
    )
    output = JobOutput(
        spark,
        output_folder,
        mode,
        (input_folder, subfolder, spec, n_batches, single_file),
    )
    return extract_validated(validated, output, spec, n_batches, single_file)


def extract_validated(
    validated: DataFrame,
    output: JobOutput,
    spec: FeatureSpec = FEATURES,
    n_batches: int | None = None,
    single_file: bool = False,
) -> ExtractionResult:
    """Run the steps of ``extract_features`` on already validated recordings from any source."""
    if n_batches is not None and n_batches < 1:
        raise ValueError(f"need at least one batch, got {n_batches}")
    spark = output.spark
    # Writing a folder's headers snapshots the run's file list and avoids rereading them for each batch.
    catalog = output.table("catalog", validated.drop("content"))
    n_batches = n_batches or _get_batch_count(catalog, output)
    source, batch_key = catalog, "path"
    if "content" in validated.columns:
        # Batch an archive by its underlying files, if there are enough, so each batch scans only its own files.
        source, batch_key = validated, (
            "stored_in" if len(validated.inputFiles()) >= n_batches else "path"
        )
    # When overwriting a run that had more batches, rewrite the extra batch folders as empty.
    n_folders = max(
        n_batches, len(Location(spark, output.path("staged")).children("batch_no="))
    )
    batch_names = [f"staged/batch_no={batch_no}" for batch_no in range(n_folders)]

    def compute_batch(batch_no: int) -> DataFrame:
        return spectra_of(
            source.filter(f"pmod(xxhash64({batch_key}), {n_batches}) = {batch_no}"),
            spec,
        )

    batches = [
        output.table(name, partial(compute_batch, batch_no))
        for batch_no, name in enumerate(batch_names)
    ]
    staged = spark.read.schema(batches[0].schema).parquet(
        *map(output.path, batch_names)
    )
    preview_df = staged.selectExpr(
        "id", "channel", "slice(spectrum, 1, 4) AS first_values"
    )
    quarantine, csv_folder, preview_rows = run_concurrently(
        spark,
        lambda: output.table("quarantine", get_rejected_recordings(catalog)),
        lambda: output.step(
            "spectra_csv",
            partial(csv_files.write_spectra, staged, single_file=single_file),
        ),
        lambda: count_and_preview(preview_df).collect(),
    )
    n_rows = preview_rows[0].n_rows if preview_rows else 0
    output.report(
        "summary",
        {
            "n_rows": n_rows,
            "preview": [dict(zip(preview_df.columns, row)) for row in preview_rows],
        },
    )
    factors = (
        None
        if spec.rates is None
        else output.table("factors", downsampling_factors(catalog, spec.rates))
    )
    return ExtractionResult(staged, quarantine, csv_folder, n_rows, factors)


def _get_batch_count(catalog: DataFrame, output: JobOutput) -> int:
    """Derive the batch count from the input size. It is saved so that a run can resume on a different cluster."""

    def write_batch_count(path: str, mode: str) -> None:
        batch_bytes = BATCH_BYTES_PER_PARTITION * get_parallelism(output.spark)
        n_batches = total_body_bytes(catalog.filter("status = 'ok'")) // batch_bytes + 1
        Location(output.spark, f"{path}/n_batches").write_text(
            str(n_batches), overwrite=mode == "overwrite"
        )

    return int(
        Location(
            output.spark, f"{output.step('plan', write_batch_count)}/n_batches"
        ).read_text()
    )


def check_recordings(
    files: DataFrame, output: JobOutput, subfolder: str = "data"
) -> DataFrame:
    """Write each file's validation status and a quarantine table of the rejected recordings."""
    validated = validate_recordings(files, subfolders=[subfolder])
    statuses = output.table("statuses", validated.select(*FILE_COLUMNS))
    output.table("quarantine", get_rejected_recordings(statuses))
    return statuses


def extract_welch_features(validated: DataFrame, output: JobOutput) -> DataFrame:
    """Write each valid recording's Welch PSDs at the nominal rate, and quarantine the rejected recordings."""
    decoded = output.table("decoded", welch_psd(EdfSignals(validated, FILE_COLUMNS)))
    valid_psds = decoded.filter("status = 'ok'").select(
        "id", "channel", "n_frames", "psd"
    )
    densities, _ = run_concurrently(
        output.spark,
        lambda: output.table("densities", valid_psds),
        lambda: output.table("quarantine", get_rejected_recordings(decoded)),
    )
    return densities


def screen_recordings(
    validated: DataFrame,
    models: DataFrame,
    output: JobOutput,
    spec: FeatureSpec = FEATURES,
) -> DataFrame:
    """Score each valid recording with every model, and write the scores and the ``unscored`` files with reasons."""
    decoded = output.table("decoded", spectra_of(validated, spec, FILE_COLUMNS))
    features = assemble_features(decoded, spec.channels, spec.resolution)
    non_finite = (
        decoded.filter(f"status = 'ok' AND NOT {all_finite('spectrum')}")
        .groupBy("path", "id")
        .agg(
            F.expr("'not_finite' AS reason"),
            F.expr("array_join(sort_array(collect_list(channel)), ',') AS channels"),
        )
    )
    scores, _ = run_concurrently(
        output.spark,
        lambda: output.table("scores", lambda: predict(features, models)),
        lambda: output.table(
            "unscored", get_rejected_recordings(decoded).unionByName(non_finite)
        ),
    )
    return scores
