"""The jobs as commands: ``python -m noctispec COMMAND ...``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from noctispec.jobs.cohort import build_cohort, build_cohorts_by_resolution, load_cohort
from noctispec.jobs.diagnosis import recordings_to_diagnosis
from noctispec.jobs.evaluation import Evaluation, evaluate_classifier
from noctispec.jobs.extraction import extract_features, screen_recordings
from noctispec.jobs.intake import recover_csv
from noctispec.jobs.output import SAVE_MODES, JobOutput, log
from noctispec.jobs.spectra_store import INPUT_SUBFOLDERS, RecordingSpectra
from noctispec.jobs.training import load_models, train_classifier
from noctispec.operators.class_weights import WEIGHTINGS
from noctispec.operators.logistic import TOLERANCE
from noctispec.operators.recordings import validate_recordings
from noctispec.operators.splits import SPLITS
from noctispec.plans.session import SMALL_TASK_CONF, scoped_defaults
from noctispec.settings import FEATURES, FRAMING, NOMINAL_RATES, FeatureSpec, Framing
from noctispec.sources.recording_files import read_folder


def _spec(args: argparse.Namespace) -> FeatureSpec:
    def per_channel(values: list[int]) -> list[int]:
        if len(values) not in (1, len(args.channels)):
            raise SystemExit("give one frame length and hop, or one for each channel")
        return values * (len(args.channels) // len(values))

    settings = zip(args.channels, per_channel(args.frame_length), per_channel(args.hop))
    framing = {
        channel: Framing(length, hop, args.taper_ratio)
        for channel, length, hop in settings
    }
    return FeatureSpec(
        tuple(args.channels),
        framing,
        args.resolution,
        NOMINAL_RATES if args.downsample else None,
    )


def _show(evaluation: Evaluation) -> None:
    evaluation.confusion.show()
    evaluation.auc.show()


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of EDF recordings into log spectra, staged as Parquet and delivered as CSV."""
    extract_features(
        spark,
        args.recordings,
        args.output,
        args.mode,
        subfolder=args.subfolder,
        spec=_spec(args),
        n_batches=args.batches,
        single_file=args.single_file,
    )


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the sound records of damaged spectra and outcomes CSVs, and quarantine their broken lines."""
    recover_csv(
        spark, args.spectra, args.outcomes, args.output, args.mode, strict=args.strict
    )


def cohort(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join spectra with outcomes, standardise the features, and split into train and test."""
    places = args.spectra, args.outcomes, args.output, args.mode
    build_cohort(
        spark,
        *places,
        spec=_spec(args),
        infer_resolution=args.infer_resolution,
        strict=args.strict
    )


def cohorts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build one cohort for each resolution that the spectra have."""
    places = args.spectra, args.outcomes, args.output, args.mode
    build_cohorts_by_resolution(
        spark, *places, channels=args.channels, strict=args.strict
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a cross-validated logistic model on a stored cohort."""
    fitting = args.weighting, args.folds, args.tolerance
    output = JobOutput(
        spark, args.output, args.mode, (args.cohort, args.resolution, *fitting)
    )
    train_classifier(load_cohort(spark, args.cohort, args.resolution), output, *fitting)


def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a trained model's confusion matrix, ROC curve and AUC on one set of a stored cohort."""
    output = JobOutput(
        spark,
        args.output,
        args.mode,
        (args.cohort, args.resolution, args.training, args.set),
    )
    members = load_cohort(spark, args.cohort, args.resolution).members
    _show(
        evaluate_classifier(
            members, load_models(spark, args.training), output, args.set
        )
    )


def diagnose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run extraction, cohort building, training and evaluation in one go."""
    run = recordings_to_diagnosis(
        read_folder(spark, args.recordings, args.subfolder),
        args.outcomes,
        args.output,
        args.mode,
        subfolder=args.subfolder,
        spec=_spec(args),
        n_batches=args.batches,
        weighting=args.weighting,
        n_folds=args.folds,
        tolerance=args.tolerance,
        strict=args.strict,
    )
    _show(run.evaluation)


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score unlabelled recordings with a trained model."""
    spec = _spec(args)
    output = JobOutput(
        spark,
        args.output,
        args.mode,
        (args.recordings, args.subfolder, args.training, spec),
    )
    files = read_folder(spark, args.recordings, args.subfolder)
    validated = validate_recordings(files, spec.channels, [args.subfolder])
    screen_recordings(validated, load_models(spark, args.training), output, spec).show()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the spectra of one named delivery of recordings into a stored table."""
    store = RecordingSpectra(spark, args.store, _spec(args))
    store.merge(read_folder(spark, args.recordings, args.subfolder), args.delivery)


_PATHS = {
    "recordings": "folder whose subfolder holds the .edf files",
    "spectra": "folder of spectra CSV files",
    "outcomes": "outcomes CSV",
    "cohort": "output folder of the cohort or cohorts command",
    "training": "output folder of the train command",
    "store": "folder of the stored table",
    "delivery": "a name for this delivery; repeating it changes nothing",
    "output": "folder to write to",
}


def _parser() -> argparse.ArgumentParser:
    groups = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    saving, parsing, features, reading, batching, fitting, picking = groups
    saving.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default=SAVE_MODES[0],
        help="what to do if the output exists",
    )
    parsing.add_argument(
        "--strict",
        action="store_true",
        help="fail at a broken CSV line instead of quarantining it",
    )
    features.add_argument(
        "--channels",
        nargs="+",
        default=FEATURES.channels,
        help="labels, in feature order",
    )
    features.add_argument(
        "--frame-length",
        nargs="+",
        type=int,
        default=[FRAMING.length],
        help="samples per frame",
    )
    features.add_argument(
        "--hop",
        nargs="+",
        type=int,
        default=[FRAMING.hop],
        help="samples between frames",
    )
    features.add_argument(
        "--taper-ratio",
        type=float,
        default=FRAMING.taper_ratio,
        help="tapered share of a frame",
    )
    features.add_argument(
        "--resolution",
        type=int,
        default=FEATURES.resolution,
        help="values per spectrum",
    )
    features.add_argument(
        "--downsample",
        action="store_true",
        help="lower signals to their nominal rate first",
    )
    reading.add_argument(
        "--subfolder",
        default="data",
        help="where the files lie; '' for the folder itself",
    )
    batching.add_argument(
        "--batches",
        type=int,
        help="batches that a resumed run can keep; by default, by size",
    )
    fitting.add_argument(
        "--weighting", choices=WEIGHTINGS, default=WEIGHTINGS[0], help="class weights"
    )
    fitting.add_argument("--folds", type=int, default=10, help="cross-validation folds")
    fitting.add_argument(
        "--tolerance",
        type=float,
        default=TOLERANCE,
        help="relative gain at which a fit stops",
    )
    picking.add_argument(
        "--resolution",
        type=int,
        help="which of several cohorts; by default the first recording's",
    )

    parser = argparse.ArgumentParser(
        prog="noctispec", description="Spectral features and diagnosis models."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        run, paths: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=options
        )
        for name in paths.split():
            command.add_argument(name, help=_PATHS[name])
        command.set_defaults(run=run)
        return command

    extracting = add(extract, "recordings output", saving, features, reading, batching)
    extracting.add_argument(
        "--single-file", action="store_true", help="deliver one CSV file"
    )
    add(recover, "spectra outcomes output", saving, parsing)
    joining = add(cohort, "spectra outcomes output", saving, parsing, features)
    joining.add_argument(
        "--infer-resolution",
        action="store_true",
        help="use the resolution that most spectra have",
    )
    sorting = add(cohorts, "spectra outcomes output", saving, parsing)
    sorting.add_argument(
        "--channels",
        nargs="+",
        default=FEATURES.channels,
        help="labels, in feature order",
    )
    add(train, "cohort output", saving, fitting, picking)
    evaluating = add(evaluate, "cohort training output", saving, picking)
    evaluating.add_argument(
        "--set",
        type=str.lower,
        choices=SPLITS,
        default="test",
        help="members to evaluate on",
    )
    add(
        diagnose,
        "recordings outcomes output",
        saving,
        parsing,
        features,
        reading,
        batching,
        fitting,
    )
    add(screen, "recordings training output", saving, features, reading)
    merging = add(merge, "recordings store delivery", features)
    merging.add_argument(
        "--subfolder",
        choices=INPUT_SUBFOLDERS,
        default="data",
        help="where the files lie",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in one configured by ``spark-submit``."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("noctispec").getOrCreate()
    with scoped_defaults(spark, SMALL_TASK_CONF):
        args.run(spark, args)
