"""Incrementally update features, scores and the labelled cohort as spectra and diagnoses arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from noctispec.functions.numbers import all_finite
from noctispec.operators.cohort import (
    MEMBER_KEYS,
    filter_labelled,
    join_by_subject,
    parse_outcomes,
)
from noctispec.operators.scoring import Scorer
from noctispec.operators.spectra import (
    pivot_channels,
    filter_valid_spectra,
    with_features,
)
from noctispec.plans.concurrency import run_concurrently
from noctispec.settings import FEATURES, FeatureSpec
from noctispec.sources.keyed_table import KeyedTable
from noctispec.streaming.runtime import VERSION_COLUMN, for_each_batch, upsert_stateful


def build_feature_updates(
    spectrum_lines: DataFrame, spec: FeatureSpec = FEATURES
) -> DataFrame:
    """Return the latest ``n_ready`` and ``features`` (null if incomplete) for each recording that receives a valid line."""
    spectra = filter_valid_spectra(
        spectrum_lines.filter(F.col("channel").isin(*spec.channels))
    )
    return with_features(pivot_channels(spectra, spec.channels), spec.resolution)


class StreamingFeatures:
    """Maintains one feature row per recording from spectra that arrive per channel and may be replaced."""

    def __init__(self, spark: SparkSession, folder: str, spec: FeatureSpec = FEATURES):
        self.table = KeyedTable(spark, f"{folder}/features", ["id"], [VERSION_COLUMN])
        self._folder = folder
        self._spec = spec

    def writer(self, spectrum_lines: DataFrame) -> DataStreamWriter:
        updates = build_feature_updates(spectrum_lines, self._spec)
        return for_each_batch(
            updates, self._folder, partial(upsert_stateful, self.table)
        )


class StreamingScores:
    """Maintains each model's score for every complete recording. Scores are deleted if a recording becomes incomplete."""

    def __init__(self, spark: SparkSession, folder: str, spec: FeatureSpec = FEATURES):
        self.table = KeyedTable(
            spark, f"{folder}/scores", ["model_id", "id"], [VERSION_COLUMN]
        )
        self._folder = folder
        self._spec = spec

    def writer(self, spectrum_lines: DataFrame, models: DataFrame) -> DataStreamWriter:
        scorer = Scorer(models)

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            updates = batch.selectExpr(
                "id", "features", "isnull(features) AS removed", VERSION_COLUMN
            )
            upsert_stateful(self.table, scorer(updates), batch_id)

        return for_each_batch(
            build_feature_updates(spectrum_lines, self._spec),
            self._folder,
            upsert_batch,
        )


class StreamingCohort:
    """Maintains the result of ``join_outcomes``, whether a recording or its diagnosis arrives first.

    Spark's stream-stream join cannot retract a joined row, which is required when a spectrum is replaced.
    Instead, both sides are stored, and each micro-batch joins only its changes with the other side.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: FeatureSpec = FEATURES):
        self.table = KeyedTable(
            spark, f"{folder}/members", MEMBER_KEYS, [VERSION_COLUMN]
        )
        self._recordings = KeyedTable(
            spark, f"{folder}/recordings", ["id"], [VERSION_COLUMN]
        )
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", ["outcome_line"], [VERSION_COLUMN]
        )
        self._folder = folder
        self._spec = spec

    def writer(
        self, spectrum_lines: DataFrame, outcome_lines: DataFrame
    ) -> DataStreamWriter:
        recordings = build_feature_updates(spectrum_lines, self._spec).selectExpr(
            "id",
            "subject_id",
            f"if({all_finite('features')}, features, NULL) AS features",
        )
        updates = recordings.unionByName(
            filter_labelled(parse_outcomes(outcome_lines)), allowMissingColumns=True
        )
        return for_each_batch(updates, self._folder, self._apply)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.count()
            recordings = batch.filter("id IS NOT NULL AND subject_id IS NOT NULL").drop(
                "outcome_line", "label"
            )
            outcomes = batch.filter("id IS NULL").drop("id", "features")
            new_recordings, new_outcomes = run_concurrently(
                batch.sparkSession,
                lambda: self._recordings.upsert(recordings, batch_id),
                lambda: self._outcomes.upsert(outcomes, batch_id),
            )
        finally:
            batch.unpersist()

        matching_outcomes = self._outcomes.read(
            matching=new_recordings.select("subject_id")
        )
        unchanged_recordings = self._recordings.read(
            matching=new_outcomes.select("subject_id")
        ).filter(f"{VERSION_COLUMN} < {batch_id} AND features IS NOT NULL")
        changes = join_by_subject(
            new_recordings, matching_outcomes.drop(VERSION_COLUMN)
        ).unionByName(
            join_by_subject(unchanged_recordings.drop(VERSION_COLUMN), new_outcomes)
        )
        self.table.upsert(
            changes.selectExpr("*", "isnull(features) AS removed"), batch_id
        )
