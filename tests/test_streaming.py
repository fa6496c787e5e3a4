"""Tests for streaming jobs across restarts, with input ordered to trigger updates and deletes."""

import shutil

import numpy as np
import pytest

from noctispec.queries.common import explode_by_bin, explode_by_position
from noctispec.settings import FeatureSpec
from noctispec.sources.study import SCHEMAS
from noctispec.streaming import signals
from noctispec.streaming.cohort import (
    StreamingCohort,
    StreamingFeatures,
    StreamingScores,
)
from noctispec.streaming.metrics import StreamingConfusionMatrix
from noctispec.streaming.recordings import (
    StreamingBlockStore,
    StreamingRecordingSpectra,
)
from noctispec.streaming.runtime import run_until_idle
from noctispec.streaming.signals import (
    create_streaming_periodogram,
    create_streaming_welch_psd,
    runs_from_blocks,
    runs_from_samples,
)
from tests.awkward_study import NOON
from tests.builders import make_edf_bytes, make_noise, make_sleep_signals, table
from tests.plain import transforms
from tests.plain.study import assert_rows

TWO_FEATURE_SPEC = FeatureSpec(channels=("EEG", "ECG"), resolution=1)
IDENTITY_HEADER = ("r", 0, "EEG", "uV", 0.0, 1.0, 0, 1, 125, 1.0)


class StreamInputDirectory:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._name = name
        self._folder = folder / name
        self._folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self._folder))

    def deliver(self, *rows):
        table(self._spark, self._name, rows).coalesce(1).write.mode("append").parquet(
            str(self._folder)
        )


@pytest.fixture(autouse=True)
def few_state_partitions(setting):
    setting("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a job after an upsert, before Spark commits the micro-batch, then restarts it."""

    def run(writer, target_table):
        upsert = target_table.upsert

        def upsert_then_fail(df, batch_id):
            upsert(df, batch_id)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(target_table, "upsert", upsert_then_fail)
            run_until_idle(writer)
        run_until_idle(writer)

    return run


def test_confusion_matrix_counts_each_row_exactly_once(
    spark, tmp_path, run_with_a_stop
):
    source = StreamInputDirectory(spark, tmp_path, "risk_scores")
    job = StreamingConfusionMatrix(spark, str(tmp_path / "job"))
    true_positive = (1, "a", "test", 1.0, 0.9)
    source.deliver(true_positive, true_positive)
    run_with_a_stop(job.writer(source.stream), job.table)
    assert job.table.read().select("tp", "fn").collect() == [(2, 0)]
    source.deliver(true_positive, (1, "b", "TEST", 1.0, 0.5))
    run_until_idle(job.writer(source.stream))
    assert job.table.read().select("tp", "fn", "accuracy").collect() == [(3, 1, 0.75)]


def test_periodogram_handles_late_duplicate_and_appended_samples(
    spark, tmp_path, run_with_a_stop
):
    source = StreamInputDirectory(spark, tmp_path, "signal_samples")
    job = create_streaming_periodogram(spark, str(tmp_path / "job"), tile_samples=250)
    values, ingested_samples = np.random.default_rng(7).normal(size=3000).tolist(), {}
    for sample_indices in (range(200, 620), [*range(0, 300), *range(2900, 3000)]):
        ingested_samples |= {t: values[t] for t in sample_indices}
        source.deliver(*[("r", "EEG", t, values[t]) for t in sample_indices])
        run_with_a_stop(job.writer(runs_from_samples(source.stream)), job.table)
        log_powers = transforms.resample_to_standard_grid(
            transforms.expected_log_powers(transforms.log_power(ingested_samples))
        )
        expected = [
            (pos, len(ingested_samples), value) for pos, value in enumerate(log_powers)
        ]
        assert_rows(
            explode_by_position(
                job.table.read(), "pos", "n_samples", "log_power"
            ).toArrow(),
            expected,
            1,
        )


def test_small_append_to_long_signal_updates_only_affected_tiles(
    spark, tmp_path, monkeypatch
):
    source = StreamInputDirectory(spark, tmp_path, "signal_samples")
    job = create_streaming_periodogram(spark, str(tmp_path / "job"), tile_samples=250)
    change_counts = []
    refresh = job._refresh

    def count_and_refresh(changes_df, batch_id):
        change_counts.append(changes_df.persist().count())
        refresh(changes_df, batch_id)

    monkeypatch.setattr(job, "_refresh", count_and_refresh)
    original_conf = spark.conf.getAll
    for sample_indices in (range(25_000), range(25_000, 25_010)):
        source.deliver(*[("r", "EEG", t, 1.0) for t in sample_indices])
        run_until_idle(job.writer(runs_from_samples(source.stream)))
    assert change_counts == [2 * 100, 2 * 2] and job._sums.history().count() <= 2 * 3
    assert job.table.read().first().n_samples == 25_010
    assert spark.conf.getAll == original_conf


def test_state_run_length_encodes_versions_and_retracts_large_values_exactly():
    assert signals._run_length_encode(np.zeros(7500, np.int64)).tolist() == [
        [0],
        [7500],
    ]
    total = signals._compensated_add((0.0, 0.0), np.array([0.1, 1e18]).tobytes())
    assert (
        sum(signals._compensated_add(total, np.array([-1e18, 0.2]).tobytes()))
        == 0.1 + 0.2
    )


def test_superseded_block_is_retracted_and_stale_block_is_ignored(
    spark, tmp_path, run_with_a_stop
):
    source = StreamInputDirectory(spark, tmp_path, "signal_blocks")
    headers_df = table(spark, "channel_headers", [IDENTITY_HEADER])
    psd_job = create_streaming_welch_psd(
        spark, str(tmp_path / "densities"), tile_samples=250
    )
    store = StreamingBlockStore(spark, str(tmp_path / "store"))

    def make_block(block_no, record_no, n_samples=125):
        return (
            block_no,
            "r",
            0,
            record_no,
            NOON,
            make_noise(n_samples, block_no).tolist(),
        )

    source.deliver(
        make_block(10, 0), make_block(11, 1), make_block(12, 2), make_block(13, 7)
    )
    run_with_a_stop(
        psd_job.writer(runs_from_blocks(source.stream, headers_df)), psd_job.table
    )
    run_with_a_stop(store.writer(source.stream, headers_df), store.blocks)
    source.deliver(make_block(20, 2), make_block(1, 1), make_block(21, 0, n_samples=3))
    run_until_idle(psd_job.writer(runs_from_blocks(source.stream, headers_df)))
    run_until_idle(store.writer(source.stream, headers_df))

    latest_block_by_record = {0: 10, 1: 11, 2: 20, 7: 13}
    series = {
        t: float(value)
        for record_no, block_no in latest_block_by_record.items()
        for t, value in enumerate(make_noise(125, block_no), 125 * record_no)
    }
    spectra = transforms.spectra(series).values()
    expected = [
        (k, len(spectra), psd) for k, psd in enumerate(transforms.expected_psd(spectra))
    ]
    assert_rows(
        explode_by_bin(psd_job.table.read()).select("bin", "n_frames", "psd").toArrow(),
        expected,
        1,
    )
    assert (
        dict(store.blocks.read().select("record_no", "block_no").collect())
        == latest_block_by_record
    )
    assert store.quarantine.read().select("block_no", "fault").collect() == [
        (21, "wrong_length")
    ]


def test_watcher_ingests_all_files_and_prefers_resent_file_on_timestamp_tie(
    spark, tmp_path, run_with_a_stop
):
    input_dir = tmp_path / "sleep lab"
    job = StreamingRecordingSpectra(spark, str(tmp_path / "job"))
    (input_dir / "data/resent").mkdir(parents=True)
    (input_dir / "data/resent/v-1.edf").write_bytes(
        make_edf_bytes(make_sleep_signals(2, 1))
    )
    (input_dir / "data/v-2 (1).edf").write_bytes(b"not a recording")
    (input_dir / "data/v-3.edf").write_bytes(b"")
    run_with_a_stop(job.watcher(str(input_dir)), job.spectra)
    (input_dir / "data/_x.edf").write_bytes(make_edf_bytes(make_sleep_signals(2, 3)))
    (input_dir / "data/v-1.edf").write_bytes(make_edf_bytes(make_sleep_signals(2, 2)))
    shutil.copystat(input_dir / "data/resent/v-1.edf", input_dir / "data/v-1.edf")
    run_until_idle(job.watcher(str(input_dir)))
    paths = sorted(row.path for row in job.spectra.read().collect())
    assert paths == ["data/_x.edf"] * 3 + ["data/resent/v-1.edf"] * 3
    assert sorted(job.quarantine.history().select("path", "reason").collect()) == [
        ("data/v-2 (1).edf", "bad_header"),
        ("data/v-3.edf", "bad_header"),
    ]


def test_features_and_scores_are_retracted_when_spectrum_is_truncated(
    spark, tmp_path, run_with_a_stop
):
    source = StreamInputDirectory(spark, tmp_path, "spectrum_lines")
    features_job = StreamingFeatures(
        spark, str(tmp_path / "features"), TWO_FEATURE_SPEC
    )
    scores_job = StreamingScores(spark, str(tmp_path / "scores"), TWO_FEATURE_SPEC)
    sum_model_df = table(
        spark, "saved_models", [(1, "None", 0.0, [1.0, 1.0], [0.0, 0.0], [1.0, 1.0])]
    )

    source.deliver(
        (5, 0, "EEG", "1", "a"), (6, 0, "ECG", "2", "a"), (7, 0, "ECG", "3", "b")
    )
    run_with_a_stop(features_job.writer(source.stream), features_job.table)
    run_with_a_stop(scores_job.writer(source.stream, sum_model_df), scores_job.table)
    assert scores_job.table.read().select("id", "margin").collect() == [("a", 3)]

    source.deliver(
        (8, 1, "EEG", "1,1", "a"), (1, 1, "ECG", "9", "b"), (2, 1, "EEG", "4", "b")
    )
    run_until_idle(features_job.writer(source.stream))
    run_until_idle(scores_job.writer(source.stream, sum_model_df))
    assert sorted(
        features_job.table.read().select("id", "n_ready", "features").collect()
    ) == [
        ("a", 1, None),
        ("b", 2, [4, 3]),
    ]
    assert scores_job.table.read().select("id", "margin").collect() == [("b", 7)]


def test_cohort_inserts_updates_and_deletes_members(spark, tmp_path, run_with_a_stop):
    spectra_source = StreamInputDirectory(spark, tmp_path, "spectrum_lines")
    outcomes_source = StreamInputDirectory(spark, tmp_path, "outcome_lines")
    job = StreamingCohort(
        spark, str(tmp_path / "job"), FeatureSpec(channels=("EEG",), resolution=1)
    )

    def make_outcome(line_no, subject_id):
        return line_no, None, str(subject_id), None, None, "1", None

    def collect_members():
        return sorted(
            job.table.read().select("id", "outcome_line", "features").collect()
        )

    spectra_source.deliver(
        (1, 0, "EEG", "1", "v-1"), (2, 0, "EEG", "2", "v-2"), (3, 0, "EEG", "3", "v-3")
    )
    outcomes_source.deliver(
        make_outcome(10, 1), make_outcome(20, 2), make_outcome(40, 4)
    )
    run_with_a_stop(
        job.writer(spectra_source.stream, outcomes_source.stream), job.table
    )
    assert collect_members() == [("v-1", 10, [1]), ("v-2", 20, [2])]

    spectra_source.deliver(
        (4, 1, "EEG", "NaN", "v-1"),
        (5, 1, "EEG", "7", "v-2"),
        (6, 1, "EEG", "4", "v-4"),
    )
    outcomes_source.deliver(
        make_outcome(11, 1), make_outcome(21, 2), make_outcome(30, 3)
    )
    run_until_idle(job.writer(spectra_source.stream, outcomes_source.stream))
    assert collect_members() == [
        ("v-2", 20, [7]),
        ("v-2", 21, [7]),
        ("v-3", 30, [3]),
        ("v-4", 40, [4]),
    ]
