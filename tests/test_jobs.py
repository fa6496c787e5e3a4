"""Tests for batch job outputs and their behaviour on failure, resume and rerun."""

import json
import re

import numpy as np
import pytest

from noctispec import cli
from noctispec.jobs import extraction, spectra_store
from noctispec.jobs.cohort import build_cohort, load_cohort
from noctispec.jobs.output import JobOutput
from noctispec.operators.calibration import calibrate, downsample
from noctispec.operators.recordings import (
    filter_readable_recordings,
    validate_recordings,
)
from noctispec.operators.spectra import filter_valid_spectra
from noctispec.plans.arrow import create_local_df
from noctispec.plans.session import get_parallelism
from noctispec.queries import common
from noctispec.settings import FeatureSpec
from noctispec.sources import csv_files, edf_body, staging
from noctispec.sources.keyed_table import KeyedTable
from noctispec.sources.recording_files import read_archive, read_folder, unpack_archive
from noctispec.sources.study import read_table
from tests.awkward_study import NOON
from tests.builders import (
    Signal,
    make_edf_bytes,
    make_sleep_signals,
    make_spectrum_text,
    table,
)
from tests.plain import cohort as plain_cohort
from tests.plain import recordings as plain_recordings


def write_recordings(folder, n_subjects):
    """Write one recording per subject, plus a corrupt file. Odd subjects have a 10 Hz tone injected into their EEG."""
    (folder / "data").mkdir(parents=True)
    for subject in range(n_subjects):
        signals = make_sleep_signals(6, subject)
        signals[0].digital = signals[0].digital + subject % 2 * 9000 * np.sin(
            2 * np.pi * 10 * np.arange(750) / 125
        )
        (folder / f"data/visit1-{subject}.edf").write_bytes(make_edf_bytes(signals))
    (folder / "data/visit1-999.edf").write_bytes(b"")
    return str(folder)


def with_write_failure(df):
    """Return the DataFrame with a filter that raises when evaluated, so that writing it fails."""
    return df.filter("raise_error(concat('stopped at ', id)) IS NULL")


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_failed_extraction_resumes_after_completed_batches(
    spark, tmp_path, monkeypatch
):
    recordings = write_recordings(tmp_path / "in", 12)
    out = tmp_path / "out"
    write_table = JobOutput.table

    def fail_on_last_batch(self, name, rows):
        return write_table(
            self,
            name,
            with_write_failure(rows()) if name == "staged/batch_no=2" else rows,
        )

    def extract(mode, **kwargs):
        return extraction.extract_features(
            spark, recordings, str(out), mode, n_batches=3, single_file=True, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        patch.setattr(JobOutput, "table", fail_on_last_batch)
        extract("errorifexists")
    mtimes_before = get_part_file_mtimes(out / "staged")
    assert {path.parent.name for path in mtimes_before} == {"batch_no=0", "batch_no=1"}

    with pytest.raises(FileExistsError):
        extract("errorifexists")
    with pytest.raises(ValueError, match="other settings"):
        extract("resume", spec=FeatureSpec(resolution=10))
    run = extract("resume")
    assert mtimes_before.items() < get_part_file_mtimes(out / "staged").items()
    assert (
        run.n_rows
        == spark.read.parquet(str(out / "staged"))
        .select("id", "channel")
        .distinct()
        .count()
        == 36
    )
    assert run.quarantine.select("path", "reason").collect() == [
        ("data/visit1-999.edf", "bad_header")
    ]

    (csv_path,) = (out / "spectra_csv").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    summary = json.loads((out / "summary.json").read_text())
    assert (header, len(lines), summary["n_rows"], len(summary["preview"])) == (
        "Channel,value,id",
        36,
        36,
        20,
    )


@pytest.mark.parametrize("source", ["folder", "archive"])
def test_batch_count_scales_with_input_size_and_resume_skips_completed_batches(
    spark, tmp_path, monkeypatch, source
):
    recordings = write_recordings(tmp_path / "in", 24)
    out = str(tmp_path / "out")
    files_df = read_folder(spark, recordings)
    if source == "archive":
        rows = [
            (f"data/{path.name}", NOON, path.read_bytes())
            for path in (tmp_path / "in/data").iterdir()
        ]
        table(spark, "edf_files", rows).repartition(8).write.parquet(
            str(tmp_path / "archive")
        )
        files_df = read_archive(spark.read.parquet(str(tmp_path / "archive")))
    # The 24 recordings contain 108,000 bytes of samples.
    monkeypatch.setattr(
        extraction, "BATCH_BYTES_PER_PARTITION", 30_000 // get_parallelism(spark)
    )
    original_spectra_of = extraction.spectra_of
    batch_dfs = []

    def fail_once_on_third_batch(validated_df, spec):
        batch_dfs.append(original_spectra_of(validated_df, spec))
        if len(batch_dfs) == 3:
            raise RuntimeError("stopped halfway")
        return batch_dfs[-1]

    monkeypatch.setattr(extraction, "spectra_of", fail_once_on_third_batch)
    with pytest.raises(RuntimeError, match="stopped halfway"):
        extraction.extract_validated(
            validate_recordings(files_df), JobOutput(spark, out)
        )
    mtimes_before = get_part_file_mtimes(tmp_path / "out/staged")
    assert {path.parent.name for path in mtimes_before} == {"batch_no=0", "batch_no=1"}

    monkeypatch.setattr(extraction, "BATCH_BYTES_PER_PARTITION", 1 << 30)
    run = extraction.extract_validated(
        validate_recordings(files_df), JobOutput(spark, out, "resume")
    )
    assert (
        len(batch_dfs) == 3 + 2
        and mtimes_before.items()
        < get_part_file_mtimes(tmp_path / "out/staged").items()
    )
    assert run.n_rows == run.spectra.select("id", "channel").distinct().count() == 72
    if source == "archive":
        plan = batch_dfs[0]._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"FileScan.*DataFilters.*file_path", plan)


def test_decode_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(edf_body, "TASK_BYTES", 45)
    spectra_df = extraction.spectra_of(
        validate_recordings(read_folder(spark, write_recordings(tmp_path, 10)))
    )
    assert (
        ", 1000), REPARTITION_BY_NUM"
        in spectra_df._jdf.queryExecution().executedPlan().toString()
    )


def test_signal_is_downsampled_to_nominal_rate(spark):
    ramps = [
        Signal(label, np.arange(2 * rate), rate, (0, 2), (0, 1))
        for label, rate in (("EEG", 375), ("ECG", 125))
    ]
    files_df = read_archive(
        table(spark, "edf_files", [("data/v-1.edf", NOON, make_edf_bytes(ramps))])
    )
    rates_df = table(spark, "nominal_rates", [("EEG", 125), ("ECG", 125)])
    samples_df = calibrate(
        downsample(
            edf_body.read_digital_records(filter_readable_recordings(files_df)),
            rates_df,
        )
    )
    expected = [("v-1", 0, t, 2 * (3 * t + 1)) for t in range(250)] + [
        ("v-1", 1, t, 2 * t) for t in range(250)
    ]
    assert sorted(samples_df.collect()) == expected


def test_overwriting_with_fewer_batches_leaves_no_stale_spectra(spark, tmp_path):
    recordings = write_recordings(tmp_path / "in", 6)
    out = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="no folder"):
        extraction.extract_features(spark, recordings, out, subfolder="mistyped")
    extraction.extract_features(spark, recordings, out, n_batches=2)
    extraction.extract_features(spark, recordings, out, "overwrite", n_batches=1)
    assert spark.read.parquet(f"{out}/staged").count() == 18


def test_resume_after_overwrite_does_not_reuse_stale_outputs(spark, tmp_path):
    first_run = JobOutput(spark, str(tmp_path))
    for name in ("a", "b"):
        first_run.table(name, spark.range(1))
    JobOutput(spark, str(tmp_path), "overwrite").table("a", spark.range(2))
    resumed_run = JobOutput(spark, str(tmp_path), "resume")
    assert [resumed_run.table(name, spark.range(3)).count() for name in ("a", "b")] == [
        2,
        3,
    ]
    with pytest.raises(ValueError, match="save mode"):
        JobOutput(spark, str(tmp_path), "append")


def test_cli_detects_injected_tone_end_to_end(spark, tmp_path):
    recordings = write_recordings(tmp_path / "in", 62)
    outcomes = tmp_path / "outcomes.csv"
    out = tmp_path / "out"
    # Synthetic diagnoses: subject 60 has a null label, and subject 61 has no outcome row.
    outcomes.write_text(
        "any_cvd,site,nsrrid\n"
        + "".join(f"{s % 2},x,{s}\n" for s in range(60))
        + ",x,60\n"
    )
    feature_args = [
        "--channels",
        "EEG",
        "ECG",
        "--frame-length",
        "25",
        "20",
        "--hop",
        "25",
        "10",
        "--resolution",
        "12",
    ]

    def run_cli(*args):
        cli.main([str(arg) for arg in args])

    def read_output(name):
        return spark.read.parquet(str(out / name))

    run_cli("diagnose", recordings, outcomes, out / "all", "--folds", 3, *feature_args)
    assert read_output("all/evaluation/auc").first().auc > 0.9
    assert sorted(read_output("all/cohort/excluded_recordings").collect()) == [
        ("visit1-60", "null_label", None),
        ("visit1-61", "no_outcome", None),
    ]
    assert {
        row.subject_id
        for row in read_output("all/cohort/unlabelled_subjects").collect()
    } == {60, 61}
    cohort_counts = json.loads((out / "all/cohort/summary.json").read_text())
    assert cohort_counts == {"members": 60, "no_outcome": 1, "null_label": 1}
    mtimes_before = get_part_file_mtimes(out)
    run_cli(
        "diagnose",
        recordings,
        outcomes,
        out / "all",
        "--folds",
        3,
        "--mode",
        "resume",
        *feature_args,
    )
    assert get_part_file_mtimes(out) == mtimes_before

    run_cli("extract", recordings, out / "features", *feature_args)
    run_cli(
        "cohort", out / "features/spectra_csv", outcomes, out / "cohort", *feature_args
    )
    run_cli("train", out / "cohort", out / "model", "--folds", 3)
    assert read_output("model/models").first().coefficients == pytest.approx(
        read_output("all/training/models").first().coefficients
    )
    summary = {
        row["split"]: row
        for row in json.loads((out / "model/summary.json").read_text())
    }
    assert summary["test"]["n_negative"] + summary["test"]["n_positive"] == 15

    run_cli("evaluate", out / "cohort", out / "model", out / "report", "--set", "TRAIN")
    assert sum(row.n for row in read_output("report/confusion").collect()) == 45
    run_cli("screen", recordings, out / "model", out / "screened", *feature_args)
    assert read_output("screened/scores").count() == 62
    run_cli("merge", recordings, out / "store", "first", *feature_args)
    assert (
        spectra_store.RecordingSpectra(spark, str(out / "store")).spectra.read().count()
        == 124
    )


def test_invalid_files_and_lines_are_reported(spark, study, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    rejected = {
        row[:2]
        for row in plain_recordings.validate_recordings(study)
        if row[1] not in ("ok", "ignored")
    }

    def collect_output(name, *columns):
        return {
            tuple(row)
            for row in spark.read.parquet(output.path(name)).select(*columns).collect()
        }

    extraction.check_recordings(
        common.read_archived_files(spark, study.folder), output.part("checked")
    )
    assert collect_output("checked/quarantine", "path", "reason") == rejected

    models_df = read_table(spark, study.folder, "saved_models")
    extraction.screen_recordings(
        common.read_validated_files(spark, study.folder),
        models_df,
        output.part("screened"),
    )
    assert collect_output("screened/unscored", "path", "reason") >= rejected | {
        ("data/flat-800019.edf", "not_finite")
    }

    csv_files.write_spectrum_lines(
        common.spectrum_lines(spark, study.folder), output.path("csv")
    )
    spectra_store.import_spectra_csv(output.path("csv"), output.part("imported"))
    malformed = {
        (row[0], row[3])
        for row in plain_cohort.read_spectra_csv(study)
        if row[3] != "ok"
    }
    assert collect_output("imported/quarantine", "line_no", "status") == malformed


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the folder"):
        unpack_archive(
            table(spark, "edf_files", [("data/../../x.edf", NOON, b"x")]),
            str(tmp_path / "restored"),
        )
    assert not (tmp_path / "x.edf").exists()


def test_csv_without_line_numbers_preserves_line_order(spark, tmp_path):
    (tmp_path / "spectra.csv").write_text(
        'a,b,c\r\nEEG,"9.0,9.0",rec-1\r\nEEG,"1.0,1.0E-5",rec-1\r\n'
    )
    (tmp_path / "notes.txt").write_text("header\nEEG,7,rec-2\n")
    lines_df = filter_valid_spectra(csv_files.read_spectrum_lines(spark, str(tmp_path)))
    assert [(row.id, row.spectrum) for row in sorted(lines_df.collect())] == [
        ("rec-1", [9, 9]),
        ("rec-1", [1, 1e-5]),
    ]


def test_large_csv_files_are_split_and_ordered_by_file_name_and_line(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 8000)
    parts = {"part 0": range(3), "part 1": range(3, 3000), "part 3": range(3001, 3100)}
    for name, numbers in parts.items():
        (tmp_path / f"{name}.csv").write_text(
            "a,b,c\n" + "".join(f'EEG,"{n}",v-1\n' for n in numbers)
        )
    (tmp_path / "part 2.csv").write_text('a,b,c\nEEG,3000,"two\nlines"\n')
    lines_df = csv_files.read_spectrum_lines(spark, str(tmp_path))
    lines = sorted(lines_df.selectExpr("*", "spark_partition_id()").collect())
    assert [int(line.value) for line in lines] == list(range(3100)) and lines[
        3000
    ].id == "two\nlines"
    assert len({line[-1] for line in lines[3:3000]}) >= 4


def test_outcome_keys_do_not_depend_on_input_partitioning(spark, tmp_path, setting):
    # Synthetic diagnoses; every subject appears twice.
    for part in range(4):
        lines = "".join(
            f"{subject % 200},{subject % 2}\n" for subject in range(part, 400, 4)
        )
        (tmp_path / f"{part}.csv").write_text(f"nsrrid,any_cvd\n{lines}")
    baseline = sorted(csv_files.read_outcome_lines(spark, str(tmp_path)).collect())
    setting("spark.sql.files.maxPartitionBytes", 300)
    assert (
        sorted(csv_files.read_outcome_lines(spark, str(tmp_path)).collect()) == baseline
    )
    assert len({line.line_no for line in baseline}) == 400


def test_build_cohort_infers_resolution_when_enabled(spark, tmp_path):
    lines = [
        (s, channel, make_spectrum_text(s, 100 if s else 250))
        for s in range(5)
        for channel in ("EEG", "ECG", "EMG")
    ]
    (tmp_path / "spectra.csv").write_text(
        "a,b,c\n" + "".join(f'{c},"{text}",v-{s}\n' for s, c, text in lines)
    )
    (tmp_path / "outcomes.csv").write_text(
        "nsrrid,any_cvd\n" + "".join(f"{s},{s % 2}\n" for s in range(5))
    )
    paths = [str(tmp_path / name) for name in ("spectra.csv", "outcomes.csv", "cohort")]
    members_df = build_cohort(spark, *paths, infer_resolution=True).members
    assert [len(row.features) for row in members_df.collect()] == [300] * 4


def test_default_cohort_resolution_comes_from_latest_spectrum_of_first_valid_key(
    spark, tmp_path
):
    sizes = {
        "v-1": (4, 4, 4),
        "v-2": (4, 4, 4),
        "v-3": (2, 2, 2),
        "v-4": (4, 2, 4),
        "v-5": (4, 4),
        "v-6": (2, 2, 2),
    }
    lines = [
        ("v-1", "EEG", "#ERR"),
        ("v-9", "SOUND", make_spectrum_text(0, 4)),
        ("v-9", "SOUND", make_spectrum_text(0, 2)),
    ]
    for seed, (name, channel_sizes) in enumerate(sizes.items()):
        lines += [
            (name, channel, make_spectrum_text(seed, n))
            for channel, n in zip(("EEG", "ECG", "EMG"), channel_sizes)
        ]
    numbered_lines = [
        (line_no, 0, channel, value, name)
        for line_no, (name, channel, value) in enumerate(lines)
    ]
    spectra, outcomes, out = (
        str(tmp_path / name) for name in ("spectra", "outcomes.csv", "out")
    )
    csv_files.write_spectrum_lines(
        table(spark, "spectrum_lines", numbered_lines), spectra
    )
    (tmp_path / "outcomes.csv").write_text(
        "nsrrid,any_cvd\n1,0\n2,1\n3,1\n4,0\n5,0\n6,NA\n"
    )
    cli.main(["cohorts", spectra, outcomes, out])

    inferred_cohort = load_cohort(spark, out)
    high_res_cohort = load_cohort(spark, out, resolution=4)
    assert inferred_cohort.members.select("id", "split", "standardized").collect() == [
        ("v-3", "test", [0] * 6)
    ]
    assert (high_res_cohort.members.count(), len(high_res_cohort.scaler.means)) == (
        2,
        12,
    )
    assert sorted(spark.read.parquet(f"{out}/excluded_recordings").collect()) == [
        ("v-4", "wrong_length", "ECG"),
        ("v-5", "missing_channel", "EMG"),
        ("v-6", "null_label", None),
        ("v-9", "missing_channel", "EEG,ECG,EMG"),
    ]
    assert [
        row.subject_id
        for row in spark.read.parquet(f"{out}/unlabelled_subjects").collect()
    ] == [6]
    with pytest.raises(ValueError, match="no cohort at the resolution 3"):
        load_cohort(spark, out, resolution=3)


def test_doubles_round_trip_through_spectra_csv(spark, tmp_path):
    random_doubles = (
        np.random.default_rng(8)
        .integers(-(2**63), 2**63, 5000)
        .view(np.float64)
        .tolist()
    )
    numbers = [
        *random_doubles,
        0.0,
        -0.0,
        1e21,
        1e-7,
        100.0,
        5e-324,
        np.inf,
        -np.inf,
        np.nan,
        -np.nan,
    ]
    df = create_local_df(
        spark,
        [("v-1", "EEG", numbers)],
        "id string, channel string, spectrum array<double>",
    )
    csv_files.write_spectra(df, str(tmp_path / "csv"))
    (actual,) = filter_valid_spectra(
        csv_files.read_spectrum_lines(spark, str(tmp_path / "csv"))
    ).collect()
    assert list(map(repr, actual.spectrum)) == list(map(repr, numbers))


def test_read_outcome_lines_raises_on_missing_label_column(spark, tmp_path):
    (tmp_path / "outcomes.csv").write_text("nsrrid,other\n1,a\n")
    with pytest.raises(ValueError, match="no column named any_cvd"):
        csv_files.read_outcome_lines(spark, str(tmp_path / "outcomes.csv"))


def test_overwriting_staged_batch_preserves_other_partitions(spark, tmp_path):
    folder = str(tmp_path / "staged")
    schema = "id string, batch_no bigint"
    staging.stage_batches(create_local_df(spark, [("a", 1), ("b", 2)], schema), folder)
    replacement_df = create_local_df(spark, [("c", 2)], schema)
    with pytest.raises(Exception, match="already exists"):
        staging.stage_batches(replacement_df, folder)
    staging.stage_batches(replacement_df, folder, overwrite=True)
    assert sorted(staging.read_batches(spark, folder).collect()) == [("a", 1), ("c", 2)]


def test_keyed_table_keeps_highest_version_across_failures_replays_and_snapshots(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], ["version"], snapshot_after=2)

    def make_df(*rows):
        return create_local_df(
            spark, rows, "id string, version int, removed boolean"
        ).repartition(1)

    open_table().upsert(
        make_df(("a", 5, False), ("b", 1, False), ("c", 1, False)), "first"
    )
    with pytest.raises(Exception, match="stopped at"):
        open_table().upsert(with_write_failure(make_df(("a", 9, False))), "second")
    assert not open_table().has("second") and open_table().read().count() == 3

    open_table().upsert(make_df(("b", 2, False), ("c", 4, True)), "second")
    open_table().upsert(make_df(("a", 4, False), ("c", 3, False)), "late")
    open_table().upsert(make_df(("a", 99, False)), "first")
    assert any("snapshot" in path.name for path in tmp_path.iterdir())
    assert sorted(open_table().read().collect()) == [("a", 5), ("b", 2)]
    assert open_table().history().count() == 7


def test_failed_merge_resumes_from_first_incomplete_batch(spark, tmp_path, monkeypatch):
    rows = [
        (5, 1, "5", "a"),
        (2, 2, "2", "a"),
        (3, 2, "3", "b"),
        (7, 3, "7", "b"),
        (8, 3, "oops", "a"),
    ]
    lines_df = table(
        spark,
        "spectrum_lines",
        [(line, batch, "EEG", value, name) for line, batch, value, name in rows],
    )
    spectrum_table = spectra_store.get_spectrum_table(spark, str(tmp_path))
    upsert = KeyedTable.upsert

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda self, df, n: upsert(
                self, with_write_failure(df) if n == 3 else df, n
            ),
        )
        spectra_store.merge_line_batches(lines_df, spectrum_table)
    mtimes_before = get_part_file_mtimes(tmp_path)

    report_df = spectra_store.merge_line_batches(lines_df, spectrum_table)
    assert sorted(report_df.collect()) == [
        (1, 1, 0, 0, 0, 1),
        (2, 1, 0, 1, 0, 2),
        (3, 0, 1, 0, 1, 2),
    ]
    assert mtimes_before.items() < get_part_file_mtimes(tmp_path).items()
    assert sorted(spectrum_table.read().select("id", "spectrum").collect()) == [
        ("a", [5]),
        ("b", [7]),
    ]
