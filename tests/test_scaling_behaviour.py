"""Tests for query plan scalability: pruning, single scans, size limits and data skew handling."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from noctispec.jobs import spectra_store
from noctispec.operators.cohort import join_outcomes
from noctispec.operators.signals import SampledSignals, pack_samples
from noctispec.plans import partitioning, workspace
from noctispec.plans.vectors import sum_vectors
from noctispec.queries import (
    blocks,
    cohort,
    models,
    recordings,
    scores,
    signals,
    streams,
)
from noctispec.sources import keyed_table, recording_files
from noctispec.sources.storage import Location
from noctispec.streaming.signals import runs_from_blocks, runs_from_samples
from tests.builders import table
from tests.plain import blocks as plain_blocks
from tests.plain import cohort as plain_cohort
from tests.plain.study import assert_rows


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_with_shuffle_counts(df):
    """Execute the DataFrame and return its formatted plan, including the row count of each shuffle."""
    df.toArrow()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (recordings.recording_periodogram_sweep, "edf_files"),
        (signals.periodogram, "signal_samples"),
        (signals.welch_psd, "signal_samples"),
        (signals.series_gaps, "signal_samples"),
        (blocks.downsampled_periodogram, "signal_blocks"),
        (cohort.join_outcomes, "spectrum_lines"),
        (models.predict, "spectrum_lines"),
        (scores.roc_curve, "risk_scores"),
        (scores.roc_by_class, "risk_scores"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_scans_large_table_once_and_avoids_expensive_operators(
    spark, study, setting, query, table
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(query(spark, study.folder))
    assert plan.count(f"{table}.parquet") == 1
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert operator not in plan
    assert not [
        line
        for line in plan.splitlines()
        if "Filter" in line and ("zip_with" in line or "transform" in line)
    ]


def test_filters_and_projections_are_pushed_down(spark, study, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "EqualTo(channel,EEG)" in get_executed_plan(
        signals.eeg_band_power(spark, study.folder)
    )
    expected_schema = (
        "ReadSchema: struct<run_id:bigint,split:string,label:double,probability:double>"
    )
    assert expected_schema in get_executed_plan(scores.accuracy(spark, study.folder))


def test_decoding_archive_does_not_shuffle(spark, study):
    assert "Exchange" not in get_executed_plan(
        recordings.decode_signals(spark, study.folder)
    )


@pytest.mark.parametrize(
    "query", [signals.periodogram, signals.welch_psd], ids=lambda query: query.__name__
)
def test_samples_are_shuffled_once(spark, study, query):
    exchanges = re.findall(
        r"\bExchange hashpartitioning.*\n.*",
        get_executed_plan(query(spark, study.folder)),
    )
    assert (
        len(
            [
                exchange
                for exchange in exchanges
                if re.search(r"(?<!size\()\b(values?|pieces?)#", exchange)
            ]
        )
        == 1
    )


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_skewed_join_key_is_distributed_across_partitions(
    spark, setting, monkeypatch, fits_broadcast
):
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda lookup: fits_broadcast)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    features_df = spark.range(0, 2000, 1, 8).selectExpr(
        "string(id) AS id", "7L AS subject_id", "array(1D) AS features"
    )
    outcomes_df = spark.range(500).selectExpr(
        "id AS line_no", "7L AS subject_id", "1 AS label"
    )
    joined_df = join_outcomes(features_df, outcomes_df)
    members = joined_df.selectExpr(
        "id", "outcome_line", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(members)
        == len(members.drop_duplicates(["id", "outcome_line"]))
        == 2000 * 500
    )
    assert members.task.value_counts(normalize=True).max() < 0.3


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_high_fanout_recording_is_distributed_across_partitions(
    spark, monkeypatch, fits_broadcast
):
    """Subject 0 has one recording and 100,000 outcome rows, subject 1 has many of both, and the rest few or none."""
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda lookup: fits_broadcast)
    subject_expr = (
        "CASE WHEN id < 100000 THEN 0 WHEN id < 102000 THEN 1 ELSE id % 7 + 3 END"
    )
    outcomes_df = spark.range(102_020).selectExpr(
        "id AS line_no", f"{subject_expr} AS subject_id", "id % 2 AS label"
    )
    features_df = spark.range(0, 12, 1, 1).selectExpr(
        "string(id) AS id",
        "if(id > 6, 1, id) AS subject_id",
        "array(double(id)) AS features",
    )
    columns = ["id", "outcome_line", "subject_id", "label"]
    members = (
        join_outcomes(features_df, outcomes_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    expected = features_df.toPandas().merge(
        outcomes_df.withColumnRenamed("line_no", "outcome_line").toArrow().to_pandas()
    )
    assert sorted(members[columns].itertuples(index=False)) == sorted(
        expected[columns].itertuples(index=False)
    )
    assert (members.features.str[0] == members.id.astype(int)).all()
    assert (
        members[members.subject_id == 0].task.value_counts(normalize=True).max() < 0.3
    )


def test_folder_listing_is_distributed_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recording_files, "_NAMES_PER_PAGE", 7)
    (tmp_path / "data/inner").mkdir(parents=True)
    for number in range(100):
        (tmp_path / f"data/_{number}.edf").write_bytes(b"x" * number)
    files_df = recording_files.list_folder(spark, str(tmp_path)).selectExpr(
        "n_bytes", "spark_partition_id() AS task"
    )
    sizes, partition_ids = zip(*files_df.collect())
    assert sorted(sizes) == list(range(100)) and len(set(partition_ids)) >= 6


def test_small_batch_shuffles_only_matching_keys_of_large_table(spark, tmp_path):
    def make_updates(n_rows, line_no):
        return spark.range(n_rows).selectExpr(
            "string(id) AS id", "'EEG' AS channel", f"{line_no}L AS line_no"
        )

    spectrum_table = spectra_store.get_spectrum_table(spark, str(tmp_path))
    spectrum_table.upsert(make_updates(50_000, 1), "first")
    changes_df = spectra_store._filter_new_or_updated(
        make_updates(3, 2), spectrum_table
    )
    shuffle_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\w.+]+)",
        get_plan_with_shuffle_counts(changes_df),
    )
    assert shuffle_counts and max(map(float, shuffle_counts)) <= 3
    assert [row.inserted for row in changes_df.collect()] == [False] * 3


def test_long_signal_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    samples_df = spark.range(200_000).selectExpr(
        "'hot' AS id", "'EEG' AS channel", "id AS t", "1D AS value"
    )
    tiles_df = SampledSignals.from_samples(samples_df, tile_samples=1000).map_tiles(
        lambda tile: [{"task": TaskContext.get().partitionId(), "n": len(tile.values)}],
        "task int, n int",
        0,
    )
    partition_sizes = [row[1] for row in tiles_df.groupBy("task").sum("n").collect()]
    assert (
        sum(partition_sizes) == 200_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 50_000
    )


def test_pack_samples_deduplicates_repeated_sample(spark):
    duplicates_df = spark.range(300_000).selectExpr(
        "'hot' AS id", "'EEG' AS channel", "1L AS t", "2D AS value"
    )
    assert pack_samples(duplicates_df).collect() == [("hot", "EEG", 0, [None, 2])]


def test_streams_deduplicate_before_shuffle(spark):
    base_df = spark.range(0, 9000, 1, 1)
    samples_df = base_df.selectExpr(
        "'hot' AS id", "'EEG' AS channel", "id % 2 AS t", "2D AS value"
    )
    assert runs_from_samples(samples_df).collect() == [("hot", "EEG", 0, [2, 2], 0)]
    blocks_df = base_df.selectExpr(
        "id AS block_no",
        "'hot' AS id",
        "0 channel_idx",
        "4L record_no",
        "array(3S) digital",
    )
    headers_df = table(
        spark, "channel_headers", [("hot", 0, "EEG", "uV", 0.0, 2.0, 0, 1, 1, 1.0)]
    )
    assert runs_from_blocks(blocks_df, headers_df).collect() == [
        ("hot", "EEG", 4, [6], 8999)
    ]


def test_sum_vectors_supports_any_width(spark):
    df = (
        spark.range(3000)
        .selectExpr("array(1, 14, 31)[id % 3] AS key", "1 AS n")
        .selectExpr("*", "cast(sequence(1, key) AS array<double>) AS v")
    )
    expected = [
        (width, 1000, [1000 * i for i in range(1, width + 1)]) for width in (1, 14, 31)
    ]
    assert sorted(sum_vectors(df, ["key"], ["v"], ["n"]).collect()) == expected


@pytest.mark.parametrize(
    ("query", "plain", "n_keys"),
    [
        (blocks.damaged_blocks, plain_blocks.damaged_blocks, 1),
        (blocks.downsample, plain_blocks.downsample, 3),
        (cohort.excluded_recordings, plain_cohort.excluded_recordings, 1),
        (streams.stream_welch_psd, plain_blocks.stream_welch_psd, 3),
    ],
    ids=["left join", "two lookups", "null keys", "stream"],
)
def test_lookup_joins_match_reference_without_broadcast(
    spark, study, setting, monkeypatch, query, plain, n_keys
):
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda lookup: False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = query(spark, study.folder)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_rows(result_df.toArrow(), plain(study), n_keys)


def test_fits_broadcast_enforces_row_and_size_limits(spark):
    limit = partitioning.MAX_BROADCAST_ROWS
    assert [
        partitioning.fits_broadcast(spark.range(n)) for n in (1, limit, limit + 1)
    ] == [True, True, False]
    assert not partitioning.fits_broadcast(
        spark.range(20_000).selectExpr("repeat(string(id), 1000) AS wide")
    )


def test_large_keyed_table_prunes_non_matching_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_SEARCH_FIRST_BYTES", 0)
    store = keyed_table.KeyedTable(
        spark, str(tmp_path / "two words"), ["id"], ["version"]
    )
    for version, ids in enumerate([range(0, 10), range(10, 20), range(5, 8)]):
        store.upsert(
            spark.range(ids.start, ids.stop, 1, 1).withColumn(
                "version", F.lit(version)
            ),
            version,
        )
    matched_df = store.read(matching=spark.range(4, 6))
    assert (
        sorted(matched_df.collect()) == [(4, 0), (5, 2)]
        and len(matched_df.inputFiles()) == 2
    )
    assert store.read(matching=spark.range(90, 99)).isEmpty()


def test_collect_at_most_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 settings"):
        partitioning.collect_at_most(spark.range(10**12), 3, "settings")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_only_scratch_tables_can_be_dropped(spark):
    scratch_df = workspace.materialize(spark.range(3), "numbers")
    file, *_ = scratch_df.inputFiles()
    with pytest.raises(KeyError):
        workspace.drop_scratch_table(spark.read.parquet(file))
    assert Location(spark, file).exists()
    workspace.drop_scratch_table(scratch_df)
    assert not Location(spark, file).exists()


def test_local_session_gets_default_checkpoint_dir(spark, monkeypatch):
    checkpoint_dirs = [None]
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert (
        workspace.get_checkpoint_dir(spark)
        == workspace.get_checkpoint_dir(spark)
        == checkpoint_dirs[1]
    )


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(spark, "anything")
