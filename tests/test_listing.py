"""Tests for listing and watching folders without holding all paths in driver memory. All files are synthetic."""

import tracemalloc
import uuid
from urllib.parse import unquote, urlparse

import pytest
from pyarrow import fs

from noctispec.sources import recording_files
from noctispec.sources.recording_files import list_paths
from noctispec.sources.storage import Location
from noctispec.sources.watched_folder import WatchedFolder

FILE_NAMES = [
    "_hidden.edf",
    ".dot.edf",
    "two words.edf",
    "é%20.edf",
    *(f"v-{number}.edf" for number in range(10)),
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "study/data/resent").mkdir(parents=True)
    for size, name in enumerate([*FILE_NAMES, "resent/v-1.edf"]):
        (tmp_path / "study/data" / name).write_bytes(b"x" * size)
    return tmp_path / "study"


@pytest.fixture
def remote(spark, folder):
    """Return the folder's URI on a ViewFs mount that is only accessible from Spark's JVM."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./lab", folder.parent.as_uri()
    )
    return f"viewfs://{mount_table}/lab/study"


def test_remote_listing_is_paginated(spark, remote, monkeypatch):
    list_entries = Location.entries
    create_df = spark.createDataFrame
    n_listed = [0]
    n_listed_at_page = []

    def list_and_count_entries(location):
        for name, is_directory in list_entries(location):
            n_listed[0] += not is_directory
            yield name, is_directory

    monkeypatch.setattr(recording_files, "_NAMES_PER_PAGE", 5)
    monkeypatch.setattr(Location, "entries", list_and_count_entries)
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda page: n_listed_at_page.extend(n_listed) or create_df(page),
    )
    paths = sorted(
        row.path for row in list_paths(spark, remote, recursive=True).collect()
    )
    assert paths == sorted(f"data/{name}" for name in [*FILE_NAMES, "resent/v-1.edf"])
    assert n_listed_at_page == [5, 10, 15, 15]

    assert (
        list_paths(spark, remote, "data").count() == len(FILE_NAMES)
        and list_paths(spark, remote).isEmpty()
    )
    with pytest.raises(FileNotFoundError, match="no folder"):
        list_paths(spark, remote, "mistyped")


def test_stat_files_resolves_remote_paths_and_skips_missing_files(
    spark, folder, remote, monkeypatch
):
    filesystem = fs.SubTreeFileSystem(str(folder.parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        recording_files,
        "open_root",
        lambda root: (filesystem, unquote(urlparse(root).path)[5:]),
    )
    paths = [row.path for row in list_paths(spark, remote, "data").collect()]
    file_stats = recording_files._stat_files(
        Location(spark, remote).uri(), [*paths, "data/gone.edf"]
    ).to_pylist()
    assert {row["path"]: row["n_bytes"] for row in file_stats} == {
        f"data/{name}": n for n, name in enumerate(FILE_NAMES)
    }


def test_repeated_tick_replays_same_files_then_delivers_new_files(
    spark, folder, tmp_path
):
    def poll(tick):
        batches = {}
        watcher = WatchedFolder(spark, str(folder), str(tmp_path / "seen"))
        watcher.poll(
            tick,
            lambda files_df, name: batches.update(
                {name: {row.path for row in files_df.collect()}}
            ),
        )
        return batches

    first_poll = poll(0)
    assert first_poll == {
        "0.0": {f"data/{name}" for name in [*FILE_NAMES, "resent/v-1.edf"]}
    }
    (folder / "late.edf").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"")
    assert poll(0) == {**first_poll, "0.1": {"late.edf"}}
    checkpoint_paths = set((tmp_path / "seen").iterdir())
    assert poll(1) == {} and set((tmp_path / "seen").iterdir()) == checkpoint_paths


def test_watcher_memory_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recording_files, "_NAMES_PER_PAGE", 2000)
    nested_dir = tmp_path.joinpath("in", *["d" * 200] * 4)
    counts = []
    nested_dir.mkdir(parents=True)
    watcher = WatchedFolder(spark, str(tmp_path / "in"), str(tmp_path / "seen"))
    watcher.poll(0, counts.append)
    for number in range(12_000):
        (nested_dir / f"{number:0200}.edf").touch()
    tracemalloc.start()
    try:
        for tick in (1, 2):
            watcher.poll(tick, lambda files_df, name: counts.append(files_df.count()))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts == [12_000] and peak_bytes < 12_000 * 1000 / 3
