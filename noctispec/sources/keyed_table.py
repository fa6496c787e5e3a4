"""Merge-on-read upserts on plain Parquet: each upsert writes a delta folder, and the highest version of a key wins."""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from noctispec.plans.partitioning import (
    estimate_size_bytes,
    hash_salt_expr,
    lookup_join,
)
from noctispec.sources.storage import Location

_SCHEMA_FILE = "_schema.json"
_SNAPSHOT_LABEL = "snapshot"
_DELTA_PREFIX = "delivery-"
_SEARCH_FIRST_BYTES = 1 << 30
_MAX_EXPLICIT_FILES = 100_000


class KeyedTable:
    """A single-writer table with one current row per key.

    An upsert appends the new rows as a delta and never modifies existing data, so its cost does not
    grow with the table and an interruption loses no data. Upserts are idempotent per ``delivery`` ID.
    If the rows have a boolean ``removed`` column, a current row with it set is a tombstone for its key.

    The current rows are periodically compacted into a snapshot, which later reads start from. This
    happens after ``snapshot_after`` deltas, or a quarter of all deltas so far if that is more. Cleaning
    up older folders is left to the owner's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version: Sequence[str],
        snapshot_after: int = 16,
    ):
        self._spark = spark
        self._root = Location(spark, folder)
        self._keys = list(keys)
        self._version = list(version)
        self._snapshot_after = snapshot_after
        self._schema: StructType | None = None
        self._known_folders: list[str] = []

    def exists(self) -> bool:
        """Return whether any delta has been committed."""
        return bool(self._folders())

    def has(self, delivery: str | int) -> bool:
        """Return whether the delta with ID ``delivery`` has been committed."""
        return f"{_DELTA_PREFIX}{delivery}" in map(_parse_folder_label, self._folders())

    def upsert(self, rows: DataFrame, delivery: str | int) -> DataFrame:
        """Commit ``rows`` as a delta unless the ``delivery`` ID already exists, and return the delta's stored rows."""
        label = f"{_DELTA_PREFIX}{delivery}"
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a delivery's name may hold letters, digits, '_', '.' and '-', not {delivery!r}"
            )
        folders = self._folders()
        existing = [name for name in folders if _parse_folder_label(name) == label]
        if existing:
            return self._scan(existing)
        if not folders and not (self._root / _SCHEMA_FILE).exists():
            self._root.publish(
                _SCHEMA_FILE, lambda file: file.write_text(rows.schema.json())
            )
        recent = _folders_since_snapshot(folders)
        if len(recent) >= max(
            self._snapshot_after, _next_sequence_number(folders) // 4
        ):
            folders.append(
                self._append(
                    self._current(self._scan(recent)).orderBy(*self._keys),
                    _SNAPSHOT_LABEL,
                    folders,
                )
            )
        return self._scan([self._append(rows, label, folders)])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``matching`` (see ``unmerged``)."""
        return self.merge(self.unmerged(matching))

    def unmerged(self, matching: DataFrame | None = None) -> DataFrame:
        """Return rows without deduplicating by key. This avoids a shuffle when superseded rows are harmless.

        ``matching`` filters to the rows that match one of its rows. Its columns must be immutable
        across versions of a key. For a large table, only those columns are scanned first, and then
        only the files with a match are read in full.
        """
        rows = self._scan(_folders_since_snapshot(self._folders()))
        if matching is None:
            return rows

        def filter_matching(df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                matching.distinct(),
                matching.columns,
                hash_salt_expr(self._spark, self._keys),
            )

        if estimate_size_bytes(rows) > _SEARCH_FIRST_BYTES:
            matched = filter_matching(
                rows.withColumn("_file", F.col("_metadata.file_path"))
            )
            files = [
                unquote(file)
                for (file,) in matched.select("_file")
                .distinct()
                .take(_MAX_EXPLICIT_FILES + 1)
            ]
            if len(files) <= _MAX_EXPLICIT_FILES:
                rows = self._spark.read.schema(rows.schema).parquet(*files)
        return filter_matching(rows)

    def merge(self, unmerged: DataFrame) -> DataFrame:
        """Deduplicate ``unmerged`` to the latest version of each key and drop tombstones."""
        current = self._current(unmerged)
        return (
            current.filter("NOT removed").drop("removed")
            if "removed" in current.columns
            else current
        )

    def history(self) -> DataFrame:
        """Return every row ever upserted, including superseded versions."""
        return self._scan(
            [
                name
                for name in self._folders()
                if _parse_folder_label(name) != _SNAPSHOT_LABEL
            ]
        )

    def _folders(self) -> list[str]:
        """List the numbered folders in order. After the first listing, only probe for later sequence numbers."""
        folders = self._known_folders or [
            name for name in self._root.children() if name[0].isdigit()
        ]
        while folders and (new_folders := self._root.children(_next_prefix(folders))):
            folders = folders + new_folders
        self._known_folders = folders
        return list(folders)

    def _append(self, rows: DataFrame, label: str, folders: list[str]) -> str:
        name = _next_prefix(folders) + label
        self._root.publish(name, lambda temp_dir: rows.write.parquet(temp_dir.path))
        return name

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"nothing has been stored in {self._root.path}")
        if self._schema is None:
            self._schema = StructType.fromJson(
                json.loads((self._root / _SCHEMA_FILE).read_text())
            )
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._root.path}/{name}" for name in folders]
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        value_cols = ", ".join(name for name in rows.columns if name not in self._keys)
        latest = F.expr(
            f"max_by(struct({value_cols}), struct({', '.join(self._version)})) AS newest"
        )
        return rows.groupBy(*self._keys).agg(latest).select(*self._keys, "newest.*")


def _next_sequence_number(folders: list[str]) -> int:
    return int(folders[-1].partition("-")[0]) + 1 if folders else 0


def _next_prefix(folders: list[str]) -> str:
    return f"{_next_sequence_number(folders):010d}-"


def _parse_folder_label(folder: str) -> str:
    return folder.partition("-")[2]


def _folders_since_snapshot(folders: list[str]) -> list[str]:
    return folders[
        max(
            (
                i
                for i, name in enumerate(folders)
                if _parse_folder_label(name) == _SNAPSHOT_LABEL
            ),
            default=0,
        ) :
    ]
