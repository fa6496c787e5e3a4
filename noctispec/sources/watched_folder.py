"""Discover new recordings by polling a folder.

Spark's own file source skips empty files and names that start with ``_`` or ``.``, reads every file
in full, and keeps every path in memory. Here the listing and the previously seen paths are both tables,
and an anti-join finds the new files. They have the same schema as ``read_folder``, so files that Spark
would skip are extracted or quarantined like any other, and files may be of any size.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from noctispec.plans.workspace import drop_scratch_table
from noctispec.sources.keyed_table import KeyedTable
from noctispec.sources.recording_files import list_paths, read_paths


class WatchedFolder:
    """Watches ``folder`` recursively for new ``.edf`` files.

    Each path is read once, so files must be moved into place atomically. ``state_dir`` is private to
    this watcher and must be kept with the job's checkpoint. It stores the ``seen`` table, which maps
    each ``path`` to the ``tick`` (micro-batch ID) that discovered it.
    """

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self.seen = KeyedTable(spark, state_dir, ["path"], ["tick"])
        self._spark = spark
        self._folder = folder

    def poll(self, batch_id: int, ingest: Callable[[DataFrame, str], object]) -> None:
        """Call ``ingest`` with the new files, if there are any, and a delivery ID.

        Paths are committed to ``seen`` before ingestion. A batch retried after a failure therefore replays
        the same files under the same ID, and then ingests any that have arrived since.
        """
        listing = list_paths(self._spark, self._folder, recursive=True)
        try:
            new_paths = listing.filter("endswith(path, '.edf')").selectExpr(
                "path", f"{batch_id}L AS tick"
            )
            if self.seen.exists():
                new_paths = new_paths.join(self.seen.unmerged(), "path", "left_anti")
            for delivery_id in (f"{batch_id}.{attempt}" for attempt in count()):
                is_replay = self.seen.has(delivery_id)
                if is_replay or not new_paths.isEmpty():
                    ingest(
                        read_paths(
                            self.seen.upsert(new_paths, delivery_id), self._folder
                        ),
                        delivery_id,
                    )
                if not is_replay:
                    return
        finally:
            drop_scratch_table(listing)
