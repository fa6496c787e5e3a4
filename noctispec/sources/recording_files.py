"""Read recordings from files in a folder or from rows of an archive table.

Both readers return one row per file with ``path``, ``modified_at``, ``n_bytes`` and ``head`` (the raw
header bytes). Archive rows also have the file's ``content`` and ``stored_in``, the table's data file
that contains it. Folder rows have the ``root`` URI instead, so tasks can later fetch only the byte
range they need.
"""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from noctispec.plans.partitioning import with_computed_once
from noctispec.plans.session import (
    SMALL_ARROW_BATCH_CONF,
    get_parallelism,
    scoped_defaults,
)
from noctispec.plans.workspace import materialize_pages
from noctispec.sources.edf_header import BLOCK_BYTES, FILE_FIELDS, file_field_expr
from noctispec.sources.storage import Location

_LISTING_SCHEMA = "path string, modified_at timestamp, n_bytes bigint, root string"

_NAMES_PER_PAGE = 10_000
_HEADERS_PER_BATCH = 256


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and base path, for use inside a task."""
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def list_paths(
    spark: SparkSession, folder: str, subfolder: str = "", recursive: bool = False
) -> DataFrame:
    """Return a scratch table with the ``path``, relative to ``folder``, of each file in a subfolder.

    A directory cannot be listed in parallel, so the driver writes out the names page by page and keeps
    only one page in memory. All further processing runs in Spark.
    """
    root = Location(spark, folder)
    if not (root / subfolder).exists():
        raise FileNotFoundError(
            f"there is no folder {posixpath.join(folder, subfolder)}"
        )

    def walk(directory: str) -> Iterator[str]:
        for name, is_directory in (root / directory).entries():
            if not is_directory:
                yield posixpath.join(directory, name)
            elif recursive:
                yield from walk(posixpath.join(directory, name))

    def paginate(paths: Iterator[str]) -> Iterator[DataFrame]:
        while True:
            page = pa.array(islice(paths, _NAMES_PER_PAGE), pa.string())
            yield spark.createDataFrame(pa.table({"path": page})).coalesce(1)
            if len(page) < _NAMES_PER_PAGE:
                return

    return materialize_pages(paginate(walk(subfolder)), "listing")


def list_folder(spark: SparkSession, folder: str, subfolder: str = "data") -> DataFrame:
    """List the files directly in ``folder/subfolder`` without opening them. Paths are relative to ``folder``.

    Unlike Spark's ``binaryFile`` source, this keeps empty files and names that start with ``_`` or
    ``.``, which must be reported rather than skipped.
    """
    root = Location(spark, folder).uri()

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _stat_files(root, batch["path"].to_pylist())

    return _repartition_paths(list_paths(spark, folder, subfolder)).mapInArrow(
        stat_batches, _LISTING_SCHEMA
    )


def read_folder(spark: SparkSession, folder: str, subfolder: str = "data") -> DataFrame:
    """Return the files of ``list_folder`` with their headers. Bodies are not read, so files may be of any size."""
    return read_paths(list_paths(spark, folder, subfolder), folder)


def read_paths(paths: DataFrame, folder: str) -> DataFrame:
    """Read file metadata and headers like ``read_folder``, for a table of paths relative to ``folder``."""
    root = Location(paths.sparkSession, folder).uri()

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_root(root)
        for batch in batches:
            for offset in range(0, len(batch), _HEADERS_PER_BATCH):
                metadata = _stat_files(
                    root, batch["path"].slice(offset, _HEADERS_PER_BATCH).to_pylist()
                )
                headers = [
                    _read_header_bytes(filesystem, posixpath.join(base_path, path))
                    for path in metadata["path"].to_pylist()
                ]
                yield metadata.append_column("head", pa.array(headers, pa.binary()))

    return _repartition_paths(paths).mapInArrow(
        read_headers, f"{_LISTING_SCHEMA}, head binary"
    )


def _repartition_paths(paths: DataFrame) -> DataFrame:
    return paths.select("path").repartition(get_parallelism(paths.sparkSession), "path")


def _stat_files(root: str, paths: list[str]) -> pa.RecordBatch:
    """Return the modification time and size of each path that is a regular file."""
    filesystem, base_path = open_root(root)
    infos = filesystem.get_file_info(
        [posixpath.join(base_path, path) for path in paths]
    )
    info_by_path = {path: info for path, info in zip(paths, infos) if info.is_file}
    return pa.record_batch(
        {
            "path": pa.array(list(info_by_path), pa.string()),
            "modified_at": pa.array(
                [info.mtime_ns // 1000 for info in info_by_path.values()],
                pa.timestamp("us", "UTC"),
            ),
            "n_bytes": pa.array(
                [info.size for info in info_by_path.values()], pa.int64()
            ),
            "root": pa.array([root] * len(info_by_path), pa.string()),
        }
    )


def _read_header_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        header = file.read(BLOCK_BYTES)
        offset, width = FILE_FIELDS["n_signals"]
        n_signals = header[offset : offset + width].strip(b" +")
        return (
            header + file.read(BLOCK_BYTES * int(n_signals))
            if n_signals.isdigit()
            else header
        )


def read_archive(archive: DataFrame) -> DataFrame:
    """Read the files in a table or stream with the columns ``path``, ``modified_at`` and ``content``."""
    n_signals = file_field_expr("content", "n_signals")
    has_file_metadata = (
        "_metadata#"
        in archive._jdf.queryExecution().analyzed().metadataOutput().toString()
    )
    source_file_col = "_metadata.file_path" if has_file_metadata else "path"
    return with_computed_once(
        archive.selectExpr(
            "path", "modified_at", "content", f"{source_file_col} AS stored_in"
        ),
        n_bytes="bigint(length(content))",
        head=f"substring(content, 1, {BLOCK_BYTES} * (1 + greatest({n_signals}, 0)))",
    )


def unpack_archive(archive: DataFrame, folder: str, subfolder: str = "data") -> None:
    """Restore an archive table as files under a new ``folder``, written by the executors."""
    target = Location(archive.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists")
    root = target.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_root(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if posixpath.isabs(path) or ".." in path.split("/"):
                    raise ValueError(f"{path!r} would lie outside the folder")
                final_path = posixpath.join(base_path, path)
                temp_path = posixpath.join(base_path, f"_attempt-{uuid.uuid4().hex}")
                filesystem.create_dir(posixpath.dirname(final_path))
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, final_path)
            yield batch.select(["path"])

    filesystem, base_path = open_root(root)
    filesystem.create_dir(posixpath.join(base_path, subfolder))
    with scoped_defaults(archive.sparkSession, SMALL_ARROW_BATCH_CONF):
        written_paths = archive.select("path", "content").mapInArrow(
            write_files, "path string"
        )
        written_paths.write.format("noop").mode("append").save()
