"""Transfer blocks of numeric data between DataFrames and NumPy through Arrow."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output rows in columnar form. An array column is a matrix with one row per output row, or None for
# nulls. Any other column is a vector, or a scalar that is repeated for every row.
Rows = Mapping[str, Any]

_VALUES_PER_BATCH = 1 << 20
_SUB_BATCH_BYTES = 512 << 10


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones, for work that needs many times its input's memory. Rows are never split."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SUB_BATCH_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            # Copy the batch, because some Arrow kernels misread string slices with a non-zero buffer offset.
            yield batch.take(np.arange(len(batch)))


def expand_rows(
    blocks: DataFrame,
    passthrough_cols: Sequence[str],
    expand_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, Rows]]],
    schema: str,
) -> DataFrame:
    """Flat-map each input row, a block of many samples, to the rows that a NumPy function derives from it.

    ``expand_fn`` yields pairs of an input row index and new rows matching ``schema``; ``passthrough_cols``
    are copied onto those rows. Output is emitted in batches of bounded size, however much a block expands.
    """
    added_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(added_schema))
    passthrough_cols = list(passthrough_cols)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_values = [], 0
            for index, rows in expand_fn(batch):
                pending.append((index, rows))
                n_values += sum(getattr(column, "size", 1) for column in rows.values())
                if n_values >= _VALUES_PER_BATCH:
                    yield _build_record_batch(
                        batch.select(passthrough_cols), pending, fields
                    )
                    pending, n_values = [], 0
            if pending:
                yield _build_record_batch(
                    batch.select(passthrough_cols), pending, fields
                )

    return blocks.mapInArrow(
        expand_batches,
        StructType(
            [blocks.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def _build_record_batch(
    passthrough_batch: pa.RecordBatch,
    pending: list[tuple[int, Rows]],
    fields: list[pa.Field],
) -> pa.RecordBatch:
    counts = [
        next(
            (len(column) for column in rows.values() if isinstance(column, np.ndarray)),
            1,
        )
        for _, rows in pending
    ]
    batch = passthrough_batch.take(np.repeat([index for index, _ in pending], counts))
    for field in fields:
        batch = batch.append_column(
            field,
            _build_column(
                [rows.get(field.name) for _, rows in pending], counts, field.type
            ),
        )
    return batch


def _build_column(
    parts: list[Any], counts: list[int], arrow_type: pa.DataType
) -> pa.Array:
    if pa.types.is_list(arrow_type):
        widths = np.repeat(
            [0 if part is None else part.shape[1] for part in parts], counts
        )
        flat_values = np.concatenate(
            [part.ravel() for part in parts if part is not None] or [np.empty(0)]
        )
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(widths)), pa.int32()),
            pa.array(flat_values, arrow_type.value_type),
            type=arrow_type,
            mask=pa.array(np.repeat([part is None for part in parts], counts)),
        )
    if not any(isinstance(part, np.ndarray) for part in parts):
        return pa.array(parts, arrow_type).take(
            np.repeat(np.arange(len(parts)), counts)
        )
    return pa.concat_arrays(
        [
            pa.array(part if isinstance(part, np.ndarray) else [part] * n, arrow_type)
            for part, n in zip(parts, counts)
        ]
    )


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of double arrays to a matrix. A null array becomes a row of NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    if (arrays.value_lengths().drop_null().to_numpy() != width).any():
        raise ValueError(f"every array must hold {width} numbers")
    non_null_rows = arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    if not arrays.null_count:
        return non_null_rows
    matrix = np.full((len(arrays), width), np.nan)
    matrix[arrays.is_valid().to_numpy(zero_copy_only=False)] = non_null_rows
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of double arrays."""
    return _build_column([matrix], [len(matrix)], pa.list_(pa.float64()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as parameters or a model, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
