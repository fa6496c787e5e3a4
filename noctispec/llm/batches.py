"""Helpers for processing text columns with NumPy in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noctispec.llm.arrays import sizes_to_offsets, mark_run_starts, runs
from noctispec.llm.columns import with_struct_fields
from noctispec.llm.memory import release_unused_memory

Columns = Sequence[np.ndarray | pa.Array]

TEXT_BATCH_BYTES = 1 << 20


def pieces(texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into slices of similar byte size, each at most ``batch_bytes`` excluding its last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    n_batches = -(-offsets[-1] // batch_bytes)
    return iter_group_slices(offsets[:-1] * n_batches // max(offsets[-1], 1))


def iter_group_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows with equal values in all columns."""
    starts, sizes = runs(mark_run_starts(*columns))
    return map(slice, starts.tolist(), (starts + sizes).tolist())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in pieces(batch["text"], batch_bytes)
        )
        release_unused_memory()


def with_text_columns(
    docs_df: DataFrame, compute: Callable[..., Columns], schema: str, *extra_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``text`` and ``extra_cols``.

    Only those input columns are serialised to the Python workers.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def compute_columns(*inputs: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in inputs))
            for row_slice in pieces(inputs[0])
        )
        chunks = [
            pa.StructArray.from_arrays(columns, output_schema.names).cast(arrow_type)
            for columns in results
        ]
        release_unused_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return with_struct_fields(docs_df, compute_columns("text", *extra_cols))
