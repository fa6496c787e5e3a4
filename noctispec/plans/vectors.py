"""Element-wise aggregation of array columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE_WIDTH = 14


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    vector_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Sum the equal-length ``vector_cols`` element-wise, along with the scalar ``count_cols``, for each key.

    The arrays are split into short slices whose elements become ordinary ``sum`` columns. This keeps
    the aggregation buffers fixed in size and allows partial aggregation before the shuffle, so a key
    with millions of rows uses no more memory than a key with one. Keys whose vectors are null are
    retained.
    """
    slices_df = (
        df.selectExpr(
            *keys, *count_cols, *vector_cols, f"size({vector_cols[0]}) AS width"
        )
        .selectExpr(
            "*", f"explode_outer(sequence(0, width - 1, {_SLICE_WIDTH})) AS lane"
        )
        .selectExpr(
            *keys,
            *count_cols,
            "width",
            "lane",
            *[f"slice({v}, lane + 1, {_SLICE_WIDTH}) AS {v}" for v in vector_cols],
        )
    )

    def build_sum_expr(name: str) -> str:
        return f"array({', '.join(f'sum(get({name}, {i}))' for i in range(_SLICE_WIDTH))}) AS {name}"

    slice_sums_df = slices_df.groupBy(*keys, "width", "lane").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in count_cols],
        *[F.expr(build_sum_expr(name)) for name in vector_cols],
    )
    merged_df = slice_sums_df.groupBy(*keys, "width").agg(
        *[F.expr(f"max({name}) AS {name}") for name in count_cols],
        F.expr(
            f"sort_array(collect_list(struct(lane, {', '.join(vector_cols)}))) AS lanes"
        ),
    )
    return merged_df.selectExpr(
        *keys,
        *count_cols,
        *[f"slice(flatten(lanes.{v}), 1, width) AS {v}" for v in vector_cols],
    )
