"""Column helpers that work regardless of how the caller's other columns are named."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_except(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the backtick-quoted names of all columns not in ``exclude`` (case-insensitive)."""
    excluded_names = {name.lower() for name in exclude}
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The generator acts as an optimisation barrier, so predicate pushdown cannot cause the struct
    to be recomputed.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )
