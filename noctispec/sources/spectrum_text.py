"""Parse and format spectra as comma-separated numbers.

This conversion dominates the cost of reading or writing the CSV. Arrow's native kernels do it in
about a tenth of the CPU time that ``rlike``, ``split`` and ``cast`` take. Each kernel copies its
input, so batches are split into small slices to limit memory use.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StringType

from noctispec.functions.numbers import DECIMAL_PATTERN
from noctispec.plans.arrow import split_batches

_NUMBER_PATTERN = f"(?:{DECIMAL_PATTERN}|NaN|-?Infinity)"
_SPECTRUM_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*\z"


def parse_spectra(lines: DataFrame) -> DataFrame:
    """Parse each ``value`` into a ``spectrum`` array, rounding each number to the nearest double.

    A well-formed value is one or more numbers separated by single commas, without whitespace. Only
    malformed values are kept in ``value``, and their spectrum is null.
    """
    passthrough_df = lines.drop("value")
    passthrough_cols = passthrough_df.columns

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            well_formed = pc.match_substring_regex(batch["value"], _SPECTRUM_PATTERN)
            tokens = pc.split_pattern(
                pc.if_else(well_formed, batch["value"], None), ","
            )
            unparsed = batch.select(passthrough_cols).append_column(
                "value", pc.if_else(well_formed, None, batch["value"])
            )
            yield unparsed.append_column(
                "spectrum", tokens.cast(pa.list_(pa.float64()))
            )

    return lines.mapInArrow(
        parse_batches,
        passthrough_df.schema.add("value", StringType()).add(
            "spectrum", ArrayType(DoubleType())
        ),
    )


def format_spectra(spectra: DataFrame) -> DataFrame:
    """Replace ``spectrum`` with a ``value`` string that has enough digits to round-trip exactly."""
    passthrough_df = spectra.drop("spectrum")
    passthrough_cols = passthrough_df.columns

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text = pc.binary_join(batch["spectrum"].cast(pa.list_(pa.string())), ",")
            normalized = pc.replace_substring(
                pc.replace_substring(text, "inf", "Infinity"), "nan", "NaN"
            )
            yield batch.select(passthrough_cols).append_column("value", normalized)

    return spectra.mapInArrow(
        format_batches, passthrough_df.schema.add("value", StringType())
    )
