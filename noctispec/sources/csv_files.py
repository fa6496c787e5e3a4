"""Readers and writers for the classifier's two CSV inputs: spectra and outcomes.

Fields are read and written losslessly: whitespace is not trimmed, and quotes are doubled as in RFC 4180.
Rows are never dropped silently. Readers pass malformed rows (see ``csv_records``) to their ``on_malformed``
callback, which by default raises an error identifying the first one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from noctispec.plans.session import (
    SMALL_ARROW_BATCH_CONF,
    get_parallelism,
    scoped_defaults,
)
from noctispec.sources.csv_records import (
    BrokenCsvError,
    CsvRecords,
    read_records,
    refuse,
)
from noctispec.sources.spectrum_text import format_spectra

MalformedRowsHandler = Callable[[DataFrame], object]

_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OCCURRENCES_PER_CHUNK = 1 << 15

SPECTRA_FILE_GLOB = "*.{csv,csv.gz}"
SUBJECT_COLUMN = "nsrrid"
DIAGNOSIS_COLUMN = "any_cvd"


def write_csv(
    df: DataFrame, folder: str, mode: str = "errorifexists", single_file: bool = False
) -> None:
    """Write a DataFrame as CSV files, each with a header. Set ``single_file`` to write just one file."""
    with scoped_defaults(df.sparkSession, SMALL_ARROW_BATCH_CONF):
        (df.repartition(1) if single_file else df).write.options(
            **_LOSSLESS_CSV_OPTIONS
        ).mode(mode).csv(folder)


def write_spectra(
    rows: DataFrame, folder: str, mode: str = "errorifexists", single_file: bool = False
) -> None:
    """Write ``id``, ``channel`` and ``spectrum`` as the hand-over CSV ``Channel,value,id``, losing no digit."""
    write_csv(
        format_spectra(rows).selectExpr("channel AS Channel", "value", "id"),
        folder,
        mode,
        single_file,
    )


def write_spectrum_lines(
    lines_df: DataFrame, folder: str, mode: str = "errorifexists"
) -> None:
    """Write unparsed spectrum lines with their ``line_no`` to preserve ordering across files."""
    write_csv(
        lines_df.selectExpr("channel AS Channel", "value", "id", "line_no"),
        folder,
        mode,
    )


def read_spectrum_lines(
    spark: SparkSession, path: str, on_malformed: MalformedRowsHandler = refuse
) -> DataFrame:
    """Read the ``channel``, ``value`` and ``id`` columns by position from every CSV file at ``path``.

    Empty fields become null. ``line_no`` comes from the fourth column if present. Otherwise it increases
    monotonically, ordered by file name and then by position within the file.
    """
    records = read_records(spark, path, SPECTRA_FILE_GLOB)
    on_malformed(records.broken)
    line_no_expr = "coalesce(try_cast(get(cells, 3) AS bigint), position) AS line_no"
    column_indices = {"id": 2, "channel": 0, "value": 1}
    return records.sound.selectExpr(
        line_no_expr,
        *(
            f"nullif(get(cells, {i}), '') AS {name}"
            for name, i in column_indices.items()
        ),
    )


def read_outcome_lines(
    spark: SparkSession, path: str, on_malformed: MalformedRowsHandler = refuse
) -> DataFrame:
    """Read the subject and diagnosis columns by name from each outcomes CSV file. Empty fields become null.

    ``line_no`` comes from the column of that name if present. Otherwise it is a hash of the two fields
    and the row's occurrence number among its duplicates. Splits and folds are derived from it, so it
    must be deterministic regardless of how the files are read.
    """
    records = _read_outcome_records(spark, path)
    on_malformed(records.broken)

    def field_expr(name: str) -> str:
        return f"nullif(get(cells, int(array_position(header, '{name}')) - 1), '')"

    required_columns = [SUBJECT_COLUMN, DIAGNOSIS_COLUMN]
    line_no_expr = f"try_cast({field_expr('line_no')} AS bigint) AS line_no"
    lines_df = _with_occurrence_number(
        records.sound.selectExpr(
            line_no_expr,
            *(f"{field_expr(name)} AS {name}" for name in required_columns),
        )
    )
    return lines_df.selectExpr(
        f"coalesce(line_no, xxhash64({', '.join(required_columns)}, occurrence)) AS line_no",
        *required_columns,
    )


def _read_outcome_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read outcome records from a CSV file or folder, checking that every header has both required columns."""
    records = read_records(spark, path)
    required_columns_expr = f"array('{SUBJECT_COLUMN}', '{DIAGNOSIS_COLUMN}')"
    missing_columns_df = records.headers.selectExpr(
        "file", f"array_except({required_columns_expr}, header) AS absent"
    )
    (worst_header,) = missing_columns_df.selectExpr(
        "max(struct(absent IS NULL, size(absent), file, absent))"
    ).first()
    if worst_header is None:
        raise ValueError(f"the outcomes at {path} have no header")
    if worst_header.absent is None:
        raise BrokenCsvError(f"the header of {worst_header.file} is broken")
    if worst_header.absent:
        raise ValueError(
            f"the outcomes in {worst_header.file} have no column named {' or '.join(worst_header.absent)}"
        )
    return records


def _with_occurrence_number(rows: DataFrame) -> DataFrame:
    """Number duplicate rows from 1. To avoid skew, count them before the shuffle and re-expand them in chunks across tasks."""
    return (
        rows.groupBy(rows.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(1L, count, {_OCCURRENCES_PER_CHUNK}L)) AS share"
        )
        .repartition(get_parallelism(rows.sparkSession), *rows.columns, "share")
        .selectExpr(
            "*",
            f"explode(sequence(share, least(share + {_OCCURRENCES_PER_CHUNK - 1}, count))) AS occurrence",
        )
        .drop("count", "share")
    )
