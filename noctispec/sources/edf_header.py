"""Parse EDF headers with column expressions.

The European Data Format (Kemp et al., 1992) starts with a 256-byte file header, followed by 256
bytes per signal. All fields are fixed-width ISO-8859-1 text. They are sliced by byte offset, so
full-width values and non-ASCII bytes do not misalign later fields.
"""

from pyspark.sql import DataFrame

from noctispec.functions.numbers import parse_decimal, parse_integer
from noctispec.plans.partitioning import with_computed_once

BLOCK_BYTES = 256
SAMPLE_BYTES = 2

# Offset and width of the file header's fields.
FILE_FIELDS = {
    "declared_records": (236, 8),
    "record_seconds": (244, 8),
    "n_signals": (252, 4),
}

# Signal headers are stored field by field. Each entry is (preceding bytes per signal, field width).
SIGNAL_FIELDS = {
    "channel": (0, 16),
    "phys_min": (104, 8),
    "phys_max": (112, 8),
    "dig_min": (120, 8),
    "dig_max": (128, 8),
    "samples_per_record": (216, 8),
}

_DECIMAL_FIELDS = {"record_seconds", "phys_min", "phys_max"}


def _field_expr(header_col: str, name: str, offset: str | int, width: int) -> str:
    text_expr = f"decode(substring({header_col}, {offset} + 1, {width}), 'ISO-8859-1')"
    if name == "channel":
        return f"trim({text_expr})"
    return (
        parse_decimal(text_expr)
        if name in _DECIMAL_FIELDS
        else parse_integer(text_expr)
    )


def file_field_expr(header_col: str, name: str) -> str:
    """Build SQL that parses one file header field, giving null if it is not a number of the expected type."""
    return _field_expr(header_col, name, *FILE_FIELDS[name])


def _signal_headers_expr() -> str:
    """Build a single-row SQL generator of ``signals`` and ``record_bytes`` (null if any signal field is invalid)."""
    field_exprs = ", ".join(
        f"'{name}', "
        + _field_expr(
            "head", name, f"{BLOCK_BYTES} + {offset} * n_signals + {width} * c", width
        )
        for name, (offset, width) in SIGNAL_FIELDS.items()
    )
    signals_expr = f"""if(declared_records >= -1 AND n_signals >= 1 AND n_bytes >= body_offset,
                     transform(sequence(0, n_signals - 1), c -> named_struct('channel_idx', c, {field_exprs})), NULL)"""
    is_valid = """s.phys_min IS NOT NULL AND s.phys_max IS NOT NULL AND s.dig_min IS NOT NULL
               AND s.dig_max IS NOT NULL AND s.samples_per_record >= 1"""
    size_expr = f"aggregate(parsed, 0L, (total, s) -> total + if({is_valid}, {SAMPLE_BYTES}L * s.samples_per_record, NULL))"
    # Use a single step: each step with a lambda copies the row, which may contain an entire file.
    return f"inline(transform(array({signals_expr}), parsed -> named_struct('signals', parsed, 'record_bytes', {size_expr})))"


def parse_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``head`` column with its parsed fields. Never fails on malformed content.

    Adds the file header's fields, ``signals`` (one struct per signal header), the body's layout
    (``body_offset``, ``record_bytes``), and ``state``: ``bad_header``, ``truncated`` if the body is
    shorter than declared, or ``readable``. A readable file has ``n_records``; if the declared count
    is -1, it is the number of complete records in the body.
    """
    with_file_header = with_computed_once(
        files,
        **{
            name: f"if(n_bytes >= {BLOCK_BYTES}, {file_field_expr('head', name)}, NULL)"
            for name in FILE_FIELDS
        },
    ).selectExpr("*", f"{BLOCK_BYTES}L * (1 + n_signals) AS body_offset")
    with_signal_headers = with_file_header.selectExpr(
        "* EXCEPT (head)", _signal_headers_expr()
    )
    n_complete_records = "(n_bytes - body_offset) DIV record_bytes"
    return with_signal_headers.selectExpr(
        "*",
        f"""CASE WHEN record_bytes IS NULL THEN 'bad_header'
                 WHEN {n_complete_records} < declared_records THEN 'truncated'
                 ELSE 'readable' END AS state""",
        f"""CASE WHEN declared_records = -1 THEN {n_complete_records}
                 WHEN declared_records <= {n_complete_records} THEN declared_records END AS n_records""",
    )
