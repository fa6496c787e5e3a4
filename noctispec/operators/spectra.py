"""Transform raw lines of the spectra CSV into one feature row per recording."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import identifiers, literals
from noctispec.plans.workspace import materialize
from noctispec.settings import CHANNELS, RESOLUTION
from noctispec.sources.spectrum_text import parse_spectra


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding its ``status`` (``ok``, ``no_key`` or ``bad_value``) and, if ok, its ``spectrum``.

    Keys are never trimmed or case-folded; empty keys become null.
    """
    parsed_df = parse_spectra(lines).selectExpr(
        "* EXCEPT (id, channel)",
        "nullif(id, '') AS id",
        "nullif(channel, '') AS channel",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (spectrum)",
        """CASE WHEN id IS NULL OR channel IS NULL THEN 'no_key'
                WHEN spectrum IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status""",
        "if(id IS NULL OR channel IS NULL, NULL, spectrum) AS spectrum",
    )


def filter_valid_spectra(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` marks as ok, with ``spectrum`` in place of ``value``."""
    return (
        parse_spectra(lines.filter("id <> '' AND channel <> ''"))
        .filter("spectrum IS NOT NULL")
        .drop("value")
    )


def get_latest_spectra(spectra: DataFrame) -> DataFrame:
    """Deduplicate by recording and channel, keeping the highest ``line_no`` and counting the lines in ``n_lines``."""
    return spectra.groupBy("id", "channel").agg(
        F.expr("max(line_no) AS line_no"),
        F.expr("count(*) AS n_lines"),
        F.expr("max_by(spectrum, line_no) AS spectrum"),
    )


def count_and_preview(spectra: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` stored spectra by recording and channel, with the total row count as ``n_rows``."""
    return (
        spectra.orderBy("id", "channel")
        .limit(limit)
        .selectExpr("*", f"{spectra.count()}L AS n_rows")
    )


def feature_layout(spectra: DataFrame) -> DataFrame:
    """Count recordings per channel and ``resolution``, flagging the combinations found in the first recording."""
    shapes = spectra.groupBy("id", "channel").agg(
        F.expr("min(line_no) AS first_line"),
        F.expr("max_by(size(spectrum), line_no) AS resolution"),
    )
    shapes = materialize(shapes, "spectrum-shapes")
    first_recording = (
        shapes.orderBy("first_line").limit(1).selectExpr("id", "true AS is_first")
    )
    return (
        shapes.join(F.broadcast(first_recording), "id", "left")
        .groupBy("channel", "resolution")
        .agg(
            F.expr("count(*) AS n_recordings"),
            F.expr("count(is_first) > 0 AS in_first"),
        )
    )


def pivot_channels(
    spectra: DataFrame, channels: Sequence[str] = CHANNELS, **aggregates: str
) -> DataFrame:
    """Pivot to one row per recording, with ``subject_id`` and ``spectra`` (each channel's latest spectrum or null).

    A single aggregation both deduplicates and pivots, and it also supports streaming input. Input
    without ``line_no`` must hold at most one spectrum per recording and channel. Any ``aggregates``
    are computed over the recording's lines and added as named columns.
    """
    order_expr = "line_no" if "line_no" in spectra.columns else "0"
    latest_exprs = ", ".join(
        f"max_by(spectrum, if(channel = {literals.text(channel)}, {order_expr}, NULL))"
        for channel in channels
    )
    extra_aggs = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    pivoted_df = spectra.groupBy("id").agg(
        F.expr(f"array({latest_exprs}) AS spectra"), *extra_aggs
    )
    return pivoted_df.selectExpr(
        "id", f"{identifiers.subject_id('id')} AS subject_id", "spectra", *aggregates
    )


def _filter_complete(pivoted_df: DataFrame, resolution: int | None) -> DataFrame:
    return pivoted_df.filter(
        f"forall(spectra, s -> s IS NOT NULL AND size(s) = {resolution or 'size(spectra[0])'})"
    )


def get_most_common_resolution(pivoted_df: DataFrame) -> int | None:
    """Return the most common resolution among complete recordings. Ties go to the higher resolution."""
    return (
        _filter_complete(pivoted_df, None)
        .agg(F.expr("-mode(-size(spectra[0]), true)"))
        .first()[0]
    )


def with_features(pivoted_df: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Replace ``spectra`` with ``n_ready`` and ``features``.

    ``n_ready`` counts the spectra that have ``resolution`` values; ``features`` is null unless all of them do.
    """
    counts_df = pivoted_df.selectExpr(
        "*", f"size(filter(spectra, s -> size(s) = {resolution})) AS n_ready"
    )
    return counts_df.selectExpr(
        "* EXCEPT (spectra)",
        "if(n_ready = size(spectra), flatten(spectra), NULL) AS features",
    )


def select_complete_features(
    pivoted_df: DataFrame, resolution: int | None = RESOLUTION
) -> DataFrame:
    """Return ``id``, ``subject_id`` and ``features`` for recordings with a full spectrum in every channel.

    If ``resolution`` is None, a recording's spectra only need to have equal lengths.
    """
    return _filter_complete(pivoted_df, resolution).selectExpr(
        "id", "subject_id", "flatten(spectra) AS features"
    )


def assemble_features(
    spectra: DataFrame, channels: Sequence[str] = CHANNELS, resolution: int = RESOLUTION
) -> DataFrame:
    """Concatenate each recording's latest spectra in ``channels`` order, dropping incomplete recordings."""
    return select_complete_features(
        pivot_channels(spectra.filter(F.col("channel").isin(*channels)), channels),
        resolution,
    )


def expand_feature_columns(
    features: DataFrame, n_features: int = len(CHANNELS) * RESOLUTION
) -> DataFrame:
    """Expand ``features`` into columns ``x0``, ``x1``, ... for tools that cannot read arrays."""
    fields = ", ".join(f"features[{i}] AS x{i}" for i in range(n_features))
    return features.sparkSession.sql(
        f"SELECT * EXCEPT (features), {fields} FROM {{rows}}", rows=features
    )
