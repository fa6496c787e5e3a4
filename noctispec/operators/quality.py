"""Signal quality checks: flat or saturated channels, gaps, and amplitude ranges."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions.numbers import is_finite
from noctispec.operators.quantiles import approx_percentiles
from noctispec.operators.signals import SERIES_KEYS, pack_samples, unpack_runs
from noctispec.plans.arrow import Rows
from noctispec.sources.edf_body import CHUNK_BYTES, SignalChunk, map_chunks

_CHUNK_PROFILE_SCHEMA = """first_record bigint, n bigint, low double, high double, mean double, squares double,
                    n_saturated bigint, first_change bigint, last_change bigint, longest_within bigint"""


def _profile_chunk(chunk: SignalChunk) -> Iterator[Rows]:
    samples_per_record = chunk.header["samples_per_record"]
    n = chunk.n_owned * samples_per_record
    start = chunk.first_record * samples_per_record
    digital = chunk.digital.ravel()[: n + 1]
    values = chunk.physical().ravel()[:n].astype(np.float64)
    dig_min, dig_max = sorted((chunk.header["dig_min"], chunk.header["dig_max"]))

    # Flat runs lie between consecutive change points; the signal's start and end count as change points.
    change_points = start + 1 + np.flatnonzero(digital[1:] != digital[:-1])
    if start == 0:
        change_points = np.append(0, change_points)
    if len(digital) == n:
        change_points = np.append(change_points, start + n)
    yield {
        "first_record": chunk.first_record,
        "n": n,
        "low": values.min(),
        "high": values.max(),
        "mean": values.mean(),
        "squares": values.var() * n,
        "n_saturated": np.count_nonzero(
            (digital[:n] <= dig_min) | (digital[:n] >= dig_max)
        ),
        "first_change": change_points[0] if len(change_points) else None,
        "last_change": change_points[-1] if len(change_points) else None,
        "longest_within": np.diff(change_points).max(initial=1),
    }


def signal_quality(validated: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Compute quality metrics for each selected channel of each valid recording.

    The metrics are the range, mean, standard deviation, saturated sample count and longest flat run.
    """
    chunks = map_chunks(
        validated.filter("status = 'ok'"),
        ["id"],
        _profile_chunk,
        _CHUNK_PROFILE_SCHEMA,
        1,
        chunk_bytes,
    )
    window_spec = "PARTITION BY id, channel"
    windowed_df = chunks.selectExpr(
        "*",
        f"sum(n * mean) OVER ({window_spec}) / sum(n) OVER ({window_spec}) AS signal_mean",
        f"""first_change - max(last_change) OVER (
                {window_spec} ORDER BY first_record ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS flat_across""",
    )
    return windowed_df.groupBy("id", "channel").agg(
        F.expr("sum(n) AS n_samples"),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
        F.expr("max(signal_mean) AS mean"),
        F.expr(
            "if(min(low) = max(high), 0D, sqrt(sum(squares + n * pow(mean - signal_mean, 2)) / sum(n))) AS sd"
        ),
        F.expr("sum(n_saturated) AS n_saturated"),
        F.expr("max(greatest(longest_within, flat_across)) AS longest_flat"),
    )


def find_series_gaps(
    samples: DataFrame, keys: Sequence[str] = SERIES_KEYS, region_words: int = 1 << 16
) -> DataFrame:
    """Find each maximal interval with no finite sample.

    Return its start (``first_t``), length (``n_missing``) and number of indices with no row (``n_absent``).

    Samples are first aggregated into 64-bit bitmaps. Their edges are then merged into gaps within regions
    of ``region_words`` bitmaps, so only segments that touch a region boundary are merged per signal.
    """
    bit_mask = "shiftleft(1L, int(t % 64))"
    bitmaps = samples.groupBy(*keys, F.expr("t DIV 64 AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS present"),
        F.expr(f"bit_or(if({is_finite('value')}, {bit_mask}, 0L)) AS good"),
    )
    edges = (
        bitmaps.selectExpr(
            *keys,
            "word",
            "good",
            "good & ~shiftleft(good, 1) AS resumes",
            "good & ~shiftrightunsigned(good, 1) AS breaks",
            "present & ~good AS unusable",
        )
        .selectExpr("*", "explode(if(good = -1, array(0, 63), sequence(0, 63))) AS i")
        .filter("getbit(resumes | breaks | unusable, i) = 1")
        .selectExpr("*", "word * 64 + i AS t")
    )
    # Each segment holds the gap's start (null if unknown), the segment's end, and whether the gap ends there.
    segments = edges.selectExpr(
        *keys,
        f"word DIV {region_words} AS region",
        """stack(3, getbit(resumes, i),  bigint(NULL), t,     0L, true,
                    getbit(breaks, i),   t + 1,        t + 1, 0L, false,
                    getbit(unusable, i), bigint(NULL), t + 1, 1L, false)
           AS (applies, first_t, end_t, n_unusable, closed)""",
    ).filter("applies = 1")

    region_gaps = _merge_gap_segments(segments, keys).filter(
        "NOT (closed AND first_t <=> end_t)"
    )
    gaps = _merge_gap_segments(
        region_gaps.withColumn("region", F.expr("if(closed, first_t, NULL)")), keys
    )
    return (
        gaps.selectExpr(*keys, "coalesce(first_t, 0) AS first_t", "end_t", "n_unusable")
        .filter("end_t > first_t")
        .selectExpr(
            *keys,
            "first_t",
            "end_t - first_t AS n_missing",
            "end_t - first_t - n_unusable AS n_absent",
        )
    )


def _merge_gap_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each segment into the most recently started gap in its region."""
    latest_start = F.expr(
        f"max(first_t) OVER (PARTITION BY {', '.join(keys)}, region ORDER BY end_t)"
    )
    return (
        segments.withColumn("first_t", latest_start)
        .groupBy(*keys, "region", "first_t")
        .agg(
            F.expr("max(end_t) AS end_t"),
            F.expr("sum(n_unusable) AS n_unusable"),
            F.expr("any(closed) AS closed"),
        )
    )


def amplitude_quantiles(
    samples: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute approximate percentiles of each signal's finite samples, after deduplicating rows."""
    deduplicated_df = unpack_runs(
        pack_samples(samples.filter(is_finite("value")), keys), keys
    )
    return approx_percentiles(deduplicated_df, keys, percentiles)
