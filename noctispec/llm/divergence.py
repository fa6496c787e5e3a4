"""Measure how term distributions differ between the sources of each language.

Each source assigns every term in its language's vocabulary a smoothed probability, in fixed point scaled by 10^9:

    probability = 1 + floor(10^9 * (count + smoothing) / (total + smoothing * vocabulary size))

Each term contributes ``floor((p - q)^2 / (p + q))``, which sums to the triangular discrimination between
two sources. All arithmetic is on integers, so results do not depend on summation order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.parcels import SizingConfig
from noctispec.llm.scratch import store
from noctispec.llm.term_counts import (
    GROUP_KEYS,
    TERM_SIZING,
    count_terms,
    fill_null_group_keys,
)
from noctispec.plans.partitioning import hash_salt_expr, lookup_join

_TILE_KEYS = ["lang", "low_band", "high_band", "shard"]
_FIXED_POINT_SCALE = 10**9


@dataclass(frozen=True)
class DivergenceResult:
    """Two rankings per ``lang`` and ``source``, ordered by descending ``value`` then name, with 1-based ``rank``.

    ``pairs`` ranks every ``other`` source of the language. ``terms`` ranks each ``term`` that is
    overrepresented in the source relative to its language, up to the requested rank.
    """

    pairs: DataFrame
    terms: DataFrame


@dataclass(frozen=True)
class TilingConfig:
    """Tile sizes, which do not affect results. Each task compares two bands of sources on one shard of the terms."""

    band_sources: int = 64
    tile_shares: int = 1 << 18


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    sizing: SizingConfig = TERM_SIZING,
    tiling: TilingConfig = TilingConfig(),
) -> DivergenceResult:
    """Compare sources on the terms that occur in at least ``min_documents`` documents of their language.

    Reads only ``text``, ``lang`` and ``source``, treating nulls as empty strings. Every row counts as a
    document, including duplicates, and text is never truncated. A source without terms has a uniform
    distribution, and all values are 0 for a language with an empty vocabulary. Ties are broken by UTF-8
    byte order. Empty input returns empty rankings.
    """
    term_counts = count_terms(docs, min_documents, sizing)

    def probability_expr(count: str, total: str) -> str:
        """Build the smoothed probability SQL. Decimals are much slower, so use them only on 64-bit overflow."""
        numerator = f"{count} + {smoothing}L"
        denominator = f"greatest({total} + {smoothing} * n_terms, 1)"
        decimal_fallback = (
            f"cast({numerator} AS decimal(20)) * {_FIXED_POINT_SCALE} DIV {denominator}"
        )
        return f"1 + coalesce(try_multiply({numerator}, {_FIXED_POINT_SCALE}L) DIV {denominator}, {decimal_fallback})"

    source_stats = store(
        _build_source_stats(fill_null_group_keys(docs), term_counts, tiling),
        "source-groups",
    )
    term_probs = lookup_join(
        term_counts,
        source_stats,
        GROUP_KEYS,
        hash_salt_expr(docs.sparkSession, ["term"]),
    ).selectExpr(
        "*",
        f"{probability_expr('n_occurrences', 'total')} AS p",
        f"{probability_expr('lang_count', 'lang_total')} AS q",
    )
    overrepresented_terms = term_probs.filter("p > q").selectExpr(
        *GROUP_KEYS, "term", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    pairs = _compute_pairwise_divergence(
        source_stats.selectExpr("*", f"{probability_expr('0', 'total')} AS unused"),
        term_probs,
    )
    return DivergenceResult(
        _rank_within_source(pairs, "other"),
        _rank_within_source(overrepresented_terms, "term").filter(
            f"rank <= {top_terms}"
        ),
    )


def _rank_within_source(df: DataFrame, tiebreak_col: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, {tiebreak_col}) AS rank",
    )


def _build_source_stats(
    docs: DataFrame, term_counts: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return one row per language and source with its ``total``, its ``band`` and language-level statistics."""
    n_sources_expr = "count(*) OVER (PARTITION BY lang)"
    return (
        docs.selectExpr(*GROUP_KEYS, "0L AS n_occurrences")
        .union(term_counts.select(*GROUP_KEYS, "n_occurrences"))
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("n_occurrences").alias("total"))
        .join(
            term_counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms")),
            "lang",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "*",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) DIV {tiling.band_sources} AS band",
            f"({n_sources_expr} - 1) DIV {tiling.band_sources} AS last_band",
            f"n_terms * least({n_sources_expr}, {2 * tiling.band_sources}) DIV {tiling.tile_shares} + 1 AS n_shards",
        )
    )


def _compute_pairwise_divergence(
    source_stats: DataFrame, term_probs: DataFrame
) -> DataFrame:
    """Compute the divergence ``value`` between each source and each ``other``, summed over their shared tiles."""

    def replicate_to_tiles(df: DataFrame, shard_expr: str, *columns: str) -> DataFrame:
        replicated = df.selectExpr("*", f"{shard_expr} AS shard").selectExpr(
            "*", "explode(sequence(0, last_band)) AS partner"
        )
        band_exprs = (
            "least(band, partner) AS low_band",
            "greatest(band, partner) AS high_band",
        )
        return replicated.selectExpr("lang", *band_exprs, "shard", *columns)

    tile_sources = replicate_to_tiles(
        source_stats,
        "explode(sequence(0, n_shards - 1))",
        "source",
        "band",
        "unused",
        "n_terms",
    )
    tile_terms = replicate_to_tiles(
        term_probs, "pmod(xxhash64(term), n_shards)", "source", "term", "p"
    )
    return (
        store(tile_sources, "source-seats")
        .groupBy(*_TILE_KEYS)
        .cogroup(tile_terms.groupBy(*_TILE_KEYS))
        .applyInArrow(
            _compare_tile, "lang string, source string, other string, value bigint"
        )
        .groupBy(*GROUP_KEYS, "other")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, source, other, other, source) AS (source, other)", "value"
        )
    )


def _compare_tile(seats: pa.Table, used: pa.Table) -> pa.Table:
    """Compute one tile's partial divergence for each of its source pairs, in one direction only.

    ``seats`` has a row per source in the tile, and ``used`` has those sources' term probabilities.
    Terms that none of them use have no rows. To account for those, the first shard counts the whole
    vocabulary as unused, and every shard subtracts that contribution for the terms it has seen.
    """
    seats = seats.sort_by("source")
    tile = seats.slice(0, 1).to_pylist()[0]
    terms = used["term"].combine_chunks().dictionary_encode()
    weights = np.ones(len(terms.dictionary) + 1, np.int64)
    weights[-1] = (tile["n_terms"] if tile["shard"] == 0 else 0) - len(terms.dictionary)
    probs = np.repeat(seats["unused"].to_numpy()[:, None], len(weights), axis=1)
    probs[
        pc.index_in(used["source"], seats["source"]).to_numpy(),
        terms.indices.to_numpy(),
    ] = used["p"].to_numpy()

    bands = seats["band"].to_numpy()
    pair_mask = np.triu(
        np.outer(bands == tile["low_band"], bands == tile["high_band"]), 1
    )
    divergences = [
        (p - probs[other_mask]) ** 2 // (p + probs[other_mask]) @ weights
        for p, other_mask in zip(probs, pair_mask)
    ]
    source_indices, other_indices = np.nonzero(pair_mask)
    pairs = (
        seats.select(GROUP_KEYS)
        .take(source_indices)
        .append_column("other", seats["source"].take(other_indices))
    )
    return pairs.append_column("value", pa.array(np.concatenate(divergences)))
