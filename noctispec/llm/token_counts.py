"""Per-section token counts, computed by tokenizing each document once.

Tokenizing sections separately changes the tokens at section boundaries, so the counts would not sum
to the model's input length. Instead, token character spans are range-joined to the section spans.
"""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    sizes_to_segment_ids,
    concat_ranges,
    to_struct_list_array,
)
from noctispec.llm.batches import Columns, with_text_columns
from noctispec.llm.columns import columns_except

# Pre-tokenization pattern of the public byte-level BPE vocabularies. Whitespace is first consumed in 1,024-character
# chunks. This yields the same matches and avoids a regex stack overflow on runs of millions of characters.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"""
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

CROSSING_RULES = ("largest_overlap", "first", "last")

_TOKEN_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint,"
    " sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>"
)


class Tokenizer:
    """Byte-level BPE tokenizer loaded from a tiktoken rank file, by default from ``TOKENIZER_DIR``.

    The file is read once on the driver and serialized with the tasks. Special tokens are encoded as plain text.
    """

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._new_characters = np.zeros(max(ranks.values()) + 1, np.int32)
        self._starts_inside_character = np.zeros(len(self._new_characters), bool)
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._new_characters[rank], self._starts_inside_character[rank] = (
                is_continuation.count(False),
                any(is_continuation[:1]),
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token IDs."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def spans(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open code point range of each token in a sequence, including partially covered characters."""
        ends = np.cumsum(self._new_characters[tokens], dtype=np.int64)
        return (
            ends - self._new_characters[tokens] - self._starts_inside_character[tokens],
            ends,
        )


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add their named spans as ``sections``. Nulls are treated as empty."""
    texts = [F.coalesce(df[field], F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, text in zip(fields, texts):
        end = start + F.length(text)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text_col = F.concat_ws(separator, *texts).alias("text")
    return df.select(
        *columns_except(df, ["text", "sections"]),
        text_col,
        F.array(*sections).alias("sections"),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections_col: str | None = None,
    crossing_rule: str = "largest_overlap",
) -> DataFrame:
    """Add each document's total ``n_tokens`` and a ``sections`` array with per-section ``n_tokens``.

    ``sections_col`` names an array column of ``name``, ``start`` and ``end`` structs (half-open code point
    ranges). By default each line, including its line feed, is a section named by its 1-based line number.
    Every token is counted once. ``n_crossing`` counts tokens that overlap several sections, which
    ``crossing_rule`` assigns to the ``first``, the ``last``, or the one with the ``largest_overlap``
    (the first on ties). ``n_outside`` counts tokens that overlap no section.

    A null text is treated as empty and a null array has no sections. Sections are sorted by start and
    end and clipped to the text; overlapping characters belong to the earlier section. A section with a
    null bound is empty. Rows are processed independently, with the same logic at any text length, and
    empty input returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    if crossing_rule not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")

    def count_batch(texts: pa.Array, section_lists: pa.Array | None = None) -> Columns:
        # Offsets are global to the batch, so a single range join covers all texts.
        strings = [text or "" for text in texts.to_pylist()]
        text_starts = sizes_to_offsets([len(text) for text in strings])
        tokens = [tokenizer.encode(text) for text in strings]
        n_tokens = np.array([len(token_ids) for token_ids in tokens])
        text_idx, name, start, end = (
            _get_line_sections(strings, text_starts)
            if section_lists is None
            else _normalize_sections(section_lists, text_starts)
        )
        section_idx, n_overlaps = _assign_tokens_to_sections(
            *tokenizer.spans(np.concatenate(tokens)), start, end, crossing_rule
        )
        section_fields = {
            "name": name,
            "start": start - text_starts[text_idx],
            "end": end - text_starts[text_idx],
        }
        return [
            n_tokens,
            np.bincount(
                sizes_to_segment_ids(n_tokens)[n_overlaps > 1], minlength=len(texts)
            ),
            np.bincount(
                sizes_to_segment_ids(n_tokens)[n_overlaps == 0], minlength=len(texts)
            ),
            to_struct_list_array(
                text_idx,
                len(texts),
                **section_fields,
                n_tokens=np.bincount(section_idx, minlength=len(start)),
            ),
        ]

    return with_text_columns(
        docs,
        count_batch,
        _TOKEN_COUNTS_SCHEMA,
        *([sections_col] if sections_col else []),
    )


_Sections = tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]


def _get_line_sections(strings: list[str], text_starts: np.ndarray) -> _Sections:
    """Return the text index, name, start and end of every line."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    boundaries = np.union1d(text_starts, np.flatnonzero(code_points == ord("\n")) + 1)
    text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    line_no = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx) + 1
    return (
        text_idx,
        pa.array(line_no).cast(pa.string()),
        boundaries[:-1],
        boundaries[1:],
    )


def _normalize_sections(section_lists: pa.Array, text_starts: np.ndarray) -> _Sections:
    """Return each section's text index, name, start and end, sorted, clipped to its text and with overlaps removed."""
    text_idx = sizes_to_segment_ids(
        section_lists.value_lengths().fill_null(0).to_numpy()
    )
    sections = section_lists.flatten()
    fields = dict(zip(sections.type.names, sections.flatten()))
    bounds = np.stack(
        [
            fields[name].cast(pa.float64(), safe=False).to_numpy(False)
            for name in ("start", "end")
        ]
    )
    bounds = np.where(np.isnan(bounds).any(axis=0), 0, bounds)
    start, end = (
        np.clip(bounds, 0, np.diff(text_starts)[text_idx]).astype(np.int64)
        + text_starts[text_idx]
    )
    order = np.lexsort((end, start, text_idx))
    end = np.maximum.accumulate(np.maximum(start, end)[order])
    return (
        text_idx[order],
        fields["name"].take(order),
        np.maximum(start[order], np.append(0, end)[:-1]),
        end,
    )


def _assign_tokens_to_sections(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    crossing_rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned section of each token that overlaps one, and the number of sections every token overlaps."""
    non_empty = np.flatnonzero(end > start)
    first = np.searchsorted(end[non_empty], token_start, "right")
    n_overlaps = np.searchsorted(start[non_empty], token_end, "left") - first
    assigned = first + n_overlaps - 1 if crossing_rule == "last" else first
    if crossing_rule == "largest_overlap":
        crossing_idx = np.flatnonzero(n_overlaps > 1)
        token_idx = np.repeat(crossing_idx, n_overlaps[crossing_idx])
        candidates = concat_ranges(first[crossing_idx], n_overlaps[crossing_idx])
        section_idx = non_empty[candidates]
        overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
            token_start[token_idx], start[section_idx]
        )
        assigned[crossing_idx] = candidates[np.lexsort((-overlap, token_idx))][
            mark_run_starts(token_idx)
        ]
    return non_empty[assigned[n_overlaps > 0]], n_overlaps
