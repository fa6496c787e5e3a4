"""Synthetic documents for the tests. None of this is real text."""

import random
from collections import Counter

import pyarrow as pa

from noctispec.llm.parcels import SizingConfig
from noctispec.plans.arrow import create_local_df

# Small enough that a few hundred short documents span many blocks and shuffle payloads need forwarding.
TINY_SIZING = SizingConfig(block_bytes=12_000, group_entries=4000, fan_out=4)

# Names that collide with the operators' internal columns (ignoring case), and names that need quoting.
CONFLICTING_COLUMNS = [
    "score",
    "N_WORDS",
    "kept",
    "row",
    "rest",
    "shard",
    "document",
    "label",
    "size",
    "weight",
    "origin",
    "group",
    "in_target",
    "seeds",
    "sections",
    "end",
    "count",
    "a.b",
    "back`tick",
]


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate a text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Build (id, text) rows covering nulls, blanks, ties, duplicate rows and IDs, and very long texts and words."""
    shared_text = make_random_text("shared", 40)
    other_text = make_random_text("other", 40)
    long_text = make_random_text("long", 30_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "Two  words\n",
        "...",
        "Été ÉTÉ \x00 😀  x",
        shared_text,
        shared_text.upper(),
        shared_text.replace(" ", "\n\t"),
        "la " * 60,
        "la " * 30,
        "x" * 50_000,
        "x" * 49_999 + "y",
        long_text,
        f"{make_random_text('lead', 20)} {long_text[-400:]}",
    ]
    rows = list(enumerate(texts, first_id))
    next_id = first_id + len(rows)
    return [
        *rows,
        *[(next_id, make_random_text("twice", 30))] * 2,
        *[
            (next_id + 1, replace_random_words(shared_text, 1, 1)),
            (next_id + 1, replace_random_words(shared_text, 2, 1)),
            (next_id + 1, other_text),
            (next_id + 2, other_text),
        ],
        *[
            (None, shared_text),
            (None, None),
            (None, make_random_text("no id", 30)),
            (next_id + 3, make_random_text("no id", 30)),
        ],
        *[
            (-(2**63), make_random_text("extreme", 20)),
            (2**63 - 1, make_random_text("extreme", 20)),
        ],
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with an extra string column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = [
        "'mine' AS `" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS
    ]
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def collect_dicts(data):
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def count_rows_by(rows, *columns):
    """Count dict rows grouped by ``columns``."""
    return Counter(tuple(row[column] for column in columns) for row in rows)
