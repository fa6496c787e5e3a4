"""Convert conversations into training examples: one per assistant turn, with all prior turns as context.

Each turn is formatted as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. To prevent special token injection, text
is escaped by adding a backslash between any ``<`` and ``|`` separated by zero or more backslashes. Roles
are URL-encoded. Both encodings are reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctispec.llm.scratch import store
from noctispec.plans.partitioning import hash_salt_expr, lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E\n"


def escape(text: Column) -> Column:
    """Escape text so that it contains no ``<|``. Use ``unescape`` to restore the original."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore text encoded by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def build_prefix_target_examples(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    turns_per_shard: int = 256,
) -> DataFrame:
    """Build one example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``example_no``, ``is_last``, ``n_turns``, the formatted ``text`` of the
    conversation through that reply, and its loss mask: the half-open range of code points from
    ``loss_start`` to ``loss_end``. The mask covers only the reply's text, plus its end marker if
    ``train_end_marker`` is set. With ``keep_unanswered``, a conversation that does not end in a reply
    gets a final example with all its turns and an empty mask, so no turn is dropped.

    Null texts and roles are treated as empty strings. Rows are ordered by turn (nulls last), then by role
    and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Empty input produces no examples, and other columns are not read.

    A conversation must fit in a single row, because its last example contains all of it. Output size is
    quadratic in conversation length, so examples are generated one at a time and split into ``n_shares``
    shards, one per ``turns_per_shard`` turns. Each shard, identified by ``share``, holds consecutive
    examples and can be processed by a separate task.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    keyed_df = turns_df.select(
        F.struct(F.col("conv_id").alias("id")).alias("conversation"),
        F.struct(
            F.isnull("turn"), F.col("turn"), role.alias("role"), text.alias("text")
        ).alias("row"),
    )
    shard_counts_df = keyed_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_shard).alias("n_shares")
    )
    long_convs_df = store(shard_counts_df.filter("n_shares > 1"), "long-conversations")
    replicated_df = (
        lookup_join(
            keyed_df,
            long_convs_df,
            ["conversation"],
            hash_salt_expr(turns_df.sparkSession, ["row"]),
            "left",
        )
        .selectExpr(
            "conversation.id AS conv_id", "row", "coalesce(n_shares, 1) AS n_shares"
        )
        .selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
    )
    keys = "conv_id", "n_shares", "share"
    shard_window = Window.partitionBy(*keys)
    turn_suffix = TURN_END + "\n"
    formatted_df = (
        replicated_df.withColumn(
            "n_turns", F.row_number().over(shard_window.orderBy("row"))
        )
        .select(*keys, "n_turns", "row.role", escape(F.col("row.text")).alias("body"))
        .withColumn(
            "written",
            F.concat(
                F.lit(TURN_START),
                F.url_encode("role"),
                F.lit("\n"),
                "body",
                F.lit(turn_suffix),
            ),
        )
        .withColumn(
            "end", F.sum(F.length("written")).over(shard_window.orderBy("n_turns"))
        )
    )
    body_end = F.col("end") - len(turn_suffix)
    is_reply = F.col("role") == ASSISTANT
    turn_offsets = F.struct(
        F.col("n_turns").cast("bigint").alias("n_turns"),
        "end",
        is_reply.alias("is_reply"),
        F.when(is_reply, body_end - F.length("body"))
        .otherwise(F.col("end"))
        .alias("loss_start"),
        F.when(is_reply, body_end + train_end_marker * len(TURN_END))
        .otherwise(F.col("end"))
        .alias("loss_end"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(turn_offsets.alias("cut"), "written"))
    ).alias("turns")
    example_filter = (
        f"cut -> cut.is_reply OR ({keep_unanswered} AND cut.n_turns = size(turns))"
    )
    return (
        formatted_df.groupBy(*keys)
        .agg(sorted_turns)
        .selectExpr(
            *keys,
            "concat_ws('', turns.written) AS whole",
            f"filter(turns.cut, {example_filter}) AS cuts",
        )
        .selectExpr(
            *keys,
            "whole",
            "size(cuts) AS n_examples",
            "posexplode(cuts) AS (example_no, cut)",
        )
        .filter("example_no * n_shares div n_examples = share")
        .selectExpr(
            "conv_id",
            "example_no",
            "example_no = n_examples - 1 AS is_last",
            "cut.n_turns",
            "left(whole, int(cut.end)) AS text",
            "cut.loss_start",
            "cut.loss_end",
            "share",
            "n_shares",
        )
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""
    roles, bodies = (
        F.regexp_extract_all(formatted_text, F.lit(_TURN_PATTERN), group)
        for group in (1, 2)
    )
    return F.zip_with(
        roles,
        bodies,
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    )
