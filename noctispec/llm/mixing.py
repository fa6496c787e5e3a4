"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled for every epoch and concatenated; the resulting stream is split
into blocks with a fixed word count. Slot ``i`` of the mix takes the next block of the source whose
cumulative weight interval contains the ``i``-th van der Corput point. Any contiguous range of slots
therefore closely matches the target proportions, which independent sampling would not guarantee.

Only tables with one row per source are processed in a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noctispec.llm.columns import document_key, let
from noctispec.llm.scratch import broadcast_if_small, store
from noctispec.llm.words import split_words
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.session import get_parallelism

_PIECE_COLUMNS = (
    "slot",
    "offset",
    "doc_id",
    "source",
    "epoch",
    "first_word",
    "n_words",
)
_BUCKETS_PER_TASK = 4
_SHUFFLE_KEY_RANGE = 1 << 62


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``sources``: ``source``, ``weight``, ``source_size``, ``target`` and ``quota`` (the number of words sampled).
    ``documents``: each input row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``taken`` (the number of words sampled from it, including repeats).
    ``pieces``: the mix itself, sequenced by ``slot`` and ``offset``. Each row is a span of ``n_words`` starting at
    ``first_word`` of a document, with its ``doc_id``, ``source`` and ``epoch``. Slot numbers are not contiguous.
    ``document`` and ``row_no`` identify the input row for ``with_piece_texts``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code-point order with nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.lit([float(value) for value in cycle])[source_index % len(cycle)]
    return (
        docs.select(F.col("source").alias("source"))
        .distinct()
        .withColumn("weight", weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the
    others by weight. Each source contributes its target rounded to a whole word, so its last block may be
    partial and its last document truncated. The result depends on the rows and the seed, not on row order
    or partitioning.

    A null source is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. A null text has no words. Duplicate rows count as separate
    documents. Empty input produces an empty mix, and other columns are not read.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the budget cannot be negative, and epochs and blocks cannot be empty"
        )
    spark = docs.sparkSession
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("source")).alias("origin")
    size = F.size(split_words("text")).cast("bigint").alias("size")
    id_columns = document_key().alias(
        "document"
    ), F.monotonically_increasing_id().alias("row_no")
    doc_sizes = store(docs.select(source_key, size, *id_columns), "sizes")
    sources = store(
        _compute_source_targets(
            doc_sizes,
            weights.select(source_key, "weight"),
            budget,
            max_epochs,
            block_words,
        ),
        "sources",
    )
    docs_with_targets = lookup_join(
        doc_sizes, sources, ["origin"], hash_salt_expr(spark, ["row_no"])
    )

    blocks = _split_into_blocks(docs_with_targets, block_words, seed).join(
        _build_schedule(sources), ["origin", "block"]
    )
    blocks_with_ids = blocks.select("*", "document.doc_id", "origin.source")
    pieces = store(
        blocks_with_ids.select(*_PIECE_COLUMNS, "document", "row_no"), "pieces"
    )
    sampled_word_counts = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_targets.join(
        sampled_word_counts, "row_no", "left"
    ).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "origin.source",
    )
    targets = sources.select(
        "origin.source", "weight", "source_size", "target", "quota"
    )
    return MixPlan(targets, documents, pieces)


def with_piece_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to each piece: the original text for a whole document, or space-joined words for a partial one."""
    texts = docs.select(
        document_key().alias("document"), F.col("text").alias("whole")
    ).dropDuplicates(["document"])
    # Group pieces by input row first so that each text is split into words once, and only after the shuffle.
    pieces_by_row = pieces.groupBy("document", "row_no").agg(
        F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("pieces")
    )

    def with_texts(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            span_text = F.array_join(
                F.slice(words, piece["first_word"] + 1, piece["n_words"]), " "
            )
            return piece.withField(
                "text",
                F.when(piece["n_words"] < F.size(words), span_text).otherwise(
                    F.col("whole")
                ),
            )

        return F.transform("pieces", with_text)

    return pieces_by_row.join(texts, "document").select(
        F.inline(let(split_words("whole"), with_texts))
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its target, cumulative weight interval in blocks, and bucket (stripe) counts."""
    n_buckets = _BUCKETS_PER_TASK * get_parallelism(doc_sizes.sparkSession)
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    budget_words = f"{float(budget)}D * sum(source_size) OVER ()"
    # Water-filling: sources reach their caps in order of cap / weight. Assuming that exactly the preceding sources
    # are capped gives a lower bound on the words per unit of weight, and the correct cutoff makes the bound tight.
    capped_words = "sum(cap) OVER (ORDER BY try_divide(cap, weight), origin ROWS UNBOUNDED PRECEDING) - cap"
    uncapped_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC, origin DESC ROWS UNBOUNDED PRECEDING)"
    return (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .join(
            valid_weights.groupBy("origin").agg(
                F.sum(F.col("weight").cast("double")).alias("weight")
            ),
            "origin",
            "left",
        )
        .fillna({"weight": 0.0})
        .selectExpr("*", f"if(weight > 0, {max_epochs} * source_size, 0) AS cap")
        .selectExpr(
            "*",
            f"try_divide({budget_words} - ({capped_words}), {uncapped_weight}) AS level",
        )
        .selectExpr("*", "least(double(cap), weight * max(level) OVER ()) AS target")
        .selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr("*", f"(quota + {block_words - 1}) div {block_words} AS n_blocks")
        .selectExpr(
            "* EXCEPT (cap, level, n_documents)",
            "sum(n_blocks) OVER (ORDER BY origin) - n_blocks AS first_point",
            f"ceil({n_buckets} * n_documents / sum(n_documents) OVER ()) AS document_stripes",
            f"ceil(try_divide({n_buckets} * n_blocks, sum(n_blocks) OVER ())) AS slot_stripes",
        )
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a source (``origin``) and a ``block`` of that source.

    Scaled by ``2 ** n_bits``, the first ``2 ** n_bits`` van der Corput points are a permutation of the integers
    below that bound. Each source therefore gets exactly one slot per block, and surplus points are unused.
    """
    spark = sources.sparkSession
    n_sources, n_blocks = sources.selectExpr(
        "count(*)", "coalesce(sum(n_blocks), 0)"
    ).first()
    n_bits = max(n_blocks - 1, 1).bit_length()
    # Run the range join as an equi-join on bins (cells), which overlap at most two sources on average.
    bin_size = (
        n_blocks // max(n_sources, _BUCKETS_PER_TASK * get_parallelism(spark)) + 1
    )
    points = (
        spark.range(0, 1 << n_bits, numPartitions=get_parallelism(spark))
        .selectExpr(
            "id AS slot",
            f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10)) AS point",
        )
        .selectExpr("*", f"point div {bin_size} AS cell")
    )
    bins_expr = f"sequence(first_point div {bin_size}, (first_point + n_blocks - 1) div {bin_size})"
    source_bins = sources.filter("n_blocks > 0").selectExpr(
        "*", f"explode({bins_expr}) AS cell"
    )
    slots = (
        points.join(broadcast_if_small(source_bins), "cell")
        .filter("point >= first_point AND point < first_point + n_blocks")
        .selectExpr(
            "origin",
            "slot",
            f"slot * slot_stripes div {1 << n_bits} AS stripe",
            "1 AS size",
        )
    )
    return _with_start_offset(slots, ["slot"]).selectExpr(
        "origin", "slot", "start AS block"
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at the ``block`` boundaries of their source's shuffled stream, up to the source's quota."""
    shuffled = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64({seed}L, epoch, document), {_SHUFFLE_KEY_RANGE}) AS ticket",
        )
        .selectExpr(
            "*",
            f"epoch * document_stripes + ticket div ({_SHUFFLE_KEY_RANGE} div document_stripes + 1) AS stripe",
        )
        .select(
            "origin", "document", "row_no", "size", "quota", "epoch", "ticket", "stripe"
        )
    )
    return (
        _with_start_offset(shuffled, ["ticket", "document", "row_no"])
        .filter("start < quota")
        .selectExpr("*", "least(start + size, quota) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS position")
        .selectExpr(
            "*",
            f"position - block * {block_words} AS offset",
            "position - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - position AS n_words",
        )
    )


def _with_start_offset(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per source, ordered by ``stripe`` and then ``order_cols``.

    A source's number of buckets (``stripe``) is proportional to its row count. Only the bucket totals are
    summed across the whole source.
    """

    def exclusive_prefix_sum(partition_by: list[str], order_by: list[str]):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_totals = df.groupBy("origin", "stripe").agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        "origin",
        "stripe",
        exclusive_prefix_sum(["origin"], ["stripe"]).alias("stripe_start"),
    )
    joined = df.join(bucket_offsets, ["origin", "stripe"])
    return joined.withColumn(
        "start",
        F.col("stripe_start") + exclusive_prefix_sum(["origin", "stripe"], order_cols),
    )
