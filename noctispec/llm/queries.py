"""Predefined reports on a corpus directory. Each takes ``(spark, corpus)`` and processes its full input table."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noctispec.llm.chat import (
    parse_turns,
    build_prefix_target_examples,
    extract_trainable_text,
)
from noctispec.llm.clustering import cluster_vectors
from noctispec.llm.corpus import read_table
from noctispec.llm.cross_entropy import cross_entropy_difference
from noctispec.llm.decontamination import find_contamination
from noctispec.llm.divergence import source_divergence
from noctispec.llm.language_id import identify_language, train_language_model
from noctispec.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from noctispec.llm.near_duplicates import near_duplicates
from noctispec.llm.quality_rules import apply_quality_rules
from noctispec.llm.repeated_bytes import remove_repeated_bytes
from noctispec.llm.repeated_passages import remove_repeated_passages
from noctispec.llm.scratch import broadcast_if_small
from noctispec.llm.token_counts import Tokenizer, count_tokens
from noctispec.llm.toxicity import score_toxicity, train_toxicity_model
from noctispec.llm.words import split_words


def cross_entropy_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, relative to the corpus; lower is more similar."""
    high_quality_ids = (
        read_table(spark, corpus, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS is_good")
        .distinct()
    )
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left"),
        F.col("is_good"),
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles, and whether the document is kept."""
    return near_duplicates(read_table(spark, corpus, "documents"), shingle_words=4)


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, corpus, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_passage_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words of each document repeat an earlier passage, with a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(split_words("text"), " ").alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def mix_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, corpus, "documents")).documents


def quality_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's counts and filter result. ``base_failed`` flags text that is too short or mostly repeated."""
    evaluated = apply_quality_rules(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return evaluated.selectExpr(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        f"{base_failed} AS base_failed",
        f"kept AND NOT ({base_failed}) AS kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences. A fifth of the documents are ``held_out`` of training."""
    held_out = _in_fold(0, of=5)
    docs = read_table(spark, corpus, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = train_toxicity_model(
        docs, read_table(spark, corpus, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).drop("text")


def line_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    return count_tokens(
        read_table(spark, corpus, "documents").select("doc_id", "text"), Tokenizer()
    ).drop("text")


def divergence_report(spark: SparkSession, corpus: str) -> DataFrame:
    """For each language and source, rank the other sources by distance (``pair``) and list the ten most distinctive terms."""
    divergence = source_divergence(read_table(spark, corpus, "documents"))
    pairs = divergence.pairs.selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        divergence.terms.selectExpr("lang", "source", "'term'", "term", "value", "rank")
    )


def embedding_clusters(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of 40 clusters, with cluster and total inertia and a centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, corpus, "embeddings"), n_clusters=40, dimensions=64, seed=2
    )
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.clusters.select(F.sum("inertia")).scalar().alias("inertia"),
        _sha256(F.col("centroid").cast("array<string>"), ",").alias("centroid_sha256"),
    )
    members_with_stats = clustering.members.join(F.broadcast(clusters), "cluster")
    return members_with_stats.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def repeated_bytes_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the bytes and spans of each document that repeat an earlier 100-byte sequence, with a digest of the rest."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations and compute round-trip counts and digests from each one's examples alone.

    ``n_turns`` and ``turns_sha256`` (over role and text, each followed by a line feed) come from parsing
    the conversation's last example. ``loss_chars`` and ``loss_sha256`` cover the text selected by all its
    loss masks, in order. ``formatted_chars`` is the total length of its ``n_examples`` examples.
    """
    parsed_turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    parsed_examples = build_prefix_target_examples(turns, keep_unanswered=True).select(
        *["conv_id", "n_shares", "share"],
        F.transform(
            parsed_turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        ).alias("turns"),
        F.struct("example_no", extract_trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("length"),
    )
    shards = parsed_examples.groupBy("conv_id", "n_shares", "share").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("replies"),
        F.sum("length").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    # Replies are shuffled again only for conversations split across multiple shards (n_shares > 1).
    single_shard_digest = F.expr("max(sha2(replies, 256)) FILTER (WHERE n_shares = 1)")
    multi_shard_replies = F.expr(
        "sort_array(collect_list(struct(share, replies)) FILTER (WHERE n_shares > 1)).replies"
    )
    return shards.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.max_by(_sha256(F.col("turns"), ""), "share").alias("turns_sha256"),
        F.sum(F.length("replies")).alias("loss_chars"),
        F.coalesce(single_shard_digest, _sha256(multi_shard_replies, "")).alias(
            "loss_sha256"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_examples").alias("n_examples"),
    )


def load_reference_sql(name: str) -> str:
    """Load ``sql/NAME.sql``, the DuckDB reference query that defines a report's expected result."""
    return (resources.files("noctispec.llm") / "sql" / f"{name}.sql").read_text()


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(strings: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, strings), 256)
