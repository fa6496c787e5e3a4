"""Size estimation, size-aware repartitioning and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from noctispec.plans.session import get_parallelism
from noctispec.plans.workspace import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20

_SKIP_COUNT_THRESHOLD_BYTES = 128 << 10
_SMALL_INPUT_BYTES_PER_CORE = 8 << 20
_SALT_BUCKETS_PER_TASK = 8
_STREAM_SALT_BUCKETS = 32
_MATCHES_PER_BUCKET = 1000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a materialized table is the size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    Compressed file size understates row count and width, so all but tiny tables are measured.
    """
    if estimate_size_bytes(lookup_df) <= _SKIP_COUNT_THRESHOLD_BYTES:
        return True
    if lookup_df.count() > MAX_BROADCAST_ROWS:
        return False
    if all(
        isinstance(field.dataType, (NumericType, BooleanType))
        for field in lookup_df.schema
    ):
        return 8 * len(lookup_df.columns) * MAX_BROADCAST_ROWS <= MAX_BROADCAST_BYTES
    return (
        lookup_df.selectExpr("sum(octet_length(string(struct(*))))").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` rather than fetching all of one over ``limit``."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected_rows


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small file has too few row groups to use the whole cluster. A large input is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) > cores * _SMALL_INPUT_BYTES_PER_CORE:
        return rows
    return rows.repartition(cores, *keys)


def hash_salt_expr(spark: SparkSession, columns: Sequence[str] = ("*",)) -> str:
    """Return a deterministic salt expression, with several buckets per task because hash partitioning is uneven."""
    return f"pmod(xxhash64({', '.join(columns)}), {_SALT_BUCKETS_PER_TASK * get_parallelism(spark)})"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table to a fact table whose join keys may be heavily skewed.

    A small enough lookup table is broadcast. Otherwise the join is salted with ``salt_expr``, an
    expression over ``fact_df``: a lookup row is replicated once per salt value that occurs with its key,
    so a hot key spreads over as many tasks as it needs at no extra cost for other keys. A stream's salt
    values are not known in advance, so they are taken modulo a fixed replication factor.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), keys, how)
    if fact_df.isStreaming:
        salted_df = fact_df.withColumn(
            "_stripe", F.expr(f"pmod({salt_expr}, {_STREAM_SALT_BUCKETS})")
        )
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0L, {_STREAM_SALT_BUCKETS - 1})) AS _stripe"
        )
    else:
        salted_df = fact_df.withColumn("_stripe", F.expr(salt_expr))
        replicated_df = (
            salted_df.select(*keys, "_stripe").distinct().join(lookup_df, keys)
        )
    return salted_df.join(replicated_df, [*keys, "_stripe"], how).drop("_stripe")


def many_to_many_join(
    fact_df: DataFrame, matches_df: DataFrame, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    """Inner join two tables whose join keys may be skewed on either side, or on both.

    A hot key's rows in ``matches_df`` are hashed into buckets, and its fact rows are replicated to every
    bucket. The resulting (bucket, salt) combinations are distributed across all tasks. If ``matches_df``
    has no hot keys, this falls back to ``lookup_join``, which may avoid shuffling the fact table.
    """
    keys, n_tasks = list(keys), get_parallelism(fact_df.sparkSession)
    n_buckets_expr = f"least(ceil(count(*) / {_MATCHES_PER_BUCKET}), {_SALT_BUCKETS_PER_TASK * n_tasks})"
    hot_keys_df = (
        matches_df.groupBy(keys)
        .agg(F.expr(f"{n_buckets_expr} AS _n_shares"))
        .filter("_n_shares > 1")
    )
    if hot_keys_df.isEmpty():
        return lookup_join(fact_df, matches_df, keys, salt_expr)
    hot_keys_df = materialize(hot_keys_df, "crowded-keys")

    def assign_buckets(
        rows: DataFrame, row_salt_expr: str, bucket_expr: str
    ) -> DataFrame:
        joined_df = lookup_join(rows, hot_keys_df, keys, row_salt_expr, "left").fillna(
            1, "_n_shares"
        )
        return joined_df.selectExpr("* EXCEPT (_n_shares)", f"{bucket_expr} AS _share")

    match_bucket_expr = f"pmod(xxhash64({', '.join(matches_df.columns)}), _n_shares)"
    bucketed_matches = materialize(
        assign_buckets(
            matches_df, hash_salt_expr(matches_df.sparkSession), match_bucket_expr
        ),
        "shares",
    )
    replicated_facts = assign_buckets(
        fact_df, salt_expr, "explode(sequence(0, _n_shares - 1))"
    ).withColumn("_stripe", F.expr(salt_expr))
    # Set the partition count explicitly, as Spark would size it from the join's small input rather than its output.
    salted_keys = [*keys, "_share", "_stripe"]
    partitioned_facts = replicated_facts.repartition(n_tasks, *salted_keys)
    if fits_broadcast(bucketed_matches):
        return partitioned_facts.join(
            F.broadcast(bucketed_matches), salted_keys[:-1]
        ).drop("_share", "_stripe")
    replicated_matches = (
        replicated_facts.select(salted_keys)
        .distinct()
        .join(bucketed_matches, salted_keys[:-1])
        .repartition(n_tasks, *salted_keys)
    )
    return partitioned_facts.join(replicated_matches.hint("merge"), salted_keys).drop(
        "_share", "_stripe"
    )


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Pin the partitioning so that every later action uses the same partitions. No data is persisted.

    Spark otherwise recomputes file splits for each action, based on the current config and executors.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def with_computed_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of re-evaluating them.

    The optimizer inlines a projected expression into every predicate that references it, but it does
    not inline through a generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")
