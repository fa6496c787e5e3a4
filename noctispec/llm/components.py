"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.scratch import store
from noctispec.plans.partitioning import hash_salt_expr, lookup_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable ID. Component roots are omitted.

    ``pairs_df`` is an edge list with two ID columns and is read several times. The number of iterations
    is logarithmic in component size. Each one is materialised, and no step collects a node's adjacency list.
    """
    src, dst = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    ).filter("high > low")
    salt = hash_salt_expr(pairs_df.sparkSession, ["high", "low"])
    while True:
        min_neighbours_df = store(
            edges_df.groupBy("high").agg(F.min("low").alias("lower")),
            "least-neighbours",
        )
        large_star_df = lookup_join(
            edges_df,
            min_neighbours_df.withColumnRenamed("high", "low"),
            ["low"],
            salt,
            "left",
        ).selectExpr(
            "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
        )
        not_converged = F.bool_or("moved") | (F.min("low") < F.max("low"))
        centres_df = store(
            large_star_df.groupBy("high").agg(
                F.min("low").alias("centre"), not_converged.alias("unsettled")
            ),
            "stars",
        )
        if not centres_df.filter("unsettled").count():
            return centres_df.selectExpr("high AS node", "centre AS component")
        joined_df = lookup_join(
            large_star_df, centres_df.drop("unsettled"), ["high"], salt
        )
        edges_df = store(
            joined_df.selectExpr(
                "if(low = centre, high, low) AS high", "centre AS low"
            ).distinct(),
            "edges",
        )
