"""DeLong's test for the difference between two models' AUCs on the same cohort (DeLong et al., 1988).

AUC is a mean over all positive-negative pairs of members, but the pairs are never materialized: the
mean over one member's pairs, its *placement* value, is derived from its rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.operators.cohort import MEMBER_KEYS
from noctispec.operators.roc import running_counts
from noctispec.operators.scoring import predict
from noctispec.plans.partitioning import hash_salt_expr, lookup_join
from noctispec.plans.workspace import materialize


def with_placements(scores: DataFrame) -> DataFrame:
    """Add ``placement`` to materialized scores: the fraction of a member's pairs that ``margin`` ranks correctly.

    Ties count as half. The placement is null if the other class is absent.
    """
    placements_by_margin = running_counts(scores, ["model_id"], "margin").selectExpr(
        "model_id",
        "threshold AS margin",
        "try_divide(all_negatives - fp + negatives / 2, all_negatives) AS if_positive",
        "try_divide(tp - positives / 2, all_positives) AS if_negative",
    )
    salt = hash_salt_expr(scores.sparkSession, MEMBER_KEYS)
    joined = lookup_join(
        scores,
        materialize(placements_by_margin, "placements"),
        ["model_id", "margin"],
        salt,
    )
    return joined.selectExpr(
        "* EXCEPT (if_positive, if_negative)",
        "if(label = 1, if_positive, if_negative) placement",
    )


def compare_models(members: DataFrame, models: DataFrame) -> DataFrame:
    """Compute both AUCs, their ``difference`` and its paired ``std_error`` for every pair of models.

    The AUCs are null if a class is absent, and the standard error is null if a class has fewer than two
    members. Members that a model cannot score are ranked lowest for that model.
    """
    scores = predict(members, models).selectExpr(
        *MEMBER_KEYS,
        "label",
        "model_id",
        "coalesce(margin, double('-Infinity')) AS margin",
    )
    placements = with_placements(materialize(scores, "margins"))
    class_variance_template = (
        "var_samp(a.placement - b.placement) FILTER (WHERE label = {0})"
    )
    variance_expr = " + ".join(
        f"try_divide({class_variance_template}, count_if(label = {{0}}))".format(label)
        for label in (0, 1)
    )
    pair_stats = (
        _pair_models(placements, [*MEMBER_KEYS, "label"], "placement")
        .groupBy("model_a", "model_b")
        .agg(
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(label = 0) AS n_negative"),
            F.expr("avg(a.placement) FILTER (WHERE label = 1) AS auc_a"),
            F.expr("avg(b.placement) FILTER (WHERE label = 1) AS auc_b"),
            F.expr(
                "avg(a.placement - b.placement) FILTER (WHERE label = 1) AS difference"
            ),
            F.expr(f"sqrt({variance_expr}) AS std_error"),
        )
    )
    all_pairs = _pair_models(models, []).select("model_a", "model_b")
    return all_pairs.join(pair_stats, ["model_a", "model_b"], "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def _pair_models(df: DataFrame, keys: list[str], *value_cols: str) -> DataFrame:
    """Expand per-model rows to one row per key and model pair, with ``value_cols`` in the structs ``a`` and ``b``."""
    entries = F.sort_array(F.collect_list(F.struct("model_id", *value_cols)))
    return (
        df.groupBy(*keys)
        .agg(entries.alias("entries"))
        .selectExpr("*", "posexplode(entries) AS (n_lower, b)")
        .selectExpr(*keys, "b", "explode(slice(entries, 1, n_lower)) AS a")
        .selectExpr("*", "a.model_id AS model_a", "b.model_id AS model_b")
    )
