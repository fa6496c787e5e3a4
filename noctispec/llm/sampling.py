"""Size-bounded training samples for the classifiers. Only training is sampled; scoring uses the full input."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.llm.scratch import store
from noctispec.plans.partitioning import hash_salt_expr, lookup_join

_SHUFFLE_KEY_RANGE = 1 << 53


def ticket(*columns: str) -> str:
    """Return a SQL expression that hashes the columns to a number in [0, 1)."""
    return f"pmod(xxhash64({', '.join(columns)}), {_SHUFFLE_KEY_RANGE}) / {_SHUFFLE_KEY_RANGE}"


def sample_training_data(
    labelled: DataFrame, max_rows: int, max_bytes: int, balanced: bool = False
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``text`` and ``label`` rows, with at most ``max_bytes`` of text.

    Each row gets a ``ticket`` sort key that shuffles the sample with the labels evenly mixed. Texts are
    never truncated, so any larger than a quarter of ``max_bytes`` is skipped, as are rows with a null.
    If ``balanced``, the budget is split evenly across labels so that rare ones are not underrepresented.
    """
    eligible = labelled.filter(
        f"label IS NOT NULL AND octet_length(text) <= {max_bytes // 4}"
    ).select("text", "label")
    distinct_rows = eligible.selectExpr(
        "label", "xxhash64(text)", "octet_length(text) AS size"
    ).distinct()
    # The load is the ratio of the distinct rows' count or size to their budget, whichever is larger.
    label_load = F.expr(
        f"greatest(count(*) / {max_rows}, sum(size) / {max_bytes}) AS load"
    )
    load_expr = "load * count(*) OVER ()" if balanced else "sum(load) OVER ()"
    loads = store(
        distinct_rows.groupBy("label")
        .agg(label_load)
        .selectExpr("label", f"{load_expr} AS load"),
        "label-loads",
    )
    sampled = (
        lookup_join(
            eligible, loads, ["label"], hash_salt_expr(eligible.sparkSession, ["text"])
        )
        .selectExpr(
            "text", "label", "load", f"{ticket('text', 'label')} * load AS priority"
        )
        .filter("priority < 1")
    )
    candidates = store(sampled.distinct(), "sample")

    # Sampling only meets the limits in expectation; this cutoff enforces them strictly.
    sizes = (
        candidates.selectExpr("priority", "octet_length(text) AS size")
        .orderBy("priority")
        .limit(max_rows + 1)
    )
    priority, size = (column.to_numpy() for column in sizes.toArrow().columns)
    n_selected = min(np.searchsorted(np.cumsum(size), max_bytes, "right"), max_rows)
    cutoff = float(np.append(priority, 1)[n_selected])
    shuffle_key = F.try_divide("priority", F.least("load", F.lit(cutoff)))
    return candidates.filter(F.col("priority") < cutoff).select(
        "text", "label", shuffle_key.alias("ticket")
    )
