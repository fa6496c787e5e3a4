"""Score raw feature rows with saved logistic regression models."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noctispec.functions import literals
from noctispec.functions.arrays import elements
from noctispec.plans.arrow import from_matrix, to_matrix
from noctispec.plans.session import get_parallelism

MODEL_SCHEMA = """model_id bigint, weighting string, intercept double,
                  coefficients array<double>, means array<double>, scales array<double>"""

MAX_BROADCAST_MODELS = 256

# Small enough for a batch to stay in the CPU cache while every model scores it.
_ROWS_PER_BATCH = 128
_MODEL_PARAM_COLUMNS = ("intercept", "coefficients", "means", "scales")


def _compute_margins(features: pa.Array, models: Sequence[tuple]) -> np.ndarray:
    """Compute the margin for each row and model, or NaN if undefined. Raises on a feature count mismatch."""
    margins = np.empty((len(features), len(models)))
    for offset in range(0, len(features), _ROWS_PER_BATCH):
        rows = slice(offset, offset + _ROWS_PER_BATCH)
        matrices = {
            width: to_matrix(features[rows], width)
            for width in {len(model[1]) for model in models}
        }
        with np.errstate(all="ignore"):
            for model_index, (intercept, coefficients, means, scales) in enumerate(
                models
            ):
                terms = matrices[len(coefficients)] - means
                terms *= np.divide(coefficients, scales)
                # Unlike a matrix product, a row sum rounds identical rows identically, which preserves ties.
                margins[rows, model_index] = intercept + terms.sum(axis=1)
        for matrix in matrices.values():
            margins[rows][~np.isfinite(matrix).all(axis=1)] = np.nan
    return margins


def _models_to_arrays(models: pa.StructArray) -> list[tuple]:
    """Convert each model to a tuple of NumPy arrays in ``_MODEL_PARAM_COLUMNS`` order."""
    return [
        tuple(np.array(model[column], float) for column in _MODEL_PARAM_COLUMNS)
        for model in models.to_pylist()
    ]


class Scorer:
    """Score feature rows with every model in a ``MODEL_SCHEMA`` table.

    Up to ``max_broadcast`` models are broadcast to avoid shuffling the rows. A larger table is
    hash-partitioned into blocks of roughly that size, and each task holds one block in memory while
    streaming one hash bucket (stripe) of the rows. Both strategies use the same arithmetic and
    produce identical results.
    """

    def __init__(self, models: DataFrame, max_broadcast: int = MAX_BROADCAST_MODELS):
        self._models = models.select(
            F.struct("model_id", *_MODEL_PARAM_COLUMNS).alias("model")
        )
        collected_models = (
            self._models.limit(max_broadcast + 1).toArrow()["model"].combine_chunks()
        )
        self._model_ids = collected_models.field("model_id").to_pylist()
        self._broadcast = None
        if len(collected_models) <= max_broadcast:
            self._broadcast = models.sparkSession.sparkContext.broadcast(
                _models_to_arrays(collected_models)
            )
        else:
            self._n_blocks = math.ceil(models.count() / max(max_broadcast, 1))

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with ``model_id``, ``margin``, ``probability`` and ``prediction``.

        The last three are null if the features are null, contain a non-finite value, or are so large
        that both positive and negative terms overflow.
        """
        raw_margins = (
            self._tiled_margins(rows)
            if self._broadcast is None
            else self._broadcast_margins(rows)
        )
        margins = raw_margins.selectExpr(
            "* EXCEPT (raw_margin)", "nanvl(raw_margin, NULL) AS margin"
        )
        return margins.selectExpr(
            "*",
            "1 / (1 + exp(-margin)) AS probability",
            "int(margin > 0) AS prediction",
        )

    def _broadcast_margins(self, rows: DataFrame) -> DataFrame:
        broadcast_models = self._broadcast

        @F.arrow_udf("array<double>")
        def margins_udf(features: pa.Array) -> pa.Array:
            return from_matrix(_compute_margins(features, broadcast_models.value))

        return (
            rows.withColumn("features", margins_udf("features"))
            .selectExpr(
                "* EXCEPT (features)", elements("features", "model_no", "raw_margin")
            )
            .filter("model_no IS NOT NULL")
            .selectExpr(
                "* EXCEPT (model_no)",
                f"{literals.long_array(self._model_ids)}[model_no] AS model_id",
            )
        )

    def _tiled_margins(self, rows: DataFrame) -> DataFrame:
        metadata_df = rows.drop("features")
        meta_cols = metadata_df.columns
        n_blocks = self._n_blocks
        n_stripes = math.ceil(get_parallelism(rows.sparkSession) / n_blocks)

        def assign_partition(
            df: DataFrame, block_expr: str, stripe_expr: str
        ) -> DataFrame:
            bucketed_df = df.selectExpr(
                "*", f"{block_expr} AS block", f"{stripe_expr} AS stripe"
            )
            return bucketed_df.selectExpr(
                *df.columns, f"int(block * {n_stripes} + stripe) AS tile"
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model_ids, models = [], []
            for batch in batches:
                batch_models = batch["model"].drop_null()
                batch_rows = batch["row"].drop_null()
                model_ids += batch_models.field("model_id").to_pylist()
                models += _models_to_arrays(batch_models)
                for offset in range(0, len(batch_rows), _ROWS_PER_BATCH):
                    sub_batch = pa.RecordBatch.from_struct_array(
                        batch_rows.slice(offset, _ROWS_PER_BATCH)
                    )
                    metadata = sub_batch.select(meta_cols).take(
                        np.repeat(np.arange(len(sub_batch)), len(models))
                    )
                    model_id = np.tile(np.array(model_ids, np.int64), len(sub_batch))
                    margin = _compute_margins(sub_batch["features"], models).ravel()
                    yield pa.record_batch(
                        [*metadata.columns, model_id, margin],
                        [*meta_cols, "model_id", "raw_margin"],
                    )

        all_blocks, all_stripes = (
            f"explode(sequence(0, {n - 1}))" for n in (n_blocks, n_stripes)
        )
        models_df = assign_partition(
            self._models, f"pmod(xxhash64(model), {n_blocks})", all_stripes
        )
        rows_df = assign_partition(
            rows.selectExpr("struct(*) AS row"),
            all_blocks,
            f"pmod(xxhash64(row), {n_stripes})",
        )
        return (
            models_df.unionByName(rows_df, allowMissingColumns=True)
            .repartitionById(n_blocks * n_stripes, "tile")
            .sortWithinPartitions(F.isnull("model"))
            .mapInArrow(
                score_partition,
                metadata_df.schema.toNullable()
                .add("model_id", "long")
                .add("raw_margin", "double"),
            )
        )


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score every feature row with every model, predicting 1 if the margin is positive. See ``Scorer``."""
    return Scorer(models)(rows)
