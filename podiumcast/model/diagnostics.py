"""Model diagnostics: permutation importance, staged errors and prediction intervals."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.execution import ensure_importable_on_workers, materialize
from podiumcast.model.boosting import Forest, to_feature_major, build_examples, score
from podiumcast.model.features import MODEL_FEATURES
from podiumcast.model.settings import ModelSettings
from podiumcast.operators.profiling import approx_quantiles
from podiumcast.operators.relational import skew_aware_join, aggregate_by

_ROWS_PER_BUCKET = 1000

# Errors vary with the predicted position, so they are measured in bands of this many positions.
_BAND_WIDTH = 2
_MIN_ROWS_PER_BAND = 50


def permutation_importance(
    forest: Forest, matrix: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Compute the increase in MAE when each feature's values are permuted across all rows.

    To avoid a global sort, rows are randomly assigned to small buckets. Each row takes its values
    from the next row in its bucket, which is equally likely to be any other row.
    """
    examples = materialize(
        build_examples(matrix, settings).withColumn("draw", F.rand(settings.seed))
    )
    num_buckets = math.ceil(examples.count() / _ROWS_PER_BUCKET)
    bucket_window = Window.partitionBy(F.floor(F.col("draw") * num_buckets)).orderBy(
        "draw"
    )
    next_inputs = F.coalesce(
        F.lead("inputs").over(bucket_window), F.first("inputs").over(bucket_window)
    )
    baseline = score(
        forest, examples.withColumn("donor", next_inputs), "intact", F.col("inputs")
    )

    feature_indices = range(len(MODEL_FEATURES))
    permuted_inputs = ", ".join(
        f"if(place = {n}, donor[{n}], inputs[{n}])" for n in feature_indices
    )
    variants = baseline.selectExpr(
        "*", f"explode(sequence(0, {feature_indices[-1]})) AS place"
    )
    importances = aggregate_by(
        score(forest, variants, "permuted", F.expr(f"array({permuted_inputs})")),
        ["place"],
        train_rows="count(*)",
        mae_increase="avg(abs(permuted - label) - abs(intact - label))",
    )
    feature = F.get(F.lit(list(MODEL_FEATURES)), "place").alias("feature")
    return importances.select(feature, "train_rows", "mae_increase")


def staged_errors(
    forest: Forest, examples: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Compute weighted ``rmse`` and unweighted ``mae`` after each of ``tree_counts`` trees, in one pass."""
    tree_counts = sorted(set(tree_counts))

    @F.arrow_udf("array<double>")
    def staged_predict(inputs: pa.Array) -> pa.Array:
        totals = accumulate(
            forest.trees.steps(to_feature_major(inputs)),
            initial=forest.baseline_position,
        )
        return pa.array(
            list(
                np.column_stack(
                    [
                        total
                        for stage, total in enumerate(totals)
                        if stage in tree_counts
                    ]
                )
            )
        )

    ensure_importable_on_workers(examples.sparkSession)
    scores = F.explode(F.map_from_arrays(F.lit(tree_counts), "scores")).alias(
        "trees", "score"
    )
    return aggregate_by(
        examples.withColumn("scores", staged_predict("inputs")).select(
            "label", "weight", scores
        ),
        ["trees"],
        rmse="sqrt(sum(weight * pow(score - label, 2)) / sum(weight))",
        mae="avg(abs(score - label))",
    )


def with_intervals(
    scored: DataFrame, calibration: DataFrame, tail_percent: int = 10
) -> DataFrame:
    """Add ``lower_position`` and ``upper_position`` bounds, leaving ``tail_percent`` of outcomes in each tail.

    The margins are quantiles of the errors in ``calibration``, which holds out-of-sample predictions.
    Skewed errors give asymmetric intervals: a driver predicted to win can only finish worse.
    """
    band = F.floor(F.col("predicted_position") / _BAND_WIDTH).alias("band")
    errors = materialize(
        calibration.select(
            band, F.expr("finish_position - predicted_position AS error")
        )
    )

    def fit_margins(keys: list[str], output_col: str, min_rows: int) -> DataFrame:
        low, high = tail_percent, 100 - tail_percent
        quantiles = approx_quantiles(errors, keys, "error", [low, high]).filter(
            F.col("value_count") >= min_rows
        )
        return quantiles.selectExpr(
            *keys,
            f"array(least(p{low:02d}, 0), greatest(p{high:02d}, 0)) AS {output_col}",
        )

    banded = skew_aware_join(
        scored.select("*", band),
        fit_margins(["band"], "in_band", _MIN_ROWS_PER_BAND),
        ["band"],
    )
    return skew_aware_join(banded, fit_margins([], "overall", 0), []).selectExpr(
        *scored.columns,
        "predicted_position + coalesce(in_band, overall)[0] AS lower_position",
        "predicted_position + coalesce(in_band, overall)[1] AS upper_position",
    )
