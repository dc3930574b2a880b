"""Estimate separate driver and team effects on finishing position with ridge regression.

Results are aggregated to one cell per (driver, team) pair. The normal equations over these cells
are sparse and block-diagonal by championship. Both solvers use conjugate gradient with a Jacobi
(diagonal) preconditioner: one runs within a single task for championships up to a size limit, and
the other uses distributed joins for larger ones.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.execution import materialize
from podiumcast.operators.panel import ensure_copies_column
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.schemas import DRIVER_KEYS, SERIES_KEYS
from podiumcast.settings import SMOOTHING

MAX_CELLS_PER_TASK = 1_000_000

_EFFECT_KEYS = (*SERIES_KEYS, "kind", "name")
_CELLS_PER_BATCH = 5_000
_MAX_STEPS = 10_000
# Stop when the squared residual falls to this fraction of its initial value.
_CONVERGENCE_TOLERANCE = 1e-24


def driver_and_team_strength(
    panel: DataFrame,
    penalty: float = SMOOTHING,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Return the mean position plus the fitted effect for each driver and team. Lower is better."""
    valid_df = ensure_copies_column(panel).where(
        "finish_position IS NOT NULL AND team_name IS NOT NULL"
    )
    cells_df = materialize(
        aggregate_by(
            valid_df,
            [*DRIVER_KEYS, "team_name"],
            positions="sum(copies)",
            total="sum(finish_position * copies)",
        )
    )
    series_stats_df = aggregate_by(
        cells_df,
        SERIES_KEYS,
        size="count(*)",
        positions="sum(positions)",
        total="sum(total)",
    )
    global_stats = aggregate_by(
        series_stats_df,
        [],
        mean="sum(total) / sum(positions)",
        cells="coalesce(sum(size), 0)",
        largest="coalesce(max(size), 0)",
    ).first()
    mean = F.lit(global_stats.mean).cast("double")
    cells_df = cells_df.withColumn(
        "surplus", F.col("total") - F.col("positions") * mean
    )
    num_batches = 1 + global_stats.cells // _CELLS_PER_BATCH

    if global_stats.largest <= max_cells_per_task:
        effects_df = _solve_in_tasks(cells_df, penalty, num_batches)
    else:
        with_size_df = skew_aware_join(
            cells_df, series_stats_df.select(*SERIES_KEYS, "size"), SERIES_KEYS
        )
        fits_in_task = F.col("size") <= max_cells_per_task
        effects_df = _solve_in_tasks(
            with_size_df.where(fits_in_task), penalty, num_batches
        ).unionByName(_solve_with_joins(with_size_df.where(~fits_in_task), penalty))
    return effects_df.select(
        *_EFFECT_KEYS, "positions", (mean + F.col("effect")).alias("strength")
    )


def _solve_in_tasks(cells_df: DataFrame, penalty: float, num_batches: int) -> DataFrame:
    """Solve whole championships in batches to amortize the overhead of each UDF call."""

    def solve_batch(batch_pdf: pd.DataFrame) -> pd.DataFrame:
        stacked_pdf = pd.concat(
            batch_pdf.assign(kind=kind, name=batch_pdf[column])
            for kind, column in [("driver", "driver_number"), ("team", "team_name")]
        )
        by_effect = stacked_pdf.groupby(list(_EFFECT_KEYS), sort=False)
        effects_pdf = by_effect[["positions", "surplus"]].sum().reset_index()
        row_indices = by_effect.ngroup().to_numpy()
        col_indices = np.roll(row_indices, len(batch_pdf))
        off_diagonal = stacked_pdf["positions"].to_numpy()
        diagonal = effects_pdf["positions"].to_numpy() + penalty

        effect = np.zeros(len(effects_pdf))
        residual = effects_pdf.pop("surplus").to_numpy(copy=True)
        direction = residual / diagonal
        error = initial_error = (residual * direction).sum()
        for _ in range(_MAX_STEPS):
            if error <= initial_error * _CONVERGENCE_TOLERANCE:
                return effects_pdf.assign(effect=effect)
            matvec = diagonal * direction + np.bincount(
                row_indices, off_diagonal * direction[col_indices]
            )
            step_size = error / (direction * matvec).sum()
            effect += step_size * direction
            residual -= step_size * matvec
            previous_error = error
            error = (residual * residual / diagonal).sum()
            direction = residual / diagonal + error / previous_error * direction
        raise ArithmeticError("Driver and team effects did not converge")

    schema = (
        "series_id bigint, kind string, name string, positions bigint, effect double"
    )
    batched_df = cells_df.withColumn(
        "batch", F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(num_batches))
    )
    return batched_df.groupBy("batch").applyInPandas(solve_batch, schema)


def _solve_with_joins(cells_df: DataFrame, penalty: float) -> DataFrame:
    both_directions_sql = """stack(2, 'driver', driver_number, 'team', team_name,
                            'team', team_name, 'driver', driver_number)
                   AS (kind, name, partner_kind, partner)"""
    edges_df = materialize(
        cells_df.selectExpr(
            *SERIES_KEYS, "positions AS shared", "surplus", both_directions_sql
        )
    )
    state_df = (
        aggregate_by(
            edges_df, _EFFECT_KEYS, positions="sum(shared)", residual="sum(surplus)"
        )
        .withColumn("diagonal", F.col("positions") + float(penalty))
        .withColumns({"effect": F.lit(0.0), "direction": F.expr("residual / diagonal")})
    )

    def sum_over_state(expr: str) -> float:
        return state_df.selectExpr(f"sum({expr})").first()[0]

    error = initial_error = sum_over_state("residual * residual / diagonal")
    for _ in range(_MAX_STEPS):
        if error <= initial_error * _CONVERGENCE_TOLERANCE:
            return state_df.select(*_EFFECT_KEYS, "positions", "effect")
        contributions_df = skew_aware_join(
            edges_df, state_df.select(*_EFFECT_KEYS, "direction"), _EFFECT_KEYS, "inner"
        ).selectExpr(
            *SERIES_KEYS,
            "partner_kind AS kind",
            "partner AS name",
            "shared * direction AS pull",
        )
        joined_df = skew_aware_join(
            state_df,
            aggregate_by(contributions_df, _EFFECT_KEYS, pull="sum(pull)"),
            _EFFECT_KEYS,
            "inner",
        )
        state_df = materialize(
            joined_df.withColumn("pull", F.expr("pull + diagonal * direction"))
        )
        step_size = error / sum_over_state("direction * pull")
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("pull"),
            }
        ).drop("pull")
        previous_error = error
        error = sum_over_state("residual * residual / diagonal")
        state_df = state_df.withColumn(
            "direction",
            F.expr("residual / diagonal") + error / previous_error * F.col("direction"),
        )
    raise ArithmeticError("Driver and team effects did not converge")
