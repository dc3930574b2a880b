"""Convert predicted positions to win and podium probabilities for each driver.

A driver's strength is a power of the predicted position, and the win probability is that strength divided
by the race total, as in the Plackett-Luce model. A podium is modelled as repeated attempts to win, with
probability 1 - (1 - win)^tries. ``tries`` is solved per race so that these sum to the number of podium places.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podiumcast.operators.relational import aggregate_by
from podiumcast.schemas import RACE_KEYS
from podiumcast.settings import PODIUM_PLACES

_SHARPNESS_GRID = [quarter / 4 for quarter in range(25)]
_STRENGTH = "pow(least(greatest(predicted_position, 1), 100), -sharpness) AS strength"
_NEWTON_STEPS = 60


def fit_sharpness(ranked: DataFrame) -> float:
    """Grid-search the exponent that maximizes the likelihood of the observed podiums; 0 for empty input.

    ``ranked`` is the output of ``with_both_ranks`` and should hold out-of-sample predictions.
    """
    candidates = ranked.withColumn(
        "sharpness", F.explode(F.lit(_SHARPNESS_GRID))
    ).selectExpr("*", _STRENGTH)
    probability = "sum(strength) FILTER (WHERE actual_rank = {0}) / sum(strength) FILTER (WHERE actual_rank >= {0})"
    log_terms = (
        f"coalesce(ln({probability.format(place)}), 0)"
        for place in range(1, PODIUM_PLACES + 1)
    )
    per_race = aggregate_by(
        candidates, ["sharpness", *RACE_KEYS], likelihood=" + ".join(log_terms)
    )
    totals = aggregate_by(per_race, ["sharpness"], total="sum(likelihood)")
    best = totals.orderBy(F.desc("total"), "sharpness").first()
    return best["sharpness"] if best else 0.0


def with_outcome_probabilities(drivers: DataFrame, sharpness: float) -> DataFrame:
    """Add ``field_size``, ``win_probability`` and ``podium_probability``. Expects one row per race entry."""
    race_window = Window.partitionBy(*RACE_KEYS)
    strengths = drivers.withColumn("sharpness", F.lit(sharpness)).selectExpr(
        "*", _STRENGTH
    )
    win_probs = strengths.withColumn(
        "win_probability", F.col("strength") / F.sum("strength").over(race_window)
    )
    win_probs = win_probs.withColumn(
        "log_loss", F.expr("log1p(-least(win_probability, 1 - 1e-15))")
    )

    # The sum of probabilities is concave in tries, so Newton's method converges monotonically from tries = 1.
    residual = f"aggregate(losses, -{PODIUM_PLACES}D, (total, loss) -> total - expm1(tries * loss))"
    derivative = (
        "aggregate(losses, 0D, (total, loss) -> total - loss * exp(tries * loss))"
    )
    solution = f"aggregate(sequence(1, {_NEWTON_STEPS}), 1D, (tries, step) -> tries - {residual} / {derivative})"
    per_race = aggregate_by(
        win_probs,
        RACE_KEYS,
        field_size="count(*)",
        losses="sort_array(collect_list(log_loss))",
    )
    tries = f"if(field_size > {PODIUM_PLACES}, {solution}, NULL) AS tries"
    return win_probs.join(
        per_race.selectExpr(*RACE_KEYS, "field_size", tries), list(RACE_KEYS)
    ).selectExpr(
        *drivers.columns,
        "field_size",
        "win_probability",
        "greatest(coalesce(-expm1(tries * log_loss), 1), win_probability) AS podium_probability",
    )
