"""Hyperparameters and season weights for gradient-boosted tree models."""

from dataclasses import dataclass

from pyspark.sql import Column

from podiumcast.functions.racing import season_weight
from podiumcast.settings import (
    CURRENT_SEASON,
    OTHER_SEASON_WEIGHT,
    RECENT_SEASON_WEIGHTS,
)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for boosting with weighted squared error loss. The defaults define the full model.

    ``trees_at_once`` is the number of trees that share each split-finding pass; 1 is standard
    boosting. ``recent_weights`` apply to ``current_season`` and the seasons preceding it.
    """

    trees: int = 800
    max_depth: int = 6
    learning_rate: float = 0.03
    row_sampling: float = 0.85
    column_sampling: float = 0.85
    l1_penalty: float = 0.5
    l2_penalty: float = 2.0
    max_bins: int = 32
    seed: int = 42
    trees_at_once: int = 25
    current_season: int = CURRENT_SEASON
    recent_weights: tuple[float, ...] = RECENT_SEASON_WEIGHTS
    other_weight: float = OTHER_SEASON_WEIGHT

    def __post_init__(self):
        object.__setattr__(self, "recent_weights", tuple(self.recent_weights))
        if (
            min(self.trees, self.max_depth, self.trees_at_once) < 1
            or not 2 <= self.max_bins <= 256
        ):
            raise ValueError(
                "A model needs at least one tree and one level, and from 2 to 256 bins"
            )

    def sample_weight(self) -> Column:
        """Return each row's sample weight based on its ``season``."""
        weight = season_weight(
            self.current_season, self.recent_weights, self.other_weight
        )
        return weight.alias("sample_weight")


FULL = ModelSettings()

# Fewer, shallower trees with a higher learning rate, for experiments that fit many models.
COMPACT = ModelSettings(trees=30, max_depth=4, learning_rate=0.1, trees_at_once=10)

# Use shallow trees because a single championship has little training data.
PER_SERIES = ModelSettings(trees=40, max_depth=3, learning_rate=0.1, trees_at_once=10)
