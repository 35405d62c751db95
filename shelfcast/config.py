"""Settings for the feature and training jobs."""

from dataclasses import dataclass
from datetime import date

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class FeatureSettings:
    """History start date, forecast horizon and lag offsets. The horizon and lags are in days."""

    date_from: date = date(2016, 1, 1)
    horizon: int = 16
    lags: tuple[int, ...] = (16, 21, 30, 60, 120)

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("the horizon must be at least one day")
        if not self.lags or len(set(self.lags)) != len(self.lags):
            raise ValueError("give at least one lag, and each lag once")
        if min(self.lags) < self.horizon:
            raise ValueError(
                "a lag shorter than the horizon would read days that are not known yet"
            )

    @property
    def warm_up(self) -> int:
        """Days of history a series needs before all its lag features are available."""
        return max(self.lags)


@dataclass(frozen=True)
class Candidate:
    """Hyperparameters for one gradient-boosted tree model."""

    depth: int
    learning_rate: float
    max_trees: int
    subsample: float = 0.8

    def __post_init__(self) -> None:
        if min(self.depth, self.max_trees) < 1:
            raise ValueError("depth and the number of trees must be at least 1")
        if not (0 < self.learning_rate <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "learning rate and subsample must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class TrainingSettings:
    """Training and validation windows, hyperparameter candidates and early stopping settings."""

    model_from: date = date(2017, 1, 1)
    validation_days: int = 17
    candidates: tuple[Candidate, ...] = (
        Candidate(depth=6, learning_rate=0.05, max_trees=1000),
        Candidate(depth=6, learning_rate=0.1, max_trees=800),
        Candidate(depth=7, learning_rate=0.05, max_trees=800),
    )
    patience: int = 150
    bins: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.candidates:
            raise ValueError("give at least one candidate")
        if min(self.validation_days, self.patience) < 1:
            raise ValueError("validation days and patience must be at least 1")
        if self.bins <= max(candidate.depth for candidate in self.candidates):
            raise ValueError("there must be more bins than a tree has levels")


DEFAULT_FEATURE_SETTINGS = FeatureSettings()
DEFAULT_TRAINING_SETTINGS = TrainingSettings()
SINGLE_MODEL_TRAINING_SETTINGS = TrainingSettings(
    candidates=(Candidate(depth=6, learning_rate=0.1, max_trees=800),)
)

# For analyses that need a trained model but not the best accuracy.
SMALL_TRAINING_SETTINGS = TrainingSettings(
    candidates=(Candidate(depth=6, learning_rate=0.3, max_trees=12),)
)
