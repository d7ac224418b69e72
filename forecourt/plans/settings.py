"""Training job configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace

from forecourt.models.tuning import FIT_SIZE, TUNE_SIZE
from forecourt.operators.features import FeatureSpec
from forecourt.operators.sampling import N_FOLDS, TEST_SHARE
from forecourt.prices import COUNTRY_WEIGHT, PRICE_FEATURES

FOREST_SEARCH_ITERATIONS = 30


@dataclass(frozen=True)
class TrainingSettings:
    """Training options. ``date_column`` is a date, a timestamp read in UTC, or a ``date_format`` string.

    The SVM is tuned on ``svm_tune_size`` training rows, and the best candidate is refitted on
    ``svm_fit_size`` rows (all rows if None). The other models always use the full training set.
    """

    date_column: str = PRICE_FEATURES.date
    date_format: str | None = None
    test_share: float = TEST_SHARE
    folds: int = N_FOLDS
    country_weight: float = COUNTRY_WEIGHT
    svm_tune_size: int = TUNE_SIZE
    svm_fit_size: int | None = FIT_SIZE
    forest_draws: int = FOREST_SEARCH_ITERATIONS

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("The test share must lie between 0 and 1")
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")
        values = (
            self.country_weight,
            self.svm_tune_size,
            self.svm_fit_size,
            self.forest_draws,
        )
        if not all(value is None or value > 0 for value in values):
            raise ValueError("The country weight and the search sizes must be positive")

    @property
    def spec(self) -> FeatureSpec:
        return replace(
            PRICE_FEATURES, date=self.date_column, date_format=self.date_format
        )


DEFAULT_SETTINGS = TrainingSettings()
