"""Schemas, allowed values and valid ranges for the fuel price tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.operators.features import FeatureSpec
from forecourt.operators.validation import Checks

KEY = "row_id"
PRICE = "petrol_usd_liter"

# The levels of each ordinal column, from lowest to highest.
LEVELS = {
    "income_level": ("Low", "Middle", "High"),
    "subsidy_level": ("Low", "Medium", "High", "Very High"),
}

PRICE_FEATURES = FeatureSpec(
    key=KEY,
    target=PRICE,
    date="date",
    one_hot="region",
    ordinals=LEVELS,
    coded="country",
    measures=("brent_crude_usd", "tax_percentage"),
)

# Country explains most of the price, so its code is weighted to keep nearest neighbours in the same country.
COUNTRY_WEIGHT = 10.0

# Model display names, in tie-breaking order.
MODEL_NAMES = KNN, SVM, FOREST = ("KNN", "SVM", "Random Forest")

# Inclusive bounds for a what-if scenario's numeric inputs.
SCENARIO_RANGES = {
    "brent_crude_usd": (20, 150),
    "tax_percentage": (0, 100),
    "year": (2020, 2030),
    "month": (1, 12),
}

INPUT_TYPES = {
    "country": "string",
    "region": "string",
    "income_level": "string",
    "subsidy_level": "string",
    "brent_crude_usd": "double",
    "tax_percentage": "double",
}
CALENDAR_TYPES = {"year": "int", "month": "int"}
REPORT_TYPES = {KEY: "bigint", "date": "string", **INPUT_TYPES, PRICE: "double"}
SCENARIO_TYPES = {
    "scenario_id": "bigint",
    **INPUT_TYPES,
    **CALENDAR_TYPES,
    "model": "string",
}
PREDICTION_TYPES = {
    KEY: "bigint",
    "model": "string",
    "actual": "double",
    "predicted": "double",
}


def scenario_checks() -> Checks:
    """Return the scenario validation rules. Country and region may be unseen, but not null."""
    return {
        **{name: F.isnotnull(name) for name in ("country", "region")},
        **{name: F.col(name).isin(*levels) for name, levels in LEVELS.items()},
        **{
            name: F.col(name).between(*bounds)
            for name, bounds in SCENARIO_RANGES.items()
        },
        "model": F.col("model").isin(*MODEL_NAMES),
    }
