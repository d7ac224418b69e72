"""Small test tables of edge-case rows. All values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
COUNTRIES = [
    "Aa",
    "aa",
    " Aa",
    "B, C",
    "Éa",
    "Éa",
    "nan",
    "",
    None,
    "Ａ",
    "\U0001d400",
]
REGIONS = ["North", "it's `odd`.", "nan", "", None]
INCOMES = ["Low", "Middle", "High"]
SUBSIDIES = ["Low", "Medium", "High", "Very High"]
MODELS = ["KNN", "SVM", "Random Forest"]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-2-3",
    "2021-02-03 ",
    "2021-02-03\n",
    "0000-01-01",
]
BAD_NUMBERS = [None, nan, inf, -inf]
START = datetime(2026, 6, 1, tzinfo=UTC)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _random_inputs(rng: random.Random) -> dict:
    """Generate low-cardinality inputs, identical for about a third of rows, to produce many ties."""
    if rng.random() < 1 / 3:
        rng = random.Random(0)
    return {
        "date": _maybe_edge_case(
            rng, f"202{rng.randrange(3)}-0{rng.randrange(1, 4)}-28", BAD_DATES
        ),
        "country": rng.choices(COUNTRIES, weights=range(len(COUNTRIES), 0, -1))[0],
        "region": rng.choice(REGIONS),
        "income_level": _maybe_edge_case(
            rng, rng.choice(INCOMES), [None, "low", "Medium", "High "]
        ),
        "subsidy_level": _maybe_edge_case(
            rng, rng.choice(SUBSIDIES), [None, "", "Middle"]
        ),
        "brent_crude_usd": _maybe_edge_case(
            rng, rng.choice([20.0, 80.0, 150.0]), BAD_NUMBERS
        ),
        "tax_percentage": _maybe_edge_case(
            rng, rng.choice([0.0, 30.0, 100.0]), [*BAD_NUMBERS, -1.0, 1e3]
        ),
    }


def _random_report(rng: random.Random, row_id: int) -> dict:
    return _random_inputs(rng) | {
        "row_id": row_id,
        "petrol_usd_liter": _maybe_edge_case(
            rng, round(rng.uniform(1, 2), 1), [*BAD_NUMBERS, -9.0, 40.0]
        ),
        "diesel_usd_liter": _maybe_edge_case(rng, 0.1, BAD_NUMBERS),
        "lpg_usd_liter": rng.choice(BAD_NUMBERS),
        "note": rng.choice([None, "", "two\nlines"]),
        "received_at": START,
    }


def _with_unseen_categories(rng: random.Random, row: dict) -> dict:
    return row | {
        name: _maybe_edge_case(rng, row[name], ["Elsewhere"])
        for name in ("country", "region")
    }


def _random_scenario(rng: random.Random, scenario_id: int) -> dict:
    return _with_unseen_categories(rng, _random_inputs(rng)) | {
        "scenario_id": scenario_id,
        "year": _maybe_edge_case(rng, rng.choice([2020, 2030]), [None, 2019, 2031]),
        "month": _maybe_edge_case(rng, rng.choice([1, 12]), [None, 0, 13]),
        "model": _maybe_edge_case(rng, rng.choice(MODELS), [None, "knn"]),
        "submitted_at": START,
    }


def _random_predictions(rng: random.Random) -> list[dict]:
    """Generate predictions with a two-way tie for best RMSE, a single-row model and a constant target."""
    rows = [
        (0, "Single", 1.0, 9.0),
        (0, "Constant", 0.1, 9.0),
        (3, "Constant", 0.1, 8.0),
    ]
    for row_id in range(-30, 200):
        actual = _maybe_edge_case(rng, rng.choice([0.0, 1.0, 2.5]), BAD_NUMBERS)
        error = _maybe_edge_case(rng, rng.choice([-0.5, 0.0, 0.25]), [nan, inf])
        for model, factor in zip(MODELS, (2, 1, -1)):
            rows.append((row_id, model, actual, actual and actual + factor * error))
    columns = "row_id", "model", "actual", "predicted"
    return [dict(zip(columns, row), scored_at=START) for row in rows]


def _random_registry_document(rng: random.Random) -> str | None:
    def make_model_entry():
        values = [0.5, 0.85, 0.7, 0.12345, 3, -2.5, None, "0.1", True, [1]]
        metrics = {
            key: rng.choice(values)
            for key in ("MAE", "MSE", "RMSE", "R2", "MAPE", "rmse")
        }
        return {
            "metrics": _maybe_edge_case(
                rng, metrics, [None, [metrics], json.dumps(metrics)]
            ),
            "best_params": rng.choice(
                [{"C": 100, "c": "0.10", "on": True, "none": None}, {}, [1]]
            ),
            "train_seconds": rng.choice(values),
            "trained_at": rng.choice(["2026-01-01T00:00:00", 5]),
        }

    model_names = rng.sample([*MODELS, 'Forêt "2"', "", "knn"], rng.randrange(5))
    text = json.dumps(
        {
            "models": {
                name: _maybe_edge_case(rng, make_model_entry(), [None, 7])
                for name in model_names
            }
        }
    )
    malformed_docs = [None, "", text[:-1], f"[{text}]", f"{text} x"]
    malformed_docs += ['{"models": []}', '{"Models": {"A": {}}}']
    return rng.choice(malformed_docs) if rng.random() < 0.3 else text


def _random_training_run(rng: random.Random, run_id: int) -> dict:
    values = [0.5, 0.123455, 0.000005, 2.675, *BAD_NUMBERS]
    metrics = {
        name: rng.choice(values) for name in ("mae", "mse", "rmse", "r2", "mape")
    }
    params = [
        {"name": "k", "value": "1"},
        {"name": "k", "value": None},
        {"name": None},
        None,
    ]
    return {
        "run_id": run_id,
        "registry_id": rng.choice([1, rng.randrange(80)]),
        "model": rng.choice([*MODELS, "", 'Forêt "2"']),
        "metrics": _maybe_edge_case(rng, metrics, [None]),
        "best_params": rng.choice([None, [], params]),
        "train_seconds": rng.choice(values),
        "trained_at": START + timedelta(milliseconds=700 * rng.randrange(4)),
        "feature_names": rng.choice([None, [], ["a", None, 'b "1"']]),
    }


def write_edge_case_tables(output_dir: Path, schema_dir: str) -> None:
    rng = random.Random(7)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, 10) + rows[-1:] * (len(rows) // 2)

    tables = {
        "observations": [_random_report(rng, row_id) for row_id in range(-12, 1500, 3)],
        "new_observations": [
            _with_unseen_categories(rng, _random_report(rng, row_id))
            for row_id in range(120)
        ],
        "scenarios": add_duplicates(
            [_random_scenario(rng, scenario_id) for scenario_id in range(150)]
        ),
        "predictions": add_duplicates(_random_predictions(rng)),
        "registry_files": [
            {"registry_id": n, "content": _random_registry_document(rng)}
            for n in range(60)
        ],
        "training_runs": add_duplicates(
            [_random_training_run(rng, run_id) for run_id in range(150)]
        ),
        "csv_lines": [
            {"file_id": 1, "line_no": 5, "line": ""},
            {"file_id": 2, "line_no": 9, "line": "row_id"},
            {"file_id": 2, "line_no": -1, "line": '"year",month,Country, region'},
            {"file_id": 3, "line_no": 1, "line": 'row_id,"date'},
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
