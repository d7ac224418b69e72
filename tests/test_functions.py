from __future__ import annotations

import hashlib
from datetime import UTC, date, datetime
from math import inf, nan
from statistics import NormalDist

import numpy as np
import pytest

from forecourt.functions.categories import category, level_rank
from forecourt.functions.dates import parse_date, utc_seconds_text
from forecourt.functions.draws import draw, sampling_threshold, assign_fold
from forecourt.functions.normal import normal_quantile
from forecourt.functions.numeric import at_least_zero, finite, round_half_even


@pytest.fixture
def evaluate(frame):
    def apply(function, values, data_type):
        result_df = frame(zip(values), f"x {data_type}").select(function("x"))
        return [value for (value,) in result_df.collect()]

    return apply


def test_parse_date_accepts_only_strict_iso_dates(evaluate):
    valid = {
        "2021-02-03": date(2021, 2, 3),
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        None,
        "",
        "junk",
        "2021-02-30",
        "2021-2-3",
        " 2021-02-03",
        "2021-02-03\n",
        "0000-01-01",
        "2021-02-03T00:00",
        "+2021-02-03",
        "12021-02-03",
        "٢021-02-03",
    ]
    assert evaluate(parse_date, [*valid, *invalid], "string") == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_date_converts_timestamps_to_utc_dates(evaluate, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    month_end = datetime(2024, 1, 31, 23, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    dates = [month_end.date(), pre_epoch.date(), None]
    timestamps = [month_end.replace(tzinfo=UTC), pre_epoch.replace(tzinfo=UTC), None]
    assert evaluate(parse_date, timestamps, "timestamp") == dates
    assert evaluate(parse_date, [month_end, pre_epoch, None], "timestamp_ntz") == dates
    assert evaluate(lambda x: parse_date(x, "dd/MM/yyyy"), dates, "date") == dates


def test_parse_date_supports_custom_format(evaluate):
    dates = evaluate(
        lambda x: parse_date(x, "dd/MM/yyyy"), ["17/05/2021", "junk"], "string"
    )
    assert dates == [date(2021, 5, 17), None]


def test_timestamps_format_as_utc_regardless_of_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        datetime(2026, 11, 1, hour, 30, 0, 900_000, tzinfo=UTC) for hour in (5, 6)
    ]
    expected = ["2026-11-01T05:30:00", "2026-11-01T06:30:00"]
    assert evaluate(utc_seconds_text, timestamps, "timestamp") == expected


def test_rounding_matches_numpy(evaluate):
    values = [0.5015, 2.6755, 0.0025, 0.0035, -1.0005, 1e300]
    assert evaluate(lambda x: round_half_even(x, 3), values, "double") == list(
        np.round(values, 3)
    )


def test_non_finite_values_become_null_and_nulls_propagate(evaluate):
    assert evaluate(finite, [1.5, nan, inf, -inf, None], "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(at_least_zero, [-0.2, 1.5, None], "double") == [0, 1.5, None]


def test_categories_match_exactly(evaluate):
    values = ["High", "Low", "low", None]
    ranks = evaluate(lambda x: level_rank(x, ["Low", "High"]), values, "string")
    assert ranks == [1, 0, None, None]
    assert evaluate(category, [None, "", " a"], "string") == ["nan", "", " a"]


def test_sampling_hashes_depend_on_seed_purpose_and_key(evaluate):
    keys = [-1, 0, 2**62]
    digests = [hashlib.md5(f"7:fold:{key}".encode()).hexdigest() for key in keys]
    assert evaluate(lambda x: draw(x, "fold", 7), keys, "bigint") == digests
    folds = evaluate(lambda x: assign_fold(x, 5, 7), keys, "bigint")
    assert folds == [int(digest[:8], 16) % 5 for digest in digests]
    assert sampling_threshold(0.2) == "33333333" and sampling_threshold(1) > "f" * 32


def test_normal_quantiles_are_accurate_in_extreme_tails(evaluate):
    probabilities = [
        1e-300,
        1e-15,
        1e-9,
        0.01,
        0.0749,
        0.0751,
        0.3,
        0.5,
        0.93,
        1 - 1e-13,
    ]
    expected = [NormalDist().inv_cdf(p) for p in probabilities]
    assert evaluate(normal_quantile, probabilities, "double") == pytest.approx(
        expected, rel=1e-14, abs=0
    )
