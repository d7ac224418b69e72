from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from forecourt.operators import profiling
from forecourt.plans import overview
from forecourt.prices import PRICE_FEATURES
from forecourt.queries import profile
from forecourt.runtime import materialize
from tests.comparing import physical_plan, collect_sorted_tuples, within_rank_error

GROUPED_SCHEMA = "g string, x double"


def test_describe_numeric_interpolates_quartiles_and_keeps_empty_columns(frame):
    df = frame(
        [(1, 5.0, nan), (2, None, None), (3, inf, -inf), (4, nan, None)],
        "`a.b c` int, single double, empty double",
    )
    stats_df = profiling.describe_numeric(df, df.columns)
    assert collect_sorted_tuples(profiling.round_for_display(stats_df)) == [
        ("a.b c", 4, 2.5, 1.291, 1, 1.75, 2.5, 3.25, 4),
        ("empty", 0, *[None] * 7),
        ("single", 1, 5, None, 5, 5, 5, 5, 5),
    ]


def test_approximate_quartiles_are_within_rank_error(frame):
    values = np.random.default_rng(1).lognormal(size=30_000).round(2)
    df = frame([*(("a", x) for x in values), ("a", nan), (None, inf)], GROUPED_SCHEMA)
    stats = profiling.describe_numeric(df, ["x"], exact=False).first()
    box = profiling.approximate_box_stats(df, "g", "x").first()
    for summary in (stats, box):
        assert summary.n == len(values)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (summary.q1, summary.median, summary.q3)
        ):
            assert within_rank_error(estimate, values, probability)
    assert (stats.mean, stats.std) == approx((values.mean(), values.std(ddof=1)))
    inliers = values[values <= box.q3 + 1.5 * (box.q3 - box.q1) + 1e-9]
    assert box[-3:] == (inliers.min(), inliers.max(), len(values) - len(inliers))


def test_whiskers_end_at_observed_values_clamped_to_quartiles(frame):
    groups = {
        "a": [1, 2, 3, 4, 100],
        "on fence": [-1, 2, 3, 4, 7],
        "thin": [-50, 0, 0, 0],
    }
    values = [(group, x) for group, xs in groups.items() for x in [*xs, nan, inf]]
    df = frame([*values, (None, 9)], GROUPED_SCHEMA)
    assert collect_sorted_tuples(profiling.box_stats(df, "g", "x")) == [
        ("a", 2, 5, 2, 3, 4, 1, 4, 1),
        ("on fence", 3, 5, 2, 3, 4, -1, 7, 0),
        ("thin", 1, 4, -12.5, 0, 0, -12.5, 0, 1),
    ]
    outliers_df = profiling.box_outliers(df, "g", "x")
    assert collect_sorted_tuples(outliers_df) == [
        ("a", 100, "high"),
        ("thin", -50, "low"),
    ]


@pytest.mark.parametrize(
    "values, bins",
    [
        ([0, 1, 2, 3, 4], 4),
        ([1, 1], 40),
        ([k / 1000 for k in range(736, 4297)], 40),
        ([-3, 8], 1),
    ],
)
def test_histogram_matches_numpy(frame, values, bins):
    df = frame(zip([*values, nan, inf, None]), "x double")
    actual = collect_sorted_tuples(profiling.histogram(df, "x", bins))
    counts, edges = np.histogram(values, bins)
    assert actual == list(zip(range(bins), edges, edges[1:], counts))


def test_histogram_is_empty_without_finite_values(frame):
    assert profiling.histogram(frame([(nan,)], "x double"), "x").collect() == []


def test_monthly_mean_omits_months_without_valid_values(frame):
    rows = [("2020-01-06", 1), ("2020-01-27", 3), ("2020-03-02", 5)]
    rows += [("junk", 9), ("2020-02-03", nan)]
    assert collect_sorted_tuples(
        profiling.monthly_mean(frame(rows, GROUPED_SCHEMA), "g", "x")
    ) == [
        (date(2020, 1, 31), 2, 2),
        (date(2020, 3, 31), 1, 5),
    ]


def test_correlations_use_pairwise_complete_rows(frame):
    rows = [(1, 2, 0.1, None), (2, 1, 0.1, 5), (4, 7, 0.1, nan)]
    rows += [(nan, 9, nan, None), (8, inf, 0.1, None)]
    df = frame(rows, "a double, b double, flat double, lone double")
    assert collect_sorted_tuples(profiling.correlation_matrix(df, df.columns)) == [
        ("b", "a", 3, approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])),
        ("flat", "a", 4, None),
        ("flat", "b", 3, None),
        *(("lone", other, 1, None) for other in ("a", "b", "flat")),
    ]
    assert profiling.correlation_matrix(df, ["a"]).collect() == []


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("a", 1), ("a", 3), (None, 5), ("nan", 7), ("b", nan)], (4, 2, approx(0.8))),
        ([("a", 0.1), ("a", 0.1), ("b", 0.1)], (3, 2, None)),
        ([("a", None)], (0, 0, None)),
    ],
)
def test_variance_share(frame, rows, expected):
    shares_df = profiling.category_variance_share(
        frame(rows, GROUPED_SCHEMA), ["g"], "x"
    )
    assert collect_sorted_tuples(shares_df) == [("g", *expected)]


def test_overall_mean_includes_rows_with_null_group(frame):
    df = frame([("a", 1), ("a", 2), ("b", math.nan), (None, 6)], GROUPED_SCHEMA)
    means_df, overall_mean = profiling.group_means(df, "g", "x")
    assert (collect_sorted_tuples(means_df), overall_mean) == (
        [("a", 2, 1.5), ("b", 0, None)],
        3,
    )


def test_snapshot_of_empty_table(frame):
    snapshot_df = profiling.dataset_snapshot(
        frame([], "g string, day string"), {"n_g": "g"}, "day"
    )
    assert collect_sorted_tuples(snapshot_df) == [(0, 2, 0, None, None)]


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    plan = physical_plan(profile.monthly_mean(spark, data_dir))
    assert "ReadSchema: struct<date:string,petrol_usd_liter:double>" in plan
    assert "LessThan(petrol_usd_liter,Infinity)" in plan


@pytest.mark.parametrize(
    "pattern, day", [(None, "2024-02-03"), ("dd.MM.yyyy", "03.02.2024")]
)
def test_overview_parses_iso_dates_once(frame, monkeypatch, pattern, day):
    df = frame(
        [(1, day, "A", "North", 1.5), (2, "soon", "A", "North", 2.5)],
        "row_id long, date string, country string, region string, petrol_usd_liter double",
    )
    written_tables = {}
    monkeypatch.setattr(
        overview,
        "write_table",
        lambda table, path: written_tables.setdefault(path, table),
    )
    overview.write_overview(
        materialize(df), "", replace(PRICE_FEATURES, date_format=pattern)
    )
    assert collect_sorted_tuples(written_tables["/trend"]) == [
        (date(2024, 2, 29), 1, 1.5)
    ]
    assert collect_sorted_tuples(
        written_tables["/snapshot"], "first_date", "last_date"
    ) == [(date(2024, 2, 3),) * 2]
    assert ("as string)" in physical_plan(written_tables["/trend"])) == bool(pattern)
