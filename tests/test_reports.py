"""Test report edge cases against hand-computed expected values."""

import math
from datetime import date

import pytest

from floorcast.operators.frames import create_small_dataframe
from floorcast.reports import auctions, exploration, models
from floorcast.storage.catalog import ALL_FEATURES, BACKTEST, SELECTED_FEATURES
from tests.support import make_table_df, rows


def test_quotes_are_never_null(spark):
    schema = "code string, bid_start date, floor_price double, " + ", ".join(
        f"{name} double" for name in auctions.PREDICTIONS
    )
    predictions = [
        ("a", None, 50.0, 0.2, None, -0.1234),
        ("b", None, None, 0.2, 0.2, 0.2),
    ]
    quotes_df = auctions.quotes(create_small_dataframe(spark, predictions, schema))
    price_columns = (
        "floor_price",
        "est_avg_win_price",
        "est_min_win_price",
        "est_first_close",
    )
    assert rows(quotes_df, *price_columns) == [(50, 60, 50, 43.83), (None, 0, 0, 0)]


def test_fundamentals_use_only_the_latest_auction_row(spark):
    features_df = make_table_df(
        spark,
        ALL_FEATURES,
        [
            {"code": "a", "bid_start": date(2020, 1, 1), "eps": 1, "roe": 1},
            {"code": "a", "bid_start": date(2024, 1, 1), "eps": 2},
        ],
    )
    codes_df = create_small_dataframe(spark, [("a",), ("a",), ("b",)], "code string")
    fundamentals_df = auctions.get_latest_fundamentals(codes_df, features_df)
    assert rows(fundamentals_df, "code", "eps", "roe") == [
        ("a", 2, None),
        ("b", None, None),
    ]


def test_mean_errors_skip_missing_predictions(spark):
    actuals = {"actual_avg_markup": 1, "actual_min_markup": 2, "actual_profit_rate": 3}
    records = [{**actuals, "predicted_min_markup": 0.5}, actuals]
    errors_df = models.compute_mean_errors(make_table_df(spark, BACKTEST, records))
    assert rows(errors_df, "mean_error", "max_abs_error") == [(-1.5, 1.5), (None, 1.5)]


def test_top_features_are_padded_to_requested_count(spark):
    selected_df = create_small_dataframe(
        spark, [("min_markup", 1, "roe")], SELECTED_FEATURES.schema
    )
    assert rows(models.get_top_features(selected_df, count=2)) == [
        (1, "N/A", "roe", "N/A"),
        (2, "N/A", "N/A", "N/A"),
    ]


@pytest.mark.parametrize(
    ("points", "slope", "r", "significant"),
    [
        ([], None, None, None),
        ([(1, 1), (1, 2), (math.inf, 3)], None, None, None),
        ([(1, 5), (2, 5), (3, 5)], 0, None, None),
        ([(1, 1), (2, 3)], 2, 1, None),
        ([(1, 3), (2, 2), (3, 1)], -1, -1, True),
        # With three degrees of freedom, p falls below 0.05 at r = 0.8783.
        ([(1, 1), (2, 2), (3, 3), (4, 5), (5, 4)], 0.9, 0.9, True),
        ([(1, 1), (2, 2), (3, 3), (4, 5), (5, 3.7)], 0.84, 0.863, False),
    ],
)
def test_trend_lines(spark, points, slope, r, significant):
    records = [(x, y, 1) for x, y in points] + [(9, 9, None)]
    df = create_small_dataframe(spark, records, "f double, label double, size double")
    trend_df = exploration.fit_trend_lines(df, ["f"], ["label"], size="size")
    assert rows(trend_df, "round(slope, 3)", "round(r, 3)", "significant") == [
        (slope, r, significant)
    ]


@pytest.mark.parametrize(
    ("sizes", "shown"),
    [
        ([4, 1, -2, math.inf, None], [0, 12.5, 50]),
        ([0, -1], [8, 8]),
        ([3, None], []),
        ([], []),
    ],
)
def test_bubble_sizes(spark, sizes, shown):
    df = make_table_df(
        spark, ALL_FEATURES, [{"eps": 1, "roa": 1, "roe": size} for size in sizes]
    )
    assert rows(exploration.bubbles(df, "eps", "roa", "roe"), "display_size") == [
        *zip(shown)
    ]


def test_resampling_includes_empty_periods(spark):
    records = [
        (date(2024, 1, 31), 1),
        (date(2024, 3, 1), 2),
        (date(2024, 3, 2), math.inf),
    ]
    df = create_small_dataframe(spark, records, "bid_start date, eps double")
    assert rows(
        exploration.resample(df, ["eps"]).drop("column_name", "period_unit")
    ) == [
        ("2024", 2, 1.5, 3, 1.5),
        ("2024-01", 1, 1, 1, 1),
        ("2024-02", 0, None, 0, None),
        ("2024-03", 1, 2, 2, 2),
        ("2024Q1", 2, 1.5, 3, 1.5),
    ]
