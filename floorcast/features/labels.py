"""Auction outcomes: the first trading session and three markup labels relative to the floor price."""

from datetime import date

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, SESSION_MEASURES
from floorcast.features.register import LABEL_INPUTS
from floorcast.functions.numbers import divide, rounded
from floorcast.functions.sql import literal, alias_exprs
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import last_per_key, make_range_prefilter

# Trading may begin up to this many days after the announced listing date.
GRACE_DAYS = 7

LABEL_PRICES = {
    "avg_markup": "avg_win_price",
    "min_markup": "min_win_price",
    "profit_rate": "close_price",
}

FIRST_BAR_ORDER = ("-unix_date(trade_date)", "fetched_at", "bar_id")
"""Ordering for `last_per_key` that selects the latest fetch of the earliest trade date."""


def filter_listed_auctions(terms_df: DataFrame, run_date: date) -> DataFrame:
    """Filter `get_auction_terms` output to auctions listed by `run_date` and select label inputs."""
    listed_df = terms_df.filter(f"listing_date <= {literal(run_date)}")
    return listed_df.selectExpr(*AUCTION_KEY, *LABEL_INPUTS, "copies")


def get_first_sessions(
    listed_df: DataFrame, bars_df: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Join each listed auction to its first bar on or after the listing date, or nulls if none.

    The forward lookup is an equi-join on each candidate date. Repeated fetches of the same date are
    deduplicated before the join, so a frequently polled security cannot cause skew.
    """
    end_date = f"date_add(listing_date, {grace_days})"
    dates_df = with_expressions(
        listed_df, trade_date=f"explode(sequence(listing_date, {end_date}))"
    )
    join_keys = ["code", "trade_date"]
    ranges_df = listed_df.selectExpr(
        "code", *alias_exprs(low="listing_date", high=end_date)
    )
    filtered_bars_df = bars_df.transform(
        make_range_prefilter(ranges_df, "code", "trade_date")
    )
    joined_df = dates_df.join(
        last_per_key(filtered_bars_df, join_keys, ["fetched_at", "bar_id"]),
        join_keys,
        "left",
    )
    candidates_df = with_expressions(
        joined_df, trade_date="if(bar_id IS NULL, NULL, trade_date)"
    )
    return last_per_key(candidates_df, AUCTION_KEY, FIRST_BAR_ORDER)


def compute_auction_outcomes(listed_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Compute first-session measures and the three labels for each listed auction.

    Labels are null unless the auction has a first session, a positive floor price and exactly one
    register row. Duplicate register rows make the prices ambiguous.
    """
    is_valid = "bar_id IS NOT NULL AND floor_price > 0 AND copies = 1"
    label_exprs = {
        label: f"if({is_valid}, {rounded(divide(price_col, 'floor_price') + ' - 1')}, NULL)"
        for label, price_col in LABEL_PRICES.items()
    }
    measure_exprs = {name: rounded(f"double({name})") for name in SESSION_MEASURES}
    return get_first_sessions(listed_df, bars_df).selectExpr(
        *AUCTION_KEY,
        "listing_date",
        "trade_date",
        *alias_exprs(**measure_exprs, **label_exprs),
        "bar_id",
        "fetched_at",
    )
