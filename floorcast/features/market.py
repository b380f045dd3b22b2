"""Pre-auction market features: institutional flows, margin balances and index returns.

These features depend only on the date. Each source is first aggregated to one row per day and
features are computed once per distinct date, so all subsequent work except the final join is
bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.functions.numbers import divide, rounded
from floorcast.functions.sql import (
    alias_agg_columns,
    array_of,
    literal,
    alias_exprs,
    is_in,
)
from floorcast.functions.text import trim_whitespace
from floorcast.operators.frames import union_all, with_expressions
from floorcast.operators.temporal import get_latest_sessions
from floorcast.sources import landing
from floorcast.storage.table import Table

LOOKBACK_SESSIONS = 10

# By default Spark puts the few distinct dates in one partition, though each explodes to over 100 rows.
_NUM_PARTITIONS = 8

# Index tickers, keyed by feature name prefix.
US_INDICES = {"dji": "^DJI", "sp500": "^GSPC", "nasdaq": "^IXIC", "sox": "^SOX"}
DOMESTIC_INDICES = {"taiex": "^TWII", "otc": "^TWOII"}

# Margin balance categories, keyed by feature name.
MARGIN_CATEGORIES = {
    "margin_lots_chg": "MarginPurchase",
    "short_lots_chg": "ShortSale",
    "margin_money_chg": "MarginPurchaseMoney",
}


@dataclass(frozen=True, eq=False)
class Indicator:
    """A set of market features, with their source table and lookback window."""

    source: Table
    to_daily: Callable[[DataFrame], DataFrame]
    """Aggregates the source to one row per `series` and `trade_date`."""
    series: tuple[str, ...]
    """Time series in the daily data. Each has its own trading calendar for counting sessions."""
    farthest_day: int
    nearest_day: int
    skipped_sessions: int
    """Number of most recent sessions to skip because their values may not be final."""
    features: Mapping[str, str]
    """SQL aggregate expressions over the selected sessions, keyed by feature name."""


def _pivot(
    df: DataFrame,
    agg_func: str,
    value_col: str,
    pivot_col: str,
    pivot_values: Mapping[str, str],
) -> DataFrame:
    agg_exprs = {
        column: f"{agg_func}({value_col}) FILTER (WHERE {pivot_col} = {literal(pivot_value)})"
        for column, pivot_value in pivot_values.items()
    }
    return df.groupBy("series", "trade_date").agg(*alias_agg_columns(**agg_exprs))


def _aggregate_daily_flows(totals: DataFrame) -> DataFrame:
    net_flows_df = totals.selectExpr(
        "trade_date",
        *alias_exprs(
            series="'flows'",
            category=trim_whitespace("category"),
            net="double(buy) - double(sell)",
        ),
    )
    investor_categories = {
        "foreign_flow": "Foreign_Investor",
        "trust_flow": "Investment_Trust",
        "dealer_hedging_flow": "Dealer_Hedging",
        "dealer_own_flow": "Dealer_self",
    }
    return _pivot(net_flows_df, "sum", "net", "category", investor_categories)


def _aggregate_daily_margin(totals: DataFrame) -> DataFrame:
    changes_df = with_expressions(
        totals,
        series="'margin'",
        change="double(today_balance) - double(yesterday_balance)",
    )
    return _pivot(changes_df, "avg", "change", "category", MARGIN_CATEGORIES)


def _aggregate_daily_us_closes(bars: DataFrame) -> DataFrame:
    us_bars_df = with_expressions(
        bars.filter(is_in("ticker", US_INDICES.values())), series="'us'"
    )
    return _pivot(us_bars_df, "max", "close_price", "ticker", US_INDICES)


def _aggregate_daily_domestic_bars(bars: DataFrame) -> DataFrame:
    return (
        bars.filter(is_in("ticker", DOMESTIC_INDICES.values()))
        .withColumnRenamed("ticker", "series")
        .groupBy("series", "trade_date")
        .agg(*alias_agg_columns(adj_close="max(adj_close)", volume="max(volume)"))
    )


def _percent_change(close_col: str, series: str) -> str:
    first, last = (
        f"{agg_func}({close_col}, trade_date) FILTER (WHERE series = {literal(series)})"
        for agg_func in ("min_by", "max_by")
    )
    return rounded(f"{divide(f'{last} - {first}', first)} * 100")


def _build_domestic_index_exprs() -> dict[str, str]:
    feature_exprs = {}
    for name, ticker in DOMESTIC_INDICES.items():
        mean_volume = f"avg(volume) FILTER (WHERE series = {literal(ticker)})"
        feature_exprs[f"{name}_ret_pct"] = _percent_change("adj_close", ticker)
        feature_exprs[f"{name}_avg_volume"] = rounded(mean_volume, 0)
    return feature_exprs


INSTITUTIONAL_FLOW = Indicator(
    landing.INSTITUTIONAL_TOTALS,
    _aggregate_daily_flows,
    series=("flows",),
    farthest_day=41,
    nearest_day=1,
    skipped_sessions=1,
    features={
        "foreign_net": "avg(foreign_flow)",
        "trust_net": "avg(trust_flow)",
        "dealer_net": "avg(dealer_hedging_flow + dealer_own_flow)",
    },
)
MARGIN_CHANGE = Indicator(
    landing.MARGIN_TOTALS,
    _aggregate_daily_margin,
    series=("margin",),
    farthest_day=41,
    nearest_day=1,
    skipped_sessions=1,
    features={name: rounded(f"avg({name})") for name in MARGIN_CATEGORIES},
)
US_INDEX_RETURNS = Indicator(
    landing.INDEX_BARS,
    _aggregate_daily_us_closes,
    series=("us",),
    farthest_day=41,
    nearest_day=2,
    skipped_sessions=1,
    features={f"{name}_ret_pct": _percent_change(name, "us") for name in US_INDICES},
)
DOMESTIC_INDEX_STATS = Indicator(
    landing.INDEX_BARS,
    _aggregate_daily_domestic_bars,
    series=tuple(DOMESTIC_INDICES.values()),
    farthest_day=40,
    nearest_day=1,
    skipped_sessions=0,
    features=_build_domestic_index_exprs(),
)
INDICATORS = (INSTITUTIONAL_FLOW, MARGIN_CHANGE, US_INDEX_RETURNS, DOMESTIC_INDEX_STATS)


def compute_market_conditions(
    auctions_df: DataFrame,
    sources: Mapping[Indicator, DataFrame],
    num_sessions: int = LOOKBACK_SESSIONS,
) -> DataFrame:
    """Compute the features of the given indicators, with one row per distinct `asof_date`."""
    lookbacks_expr = array_of(
        f"""named_struct('series', {literal(series)}, 'skipped', {indicator.skipped_sessions},
                         'first_day', date_sub(asof_date, {indicator.farthest_day}),
                         'last_day', date_sub(asof_date, {indicator.nearest_day}))"""
        for indicator in sources
        for series in indicator.series
    )
    dates_df = auctions_df.select("asof_date").distinct()
    key_cols = ["asof_date", "series"]
    windows_df = dates_df.selectExpr(
        "asof_date", f"inline({lookbacks_expr})"
    ).repartition(_NUM_PARTITIONS, *key_cols)
    daily_df = union_all(indicator.to_daily(df) for indicator, df in sources.items())
    sessions_df = get_latest_sessions(
        windows_df, daily_df, "series", key_cols, num_sessions, "skipped"
    )
    feature_exprs = {
        name: expr for indicator in sources for name, expr in indicator.features.items()
    }
    return sessions_df.groupBy("asof_date").agg(*alias_agg_columns(**feature_exprs))


def compute_market_features(
    auctions_df: DataFrame, sources: Mapping[Indicator, DataFrame]
) -> DataFrame:
    """Join market conditions to each auction by date. A gap in a source nulls only its own columns.

    The conditions have at most one row per calendar day, under 5 MB per century. Broadcasting them
    avoids shuffling the auctions, no matter how many start on the same date.
    """
    return auctions_df.join(
        F.broadcast(compute_market_conditions(auctions_df, sources)),
        "asof_date",
        "left",
    )
