"""Price and volume features from a security's trading sessions before its auction."""

from pyspark.sql import DataFrame

from floorcast.columns import BAR_MEASURES, AUCTION_KEY
from floorcast.functions.dates import month_start
from floorcast.functions.numbers import divide, rounded
from floorcast.functions.sql import alias_agg_columns
from floorcast.operators.frames import with_expressions
from floorcast.operators.temporal import get_latest_sessions

LOOKBACK_SESSIONS = 10


def add_lookback_window(auctions_df: DataFrame) -> DataFrame:
    """Add lookback bounds, from the start of the previous month to the day before `asof_date`."""
    return with_expressions(
        auctions_df,
        first_day=month_start("asof_date", 1),
        last_day="date_sub(asof_date, 1)",
    )


def get_pre_bid_sessions(
    auctions_df: DataFrame, bars_df: DataFrame, num_sessions: int = LOOKBACK_SESSIONS
) -> DataFrame:
    """Return each auction's latest bars, ranked newest first. Placeholder rows have a null `trade_date`."""
    daily_df = bars_df.selectExpr("code", "trade_date", *BAR_MEASURES)
    return get_latest_sessions(
        add_lookback_window(auctions_df), daily_df, "code", AUCTION_KEY, num_sessions
    )


def compute_price_features(
    auctions_df: DataFrame, bars_df: DataFrame, num_sessions: int = LOOKBACK_SESSIONS
) -> DataFrame:
    """Compute the latest session's measures, plus averages and the return over the lookback sessions."""

    def latest_expr(measure: str) -> str:
        return f"max_by({measure}, trade_date)"

    first_price = "min_by(avg_price, trade_date)"
    return_expr = divide(f"{latest_expr('avg_price')} - {first_price}", first_price)
    return (
        get_pre_bid_sessions(auctions_df, bars_df, num_sessions)
        .groupBy(*auctions_df.columns)
        .agg(
            *alias_agg_columns(
                session_count="int(count(trade_date))",
                last_price=latest_expr("avg_price"),
                avg_price_10d=rounded("avg(avg_price)"),
                return_10d=f"if({first_price} = 0, 0D, {rounded(return_expr)})",
                last_amount=latest_expr("amount"),
                avg_amount_10d=rounded("avg(amount)", 0),
                last_high=latest_expr("high_price"),
                last_low=latest_expr("low_price"),
                last_trades=latest_expr("trades"),
                last_shares=latest_expr("shares"),
                avg_trades_10d=rounded("avg(trades)", 0),
                avg_shares_10d=rounded("avg(shares)", 0),
            )
        )
    )
