"""Reports for bidders: open auctions, price estimates, fundamentals and historical outcomes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from floorcast.columns import AUCTION_KEY, LABELS
from floorcast.features.register import IS_COMPLETE, IS_OPEN
from floorcast.features.table import DERIVED_EXPRESSIONS
from floorcast.functions.dates import period_label
from floorcast.functions.numbers import rounded
from floorcast.functions.sql import alias_agg_columns, literal, alias_exprs
from floorcast.operators.frames import melt, create_small_dataframe, with_expressions
from floorcast.operators.keyed import last_per_key

FUNDAMENTALS = ("eps", "eps_growth", "revenue_growth", "roe", "bvps", "debt_ratio")

PREDICTIONS = tuple(f"predicted_{label}" for label in LABELS)

_ESTIMATE_RATE_COLUMNS = {
    "est_min_win_price": "predicted_min_markup",
    "est_avg_win_price": "predicted_avg_markup",
    "est_first_close": "predicted_profit_rate",
}
_PRICE_ESTIMATE_EXPRS = {
    name: rounded(f"coalesce(floor_price, 0) * (1 + coalesce({rate}, 0))", 2)
    for name, rate in _ESTIMATE_RATE_COLUMNS.items()
}

UNDERWRITER_RESULTS_SQL = """
    SELECT underwriter,
           year(listing_date) AS listing_year,
           count(*) AS row_count,
           sum(offered_lots) AS offered_lots,
           avg(try_divide(avg_win_price, floor_price) - 1) FILTER (WHERE floor_price > 0)
               AS mean_markup
    FROM bid_info
    WHERE status = :status AND listing_date <= :run_date
    GROUP BY underwriter, year(listing_date)
"""
"""For `Snapshot.sql`: auctions and mean winning markup by underwriter and listing year."""

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def get_open_auctions(register: DataFrame) -> DataFrame:
    """Return the register rows of open auctions with their floor price and dates."""
    return register.filter(IS_OPEN).selectExpr(
        "security_name",
        *AUCTION_KEY,
        "bid_end",
        "floor_price",
        "result_date",
        "listing_date",
    )


def build_overview(register: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Return a one-row summary of the forecast sample: size, date range and last update time."""
    summary = feature_table.selectExpr(
        *alias_exprs(
            sample_size="count(*)",
            completed_auctions=f"count_if({IS_COMPLETE})",
            first_bid_start="min(bid_start)",
            last_bid_start="max(bid_start)",
        )
    )
    return summary.withColumn(
        "updated_at", register.selectExpr("max(update_time)").scalar()
    )


def quotes(predictions: DataFrame) -> DataFrame:
    """Convert predicted markups to prices. A null rate gives the floor price; a null floor, 0."""
    return predictions.selectExpr(
        *AUCTION_KEY, "floor_price", *PREDICTIONS, *alias_exprs(**_PRICE_ESTIMATE_EXPRS)
    )


def outlook(predictions: DataFrame) -> DataFrame:
    """Return each open auction's price estimates, last price and fundamentals."""
    term_columns = ("security_name", "listing_date", "floor_price", "last_price")
    return predictions.filter(IS_OPEN).selectExpr(
        *AUCTION_KEY,
        *term_columns,
        *alias_exprs(**_PRICE_ESTIMATE_EXPRS),
        *FUNDAMENTALS,
    )


def get_latest_fundamentals(codes: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Return the fundamentals from each given code's latest row in the feature table."""
    latest = last_per_key(
        feature_table.selectExpr(*AUCTION_KEY, *FUNDAMENTALS), ["code"], ["bid_start"]
    )
    return codes.select("code").distinct().join(latest, "code", "left")


def filter_by_codes(df: DataFrame, codes: Iterable[str] | None) -> DataFrame:
    """Filter to exactly these codes using predicate pushdown; return all rows for None."""
    return df if codes is None else df.filter(df["code"].isin(list(codes)))


def get_upcoming_codes(
    register: DataFrame, run_date: date, limit: int = 1
) -> list[str]:
    """Return the codes of the next `limit` open auctions starting on or after `run_date`."""
    upcoming = register.filter(f"{IS_OPEN} AND bid_start >= {literal(run_date)}")
    return [
        row.code
        for row in upcoming.orderBy("bid_start", "code").select("code").take(limit)
    ]


def get_latest_auctions(
    codes: Iterable[str], feature_table: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each code's latest auction, with price estimates unless it is complete.

    Unknown codes get a row with null values.
    """
    codes = sorted(set(codes))
    requested_codes = create_small_dataframe(
        feature_table.sparkSession, [(code,) for code in codes], "code string"
    )
    output_columns = (
        *AUCTION_KEY,
        "security_name",
        "status",
        "floor_price",
        *FUNDAMENTALS,
    )
    latest = last_per_key(
        filter_by_codes(feature_table, codes).select(*output_columns),
        ["code"],
        ["bid_start"],
    )
    estimates = quotes(filter_by_codes(predictions, codes)).drop("floor_price")
    return requested_codes.join(
        latest.join(estimates, list(AUCTION_KEY), "left"), "code", "left"
    )


def compute_price_gaps(
    terms: DataFrame, prices: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute each stock's pre-auction premium over its floor price, joined to the outcome."""
    labels = outcomes.selectExpr(*AUCTION_KEY, "avg_markup", "profit_rate")
    floor_prices = terms.selectExpr(*AUCTION_KEY, "floor_price")
    return (
        floor_prices.join(prices, list(AUCTION_KEY), "left")
        .join(labels, list(AUCTION_KEY), "left")
        .selectExpr(
            *AUCTION_KEY,
            "floor_price",
            "session_count",
            "last_price",
            "return_10d",
            *(
                f"{DERIVED_EXPRESSIONS[name]} AS {name}"
                for name in ("gap_pct", "market_heat")
            ),
            "avg_markup",
            "profit_rate",
        )
    )


def outcome_quantiles(outcomes: DataFrame) -> DataFrame:
    """Compute each label's approximate p10, p50 and p90, per quarter and overall ('all')."""
    values = melt(outcomes, ["bid_start"], LABELS, "label_name", "value").filter(
        "value IS NOT NULL"
    )
    periods_expr = f"explode(array({period_label('bid_start', 'quarter')}, 'all'))"
    quantiles_expr = (
        f"percentile_approx(value, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    )
    return (
        with_expressions(values, period_label=periods_expr)
        .groupBy("label_name", "period_label")
        .agg(
            *alias_agg_columns(
                value_count="count(*)",
                p10=f"{quantiles_expr}[0]",
                p50=f"{quantiles_expr}[1]",
                p90=f"{quantiles_expr}[2]",
            )
        )
    )
