"""The vocabulary that all jobs share: keys, statuses, features and labels."""

AUCTION_KEY = ("code", "bid_start")
"""An auction is a security code and the day on which bidding starts."""

CHRONOLOGICAL_ORDER = ("bid_start", "code")
"""The one total order of auctions, behind gap filling, splits and folds."""

STATEMENT_KEY = ("code", "fiscal_year", "fiscal_quarter", "report_kind")

# The statuses of an auction, in the order in which it passes through them.
CRAWLING = "crawling"
FEATURES_COMPLETE = "features_complete"
ALL_COMPLETE = "all_complete"

# The columns of an auction notice, with their types.
NOTICE_TYPES = {
    "code": "string",
    "bid_start": "date",
    "security_name": "string",
    "market": "string",
    "issue_type": "string",
    "auction_method": "string",
    "underwriter": "string",
    "cancelled": "string",
    "result_date": "date",
    "bid_end": "date",
    "listing_date": "date",
    "offered_lots": "bigint",
    "min_bid_lots": "bigint",
    "max_bid_lots": "bigint",
    "deposit_pct": "bigint",
    "bid_fee": "bigint",
    "valid_bids": "bigint",
    "valid_lots": "bigint",
    "floor_price": "double",
    "total_awarded": "double",
    "award_fee_pct": "double",
    "min_win_price": "double",
    "max_win_price": "double",
    "avg_win_price": "double",
    "offer_price": "double",
}

LABELS = ("avg_markup", "min_markup", "profit_rate")

SESSION_MEASURES = (
    "volume",
    "amount",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "spread",
    "trades",
)

BAR_MEASURES = ("shares", "amount", "high_price", "low_price", "avg_price", "trades")

STATEMENT_ITEMS = (
    "revenue",
    "net_income",
    "eps",
    "equity",
    "shares",
    "liabilities",
    "assets",
)
GROWTH_ITEMS = ("revenue", "net_income", "eps")
RATIOS = ("roe", "roa", "bvps", "debt_ratio")

ITEM_COLUMNS = tuple(
    name for item in STATEMENT_ITEMS for name in (item, f"prev_{item}")
)
RATIO_COLUMNS = (
    *(f"{item}_growth" for item in GROWTH_ITEMS),
    *(name for ratio in RATIOS for name in (ratio, f"prev_{ratio}", f"{ratio}_growth")),
)

TERM_FEATURES = ("floor_price", "max_bid_lots")

FINANCIAL_FEATURES = (
    *(f"{item}_growth" for item in GROWTH_ITEMS),
    *(name for ratio in RATIOS for name in (ratio, f"{ratio}_growth")),
    "eps",
)

REVENUE_FEATURES = (
    "rev_latest",
    "rev_yoy",
    "rev_mom",
    "rev_trend_r2",
    "rev_cv",
    "rev_up_share",
)

PRICE_FEATURES = (
    "last_price",
    "avg_price_10d",
    "return_10d",
    "last_amount",
    "avg_amount_10d",
    "last_high",
    "last_low",
    "last_trades",
    "last_shares",
    "avg_trades_10d",
    "avg_shares_10d",
)

MARKET_FEATURES = (
    "foreign_net",
    "trust_net",
    "dealer_net",
    "margin_lots_chg",
    "short_lots_chg",
    "margin_money_chg",
    "dji_ret_pct",
    "sp500_ret_pct",
    "nasdaq_ret_pct",
    "sox_ret_pct",
    "taiex_ret_pct",
    "taiex_avg_volume",
    "otc_ret_pct",
    "otc_avg_volume",
)

DERIVED_COUNTS = (
    "fin_stmts_missing",
    "revenue_info_missing",
    "history_price_info_missing",
    "is_ky",
    "is_q4",
    "days_to_listing",
)
DERIVED_RATIOS = ("margin_ratio", "inst_ratio", "market_heat", "roe_quality", "gap_pct")
DERIVED_FEATURES = (*DERIVED_COUNTS, *DERIVED_RATIOS)

FEATURES = (
    *TERM_FEATURES,
    *FINANCIAL_FEATURES,
    *REVENUE_FEATURES,
    *PRICE_FEATURES,
    *MARKET_FEATURES,
    *DERIVED_FEATURES,
)
"""The 56 model features. The order matters: of two collinear features the earlier one is kept."""
