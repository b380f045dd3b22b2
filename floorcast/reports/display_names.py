"""Display names for features and labels, used in chart axes and menus."""

DISPLAY_NAMES = {
    "floor_price": "Floor price",
    "max_bid_lots": "Most lots per bidder",
    "revenue_growth": "Revenue growth",
    "net_income_growth": "Net income growth",
    "eps_growth": "Earnings per share growth",
    "roe": "Return on equity",
    "roe_growth": "Return on equity growth",
    "roa": "Return on assets",
    "roa_growth": "Return on assets growth",
    "bvps": "Book value per share",
    "bvps_growth": "Book value per share growth",
    "debt_ratio": "Debt ratio",
    "debt_ratio_growth": "Debt ratio growth",
    "eps": "Earnings per share",
    "rev_latest": "Latest monthly revenue",
    "rev_yoy": "Monthly revenue, year on year",
    "rev_mom": "Monthly revenue, month on month",
    "rev_trend_r2": "Steadiness of the revenue trend",
    "rev_cv": "Revenue volatility",
    "rev_up_share": "Share of months with rising revenue",
    "last_price": "Average price, last session",
    "avg_price_10d": "Average price, ten sessions",
    "return_10d": "Return, ten sessions",
    "last_amount": "Turnover, last session",
    "avg_amount_10d": "Mean turnover, ten sessions",
    "last_high": "Highest price, last session",
    "last_low": "Lowest price, last session",
    "last_trades": "Trades, last session",
    "last_shares": "Shares traded, last session",
    "avg_trades_10d": "Mean trades, ten sessions",
    "avg_shares_10d": "Mean shares traded, ten sessions",
    "foreign_net": "Net buying by foreign investors",
    "trust_net": "Net buying by investment trusts",
    "dealer_net": "Net buying by dealers",
    "margin_lots_chg": "Change in lots bought on margin",
    "short_lots_chg": "Change in lots sold short",
    "margin_money_chg": "Change in margin loans",
    "dji_ret_pct": "Dow Jones return (%)",
    "sp500_ret_pct": "S&P 500 return (%)",
    "nasdaq_ret_pct": "Nasdaq return (%)",
    "sox_ret_pct": "Semiconductor index return (%)",
    "taiex_ret_pct": "TAIEX return (%)",
    "taiex_avg_volume": "TAIEX mean volume",
    "otc_ret_pct": "OTC index return (%)",
    "otc_avg_volume": "OTC index mean volume",
    "fin_stmts_missing": "Financials missing",
    "revenue_info_missing": "Monthly revenue missing",
    "history_price_info_missing": "Price history missing",
    "is_ky": "Foreign issuer",
    "is_q4": "Bidding in the fourth quarter",
    "days_to_listing": "Days from bidding to listing",
    "margin_ratio": "Margin change per TAIEX volume",
    "inst_ratio": "Institutional buying per TAIEX volume",
    "market_heat": "Last turnover against its mean",
    "roe_quality": "Return on equity times its growth",
    "gap_pct": "Last price above the floor",
    "avg_markup": "Average winning markup",
    "min_markup": "Lowest winning markup",
    "profit_rate": "First close above the floor",
}

COLUMN_HEADINGS = DISPLAY_NAMES | {
    "security_name": "Security",
    "code": "Code",
    "bid_start": "Bidding starts",
    "bid_end": "Bidding ends",
    "result_date": "Results announced",
    "listing_date": "Listing date",
}
