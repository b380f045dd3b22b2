"""Build the feature table: one cleaned row of 56 features and three labels per auction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from floorcast import columns as c
from floorcast.features.register import IS_COMPLETE
from floorcast.functions.numbers import clipped, divide, nan_to_null, rounded
from floorcast.functions.sql import any_null, alias_exprs
from floorcast.operators.frames import with_expressions
from floorcast.operators.ordering import forward_fill

GROWTH_CAP = 10.0
FILL_LOOKBACK_ROWS = 10

# The growth and return features. Index returns are in percent, so their cap is ten percent.
CAPPED_FEATURES = (
    "revenue_growth",
    "net_income_growth",
    "eps_growth",
    "roe",
    "roe_growth",
    "roa",
    "roa_growth",
    "bvps_growth",
    "debt_ratio_growth",
    "rev_yoy",
    "rev_mom",
    "rev_up_share",
    *(name for name in c.MARKET_FEATURES if name.endswith("_ret_pct")),
)

DERIVED_EXPRESSIONS = {
    "fin_stmts_missing": f"int({any_null(c.FINANCIAL_FEATURES)})",
    "revenue_info_missing": f"int({any_null(c.REVENUE_FEATURES)})",
    "history_price_info_missing": f"int({any_null(c.PRICE_FEATURES)})",
    "is_ky": "if(endswith(upper(security_name), '-KY'), 1, 0)",
    "is_q4": "if(quarter(bid_start) = 4, 1, 0)",
    "days_to_listing": "datediff(listing_date, bid_start)",
    "margin_ratio": rounded(divide("margin_lots_chg", "taiex_avg_volume")),
    "inst_ratio": rounded(
        divide("foreign_net + trust_net + dealer_net", "taiex_avg_volume")
    ),
    "market_heat": rounded(divide("last_amount", "avg_amount_10d")),
    "roe_quality": rounded(nan_to_null("roe * roe_growth")),
    "gap_pct": f"{divide('last_price', 'floor_price')} - 1",
}

_REJECT_CONDITIONS = {
    "missing_terms": any_null(["listing_date", *c.TERM_FEATURES]),
    "missing_market": any_null(c.MARKET_FEATURES),
    "missing_labels": any_null(c.LABELS),
}
_IS_UNUSABLE = f"({IS_COMPLETE} AND ({' OR '.join(_REJECT_CONDITIONS.values())}))"

TABLE_COLUMNS = (
    *c.AUCTION_KEY,
    "listing_date",
    "security_name",
    *c.FEATURES,
    *c.LABELS,
    "status",
)


def _select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    existing_cols = set(df.columns)
    return df.selectExpr(*(name for name in columns if name in existing_cols))


def _join_feature_groups(
    df: DataFrame, feature_groups: Iterable[DataFrame]
) -> DataFrame:
    for group_df in feature_groups:
        df = df.join(
            _select_existing_columns(
                group_df, (*c.AUCTION_KEY, *c.FEATURES, *c.LABELS)
            ),
            list(c.AUCTION_KEY),
            "left",
        )
    return df


def assemble(terms: DataFrame, feature_groups: Iterable[DataFrame]) -> DataFrame:
    """Left join per-auction features and labels onto the output of `get_auction_terms`."""
    return _select_existing_columns(
        _join_feature_groups(terms, feature_groups), TABLE_COLUMNS
    )


def cap_growth(table: DataFrame, cap: float = GROWTH_CAP) -> DataFrame:
    """Clip the growth and return features present in the table, including infinite values."""
    existing_cols = set(table.columns)
    clip_exprs = {
        name: clipped(name, cap) for name in CAPPED_FEATURES if name in existing_cols
    }
    return with_expressions(table, **clip_exprs)


def fill_market_gaps(
    table: DataFrame, lookback_rows: int = FILL_LOOKBACK_ROWS
) -> DataFrame:
    """Forward-fill missing market features from preceding auctions, across all securities."""
    return forward_fill(table, c.MARKET_FEATURES, c.CHRONOLOGICAL_ORDER, lookback_rows)


def add_derived_features(table: DataFrame) -> DataFrame:
    """Add the missing-data flags and the features derived from other features."""
    return with_expressions(table, **DERIVED_EXPRESSIONS)


def find_unusable_auctions(table: DataFrame) -> DataFrame:
    """Return the completed auctions that `drop_unusable` removes, with one flag per reason."""
    return table.filter(_IS_UNUSABLE).selectExpr(
        *c.AUCTION_KEY, *alias_exprs(**_REJECT_CONDITIONS)
    )


def drop_unusable(table: DataFrame) -> DataFrame:
    """Drop completed auctions missing terms, market features or labels; keep open auctions."""
    return table.filter(f"NOT {_IS_UNUSABLE}")


def build_spine(terms: DataFrame, market: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the feature table's spine from the terms, market features and labels.

    Only these columns determine which rows are kept, and only they need a global sort. The forward
    fill runs after capping and before filtering, so dropped auctions still supply fill values.
    """
    return drop_unusable(
        fill_market_gaps(cap_growth(assemble(terms, [market, outcomes])))
    )


def build_feature_table(
    spine: DataFrame, feature_groups: Iterable[DataFrame]
) -> DataFrame:
    """Join the remaining feature groups onto the spine, preserving any extra spine columns.

    Derived features are computed from capped and filled inputs but are not capped themselves.
    """
    extra_cols = [name for name in spine.columns if name not in TABLE_COLUMNS]
    wide_df = add_derived_features(
        _join_feature_groups(spine, map(cap_growth, feature_groups))
    )
    return _select_existing_columns(wide_df, (*TABLE_COLUMNS, *extra_cols))
