"""Features from the latest financial statement published before each auction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcast.columns import GROWTH_ITEMS, ITEM_COLUMNS, RATIOS, STATEMENT_KEY
from floorcast.functions.numbers import divide, growth, rounded
from floorcast.functions.sql import alias_agg_columns, lookup, is_in
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import last_per_key

# Statement line labels for each item, in priority order.
ITEM_LABELS = {
    "revenue": ("營業收入合計", "收益合計", "淨收益", "收益"),
    "net_income": (
        "母公司業主（淨利／損）",
        "本期稅後淨利（損）歸屬於母公司業主",
        "母公司業主",
        "本期淨利（淨損）",
        "本期淨利",
    ),
    "eps": ("基本每股盈餘合計", "基本每股盈餘"),
    "equity": ("歸屬於母公司業主之權益合計", "權益總計", "權益總額"),
    "shares": ("普通股股本",),
    "liabilities": ("負債總計",),
    "assets": ("資產總計",),
}
LABEL_TO_ITEM = {
    label: item for item, labels in ITEM_LABELS.items() for label in labels
}

# Amounts are reported in thousands and par value is 10, so one unit of share capital is 100 shares.
_AMOUNT_UNIT = 1000
_ITEM_SCALES = {"shares": 100}


def get_latest_filings(auctions_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Return each auction with the latest filing uploaded before its `asof_date`.

    Searches the filing indexes of the as-of year and the previous year. Ties on upload date are
    broken by taking the first row of the newer index.
    """
    auction_years_df = with_expressions(
        auctions_df, index_year="explode(array(year(asof_date), year(asof_date) - 1))"
    )
    filing_cols = ("upload_date", "fiscal_year", "fiscal_quarter", "report_kind")
    uploads_df = filings_df.selectExpr(
        "code AS filer", "index_year AS filed_in", "row_no", *filing_cols
    )
    join_condition = F.expr(
        "code = filer AND index_year = filed_in AND upload_date < asof_date"
    )
    candidates_df = auction_years_df.join(uploads_df, join_condition, "left").drop(
        "filer", "filed_in"
    )
    latest_df = last_per_key(
        candidates_df, auctions_df.columns, ["upload_date", "index_year", "-row_no"]
    )
    return latest_df.selectExpr(*auctions_df.columns, *filing_cols)


def extract_statement_items(lines_df: DataFrame) -> DataFrame:
    """Pivot statement lines into the seven standard items for the current and prior periods.

    Each item comes from the first line with the highest-priority label, even if its value is null.
    Statements whose items are all null are dropped.
    """
    label_ranks = {
        label: ITEM_LABELS[item].index(label) for label, item in LABEL_TO_ITEM.items()
    }
    mapped_df = with_expressions(
        lines_df.filter(is_in("line_label", LABEL_TO_ITEM)),
        item=lookup("line_label", LABEL_TO_ITEM),
        precedence=f"shiftleft(bigint({lookup('line_label', label_ranks)}), 32) + row_no",
    )
    item_exprs = {
        prefix
        + item: rounded(
            f"min_by({value_col}, if(item = '{item}', precedence, NULL)) * {_ITEM_SCALES.get(item, 1)}"
        )
        for item in ITEM_LABELS
        for prefix, value_col in (("", "current_value"), ("prev_", "prior_value"))
    }
    items_df = mapped_df.groupBy(*STATEMENT_KEY).agg(*alias_agg_columns(**item_exprs))
    return items_df.filter(f"coalesce({', '.join(ITEM_COLUMNS)}) IS NOT NULL")


def _build_ratio_exprs(prefix: str) -> dict[str, str]:
    ratio_exprs = {
        "roe": divide(f"{prefix}net_income", f"{prefix}equity"),
        "roa": divide(f"{prefix}net_income", f"{prefix}assets"),
        "bvps": divide(f"{prefix}equity * {_AMOUNT_UNIT}", f"{prefix}shares"),
        "debt_ratio": divide(f"{prefix}liabilities", f"{prefix}assets"),
    }
    return {prefix + name: rounded(expr) for name, expr in ratio_exprs.items()}


def add_financial_ratios(items_df: DataFrame) -> DataFrame:
    """Add profitability, book value and leverage ratios for both periods, plus growth rates."""
    ratios_df = with_expressions(
        items_df, **_build_ratio_exprs(""), **_build_ratio_exprs("prev_")
    )
    growth_exprs = {
        f"{name}_growth": rounded(growth(name, f"prev_{name}"))
        for name in (*GROWTH_ITEMS, *RATIOS)
    }
    return with_expressions(ratios_df, **growth_exprs)


def compute_financial_features(filings_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Left join statement items and ratios onto the output of `get_latest_filings`.

    If the statement is missing, there is no fallback to an older one.
    """
    return filings_df.join(
        add_financial_ratios(extract_statement_items(lines_df)),
        list(STATEMENT_KEY),
        "left",
    )
