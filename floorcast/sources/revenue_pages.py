"""Parse HTML reports of a company's monthly revenue."""

from pyspark.sql import DataFrame

from floorcast.functions import html
from floorcast.functions.numbers import plain_decimal, rounded
from floorcast.functions.sql import literal, alias_exprs
from floorcast.operators.execution import spread
from floorcast.operators.frames import with_expressions
from floorcast.operators.keyed import last_per_key
from floorcast.sources.fetches import REVENUE_TABLE_CLASS

MONTH_KEY = ("code", "revenue_month")

# "New Taiwan dollar", the first cell of the extra currency row in foreign issuers' reports.
_CURRENCY = "新台幣"


def _cell_text_expr(row_no: str | int, cell_no: str | int) -> str:
    return html.cell_text(
        f"get({html.cells(f'get(table_rows, {row_no} - 1)')}, {cell_no} - 1)"
    )


def parse_revenue_reports(pages: DataFrame) -> DataFrame:
    """Parse the revenue figures on each page. Pages without a revenue table get a null `page_id`.

    In the layout for foreign issuers, every value is offset one row down and one cell to the right.
    """
    source_columns = (*MONTH_KEY, "fetched_at")
    tables_df = spread(pages).selectExpr(
        *source_columns,
        "page_id",
        f"{html.table_content('html', REVENUE_TABLE_CLASS)} AS markup",
    )
    table_rows_df = tables_df.selectExpr(
        *source_columns,
        *alias_exprs(
            page_id="if(markup != '', page_id, NULL)", table_rows=html.rows("markup")
        ),
    )
    with_offset_df = with_expressions(
        table_rows_df, shift=f"if({_cell_text_expr(2, 1)} = {literal(_CURRENCY)}, 1, 0)"
    )

    def parse_value(row_no: int) -> str:
        return plain_decimal(_cell_text_expr(f"{row_no} + shift", "1 + shift"))

    return with_offset_df.selectExpr(
        *source_columns,
        "page_id",
        *alias_exprs(
            revenue=parse_value(2),
            revenue_year_ago=parse_value(3),
            yoy=rounded(f"{parse_value(5)} / 100"),
        ),
    )


def monthly_revenue(pages: DataFrame) -> DataFrame:
    """Return one row per requested company and month, from the latest page with a revenue table."""
    order_by = ["page_id IS NOT NULL", "fetched_at", "page_id"]
    return last_per_key(parse_revenue_reports(pages), MONTH_KEY, order_by).drop(
        "fetched_at"
    )
