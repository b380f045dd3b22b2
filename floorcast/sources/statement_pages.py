"""Parse HTML financial statements into line items with a label, current value and prior value."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from floorcast.columns import STATEMENT_KEY
from floorcast.functions import html
from floorcast.functions.numbers import accounting_number
from floorcast.functions.sql import is_in
from floorcast.sources.fetches import filter_successful_pages, extract_from_latest_pages


def statement_lines(pages: DataFrame, labels: Iterable[str] | None = None) -> DataFrame:
    """Return the line items with a non-empty current cell from each statement's latest page.

    If `labels` is given, other lines are filtered out in the scan, before their values are parsed.
    """
    labelled_rows_expr = f"""transform(
        transform({html.rows("html")}, markup -> {html.cells("markup")}),
        (cells, i) -> struct(
            i + 1 AS row_no, {html.cell_text("get(cells, 0)")} AS label, cells AS cells))"""
    if labels is not None:
        labelled_rows_expr = (
            f"filter({labelled_rows_expr}, line -> {is_in('line.label', labels)})"
        )
    raw_lines_expr = f"""transform({labelled_rows_expr}, line -> struct(
        line.row_no, line.label,
        {html.first_text("get(line.cells, 1)")} AS current_text,
        {html.first_text("get(line.cells, 2)")} AS prior_text))"""
    lines_expr = f"""transform(filter({raw_lines_expr}, line -> line.current_text != ''), line -> struct(
        line.row_no, line.label AS line_label,
        {accounting_number("line.current_text")} AS current_value,
        {accounting_number("line.prior_text")} AS prior_value))"""
    return extract_from_latest_pages(
        filter_successful_pages(pages), STATEMENT_KEY, lines_expr
    ).drop("page_id")
