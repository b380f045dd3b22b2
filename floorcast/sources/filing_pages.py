"""Parse HTML index pages that list a company's financial filings for a year."""

from pyspark.sql import DataFrame

from floorcast.functions import html
from floorcast.functions.dates import roc_date, roc_to_gregorian_year
from floorcast.functions.sql import literal, lookup
from floorcast.operators.frames import evaluate_once, with_expressions
from floorcast.sources.fetches import (
    accepted,
    filter_successful_pages,
    extract_from_latest_pages,
)

# Source labels for consolidated (C) and individual (A) reports, in order of preference.
REPORT_KINDS = {"C": "IFRSs合併財報", "A": "IFRSs個別財報"}

# Periods look like '113 年 第二季': the ROC year, then the quarter as a Chinese numeral.
_QUARTERS = "一二三四"
_PERIOD = rf"\A([0-9]+) 年 第[{_QUARTERS}]季\z"


def _extract_report_rows(pages: DataFrame) -> DataFrame:
    """Extract the rows of the highest-priority `report_kind` present on each latest page.

    The report kind is selected before the page is exploded, which avoids a shuffle.
    """
    page_rows_expr = f"""transform(
        transform({html.rows("html")}, markup -> {html.cells("markup")}),
        (cells, i) -> named_struct(
            'row_no', i + 1,
            'row_text', {html.strip_tags("array_join(cells, ' ')")},
            'period_cell', get(cells, 1),
            'upload_cell', get(cells, 9)))"""
    report_kind_cases = " ".join(
        f"WHEN exists(page_rows.row_text, text -> contains(text, {literal(label)})) THEN '{kind}'"
        for kind, label in REPORT_KINDS.items()
    )
    reports_expr = f"""transform(
        filter(page_rows, one -> contains(one.row_text, {lookup("report_kind", REPORT_KINDS)})),
        one -> struct(report_kind, one.row_no,
                      {html.cell_text("one.period_cell")} AS period,
                      {html.cell_text("one.upload_cell")} AS uploaded))"""
    parsed_df = with_expressions(
        filter_successful_pages(pages), page_rows=page_rows_expr
    )
    classified_df = evaluate_once(
        parsed_df, report_kind=f"CASE {report_kind_cases} END"
    )
    return extract_from_latest_pages(
        classified_df, ["code", "index_year"], reports_expr
    )


def parse_filing_entries(pages: DataFrame) -> DataFrame:
    """Parse the report rows of the latest page per company and year, adding a `reject_reason`."""
    reports_df = evaluate_once(
        _extract_report_rows(pages),
        fiscal_year=roc_to_gregorian_year(
            f"regexp_extract(period, {literal(_PERIOD)}, 1)"
        ),
        upload_date=roc_date("uploaded"),
    )
    validated_df = with_expressions(
        reports_df,
        fiscal_quarter=f"instr({literal(_QUARTERS)}, substring(period, -2, 1))",
        reject_reason="""CASE WHEN fiscal_year IS NULL THEN 'bad period'
                              WHEN upload_date IS NULL THEN 'bad date' END""",
    )
    return validated_df.drop("period", "uploaded")


def filings(pages: DataFrame) -> DataFrame:
    """Return each company's valid filings with their upload dates."""
    return accepted(parse_filing_entries(pages))
