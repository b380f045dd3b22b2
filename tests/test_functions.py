"""Test scalar functions on synthetic inputs with hand-computed results, with ANSI mode on and off."""

import math
from datetime import date
from functools import partial

import numpy as np
import pytest

from floorcast.functions import dates, html, numbers, text
from floorcast.functions.sql import literal
from floorcast.functions.student_t import critical_t
from tests.support import evaluate_scalar

INF = math.inf


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Return a helper that asserts a function maps each key of a dict to its value."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_maps(function, data_type, cases):
        results = evaluate_scalar(session, function, data_type, list(cases))
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_maps


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's \\ 'x' --\n中",
        0.1 + 0.2,
        -1e-300,
        -INF,
        -7,
        date(2024, 2, 29),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_null_markers_are_matched_before_trimming(check):
    cases = {
        "N/A": None,
        " ": None,
        "Null": "Null",
        " nan ": "nan",
        "  ": "",
        None: None,
    }
    check(
        text.clean_text, "string", {**cases, "\t\N{IDEOGRAPHIC SPACE}a b\xa0\n": "a b"}
    )


def test_whitespace_pattern_matches_whitespace_character_set(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    is_whitespace = evaluate_scalar(
        spark,
        lambda c: f"{c} RLIKE {literal(text.WHITE_SPACE_PATTERN)}",
        "string",
        characters,
    )
    assert is_whitespace == [character in text.WHITE_SPACE for character in characters]


def test_plain_decimal(check):
    valid = {" 1,234.50\xa0": 1234.5, "+.5": 0.5, "-7.": -7.0}
    invalid = [
        "1e3",
        "1d",
        "NaN",
        "Infinity",
        "0x1",
        "1.2.3",
        "1 2",
        "５",
        "5張",
        ".",
        "-",
        "",
        None,
    ]
    check(numbers.plain_decimal, "string", {**valid, **dict.fromkeys(invalid)})


def test_whole_number(check):
    valid = {
        "50.0": 50,
        "-1,000": -1000,
        ".0": 0,
        "7.": 7,
        "9007199254740993": 2**53 + 1,
    }
    invalid = ["1.5", "9" * 20, "9" * 50, ""]
    check(numbers.whole_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_accounting_number(check):
    valid = {"(1,234)": -1234.0, "$ 5.5": 5.5, "$ -2": -2.0, "(-2)": 2.0, "(3": 3.0}
    invalid = ["-", "", "()", "1-2", "1\\2", "1.2.3", None]
    check(numbers.accounting_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_rounding_breaks_ties_like_numpy(spark):
    values = np.arange(-2000, 2000) * 0.0005
    assert (
        evaluate_scalar(spark, numbers.rounded, "double", values.tolist())
        == values.round(3).tolist()
    )
    assert evaluate_scalar(
        spark, partial(numbers.rounded, digits=0), "double", [2.5, 3.5]
    ) == [2, 4]


def test_division_by_zero_is_infinite_and_undefined_results_are_null(check):
    defined = {(1.0, 4.0): 0.25, (3.0, 0.0): INF, (-3.0, 0.0): -INF, (3.0, -0.0): INF}
    undefined = [(0.0, 0.0), (INF, INF), (None, 0.0), (1.0, None)]
    check(numbers.divide, "double", {**defined, **dict.fromkeys(undefined)})


def test_growth_is_zero_when_prior_value_is_null_or_zero(check):
    cases = {
        (5.0, -10.0): 1.5,
        (5.0, 0.0): 0,
        (5.0, None): 0,
        (None, 2.0): None,
        (1.0, INF): None,
    }
    check(numbers.growth, "double", cases)


def test_clipping_and_finiteness(check):
    check(
        partial(numbers.clipped, bound=10),
        "double",
        {INF: 10, -12.0: -10, 3.0: 3, None: None},
    )
    check(
        numbers.finite, "double", {INF: None, -INF: None, math.nan: None, 1e308: 1e308}
    )


def test_roc_date(check):
    leap_day = date(2024, 2, 29)
    valid = {
        "113/02/29": leap_day,
        " 113/2/29 14:05:00": leap_day,
        "99/12/31": date(2010, 12, 31),
    }
    invalid = [
        "114/02/29",
        "113/13/01",
        "113/02/29*",
        "113-02-29",
        "9999/01/01",
        "9" * 12 + "/1/1",
        "",
    ]
    check(dates.roc_date, "string", {**valid, **dict.fromkeys(invalid)})


def test_gregorian_date(check):
    valid = dict.fromkeys(["2024/02/29", "\t2024-02-29 09:00:00 "], date(2024, 2, 29))
    invalid = [
        "2023/02/29",
        "2024/02-29",
        "2024/2/9",
        "113/02/29",
        "2024-02-29T09",
        "0000/01/01",
        "",
    ]
    check(dates.gregorian_date, "string", {**valid, **dict.fromkeys(invalid)})


@pytest.mark.parametrize(
    ("unit", "label"), [("year", "2024"), ("quarter", "2024Q1"), ("month", "2024-03")]
)
def test_period_label(check, unit, label):
    check(
        partial(dates.period_label, unit=unit),
        "date",
        {date(2024, 3, 31): label, None: None},
    )


def test_extracts_innermost_rows_and_skips_header_cells(check):
    nested_html = "<table><tr><td><TABLE><TR id=1><TH>h</TH></TR>\n<tr></tr></TABLE></td></tr></table>"
    check(
        html.rows,
        "string",
        {nested_html: ["<TH>h</TH>", ""], "<track>no</track>": [], None: None},
    )
    check(
        html.cells,
        "string",
        {"<th>h</th><TD class='n'>a<br>b</TD><td></td>": ["a<br>b", ""]},
    )


def test_cell_text_extraction(check):
    check(html.cell_text, "string", {"<b>\xa0R&amp;D</b>&nbsp;\n x ": "R&D x"})
    check(html.cell_text, "string", {"&amp;nbsp;": "&nbsp;"})
    check(
        html.first_text,
        "string",
        {"&nbsp;<i> </i><b> 12 </b><br>note 6": "12", "<br>": ""},
    )


def test_large_cell_is_not_truncated(spark):
    page = "<tr><td>" + "word<br>" * 200_000 + "</td></tr>"

    def first_cell_length(column: str) -> str:
        return (
            f"length({html.cell_text(html.cells(html.rows(column) + '[0]') + '[0]')})"
        )

    assert evaluate_scalar(spark, first_cell_length, "string", [page]) == [800_000]


def test_tables_match_by_css_class_regardless_of_quoting(check):
    matching = [
        "<TABLE CLASS=box>",
        '<table id=a class = "wide box">',
        "<table class='box x'>",
    ]
    non_matching = [
        "<table class='boxes'>",
        "<table id=box>",
        "<div class=box>",
        "<table x-class=box>",
    ]
    cases = {**dict.fromkeys(matching, True), **dict.fromkeys(non_matching, False)}
    check(partial(html.has_table, css_class="box"), "string", cases)
    nested_html = "<table class=box>a<table>b</table>c"
    page = f"<table>z</table>{nested_html}</table><table class=box>d</table>"
    check(
        partial(html.table_content, css_class="box"),
        "string",
        {page: nested_html, "plain": ""},
    )


def test_critical_t_matches_published_values(spark):
    expected = {
        1: 12.706205,
        2: 4.302653,
        5: 2.570582,
        30: 2.042272,
        100: 1.983972,
        120: 1.979930,
    }
    actual = evaluate_scalar(spark, critical_t, "bigint", [*expected, 10**12, 0, -2])
    assert actual[:-2] == pytest.approx([*expected.values(), 1.959964], abs=1e-6)
    assert actual[-2:] == [None, None]
