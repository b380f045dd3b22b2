"""Tests for parser fast paths that skip cleaning for plain cells. All markup is synthetic."""

import random
import re
from functools import partial

from floorcast.functions import html, numbers, text
from tests.support import evaluate_scalar


def generate_random_strings(tokens: list[str], max_tokens: int) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(2000)
    ]


def test_non_numeric_text_becomes_null_before_cast(spark):
    extract_digits = partial(text.whole_match_or_null, pattern="([0-9]+)")
    assert evaluate_scalar(
        spark, extract_digits, "string", [" 12\xa0", "--", "", None]
    ) == ["12", *[None] * 3]


def test_plain_number_fast_path_matches_cleaning_path(spark):
    cells = generate_random_strings([*"0123456789,.()-e"], 6)
    for parse in (numbers.plain_decimal, html.first_text, html.cell_text):
        padded_cells = [
            f" {cell}" if parse is numbers.plain_decimal else f"<b>{cell}"
            for cell in cells
        ]
        assert evaluate_scalar(spark, parse, "string", cells) == evaluate_scalar(
            spark, parse, "string", padded_cells
        )


def test_rows_and_cells_of_malformed_html_match_reference_regex(spark):
    tokens = [
        "<tr>",
        "<TR a>",
        "</tr >",
        "<td>",
        "<td\n",
        "</TD>",
        "</td x>",
        "<",
        ">",
        "字 ",
        "𠀀",
    ]
    pages = generate_random_strings(tokens, 14)
    reference_patterns = {
        html.rows: r"(?is)<tr(?:\s[^>]*)?>((?:(?!</?tr[\s>]).)*)</tr\s*>",
        html.cells: r"(?is)<td(?:\s[^>]*)?>((?:(?!</td[\s>]).)*)</td\s*>",
    }
    for extract, pattern in reference_patterns.items():
        assert evaluate_scalar(spark, extract, "string", pages) == [
            re.findall(pattern, page) for page in pages
        ]
