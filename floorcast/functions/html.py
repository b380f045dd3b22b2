"""Regex extraction of tables, rows and cells from HTML that is not well-formed XML.

Repeated groups use possessive quantifiers, so Java matches them without recursion and long cells
cannot overflow the stack. Single-character repetitions use greedy quantifiers, which Java scans
much faster. The next token can never start inside such a repetition, so the matches are the same.
"""

import re

from floorcast.functions.sql import literal
from floorcast.functions.text import WHITE_SPACE_PATTERN, trim_whitespace

_TAG = "<[^>]*>"
_ATTRIBUTES = r"(?:\s[^>]*)?"
_INNERMOST_ROW = rf"(?i)<tr{_ATTRIBUTES}>([^<]*(?:<(?!/?tr[\s>])[^<]*)*+)</tr\s*>"
_CELL = rf"(?i)<td{_ATTRIBUTES}>([^<]*(?:<(?!/td[\s>])[^<]*)*+)</td\s*>"
_FIRST_TEXT = rf"\A(?:{_TAG}|&nbsp;|{WHITE_SPACE_PATTERN})*+((?:[^<]++|<(?![^>]*+>))*+)"
_PLAIN_NUMBER = r"\A[0123456789,.()-]*\z"


def _table_start_tag_pattern(css_class: str) -> str:
    escaped_class = re.escape(css_class)
    value_pattern = (
        rf"""(?:["'](?:[^"'>]*\s)?{escaped_class}(?=["'\s])|{escaped_class}(?=[\s>]))"""
    )
    return rf"<(?i:table\s(?:[^>]*?\s)?class)\s*+=\s*+{value_pattern}[^>]*+>"


def has_table(html: str, css_class: str) -> str:
    return f"({html} RLIKE {literal(_table_start_tag_pattern(css_class))})"


def table_content(html: str, css_class: str) -> str:
    """Extract the first table with `css_class`, including nested tables; return '' if absent."""
    content_pattern = (
        r"(?is:[^<]*(?:<(?:(?!/?table[\s>])|table.*?</table\s*+>)[^<]*)*+)"
    )
    return f"regexp_extract({html}, {literal(_table_start_tag_pattern(css_class) + content_pattern)}, 0)"


def has_rows(html: str) -> str:
    return f"({html} RLIKE {literal(_INNERMOST_ROW)})"


def rows(html: str) -> str:
    """Extract the inner HTML of each innermost `tr`, skipping rows of enclosing layout tables."""
    return f"regexp_extract_all({html}, {literal(_INNERMOST_ROW)}, 1)"


def cells(row: str) -> str:
    """Extract the inner HTML of each `td` in a row, ignoring `th` elements."""
    return f"regexp_extract_all({row}, {literal(_CELL)}, 1)"


def strip_tags(markup: str) -> str:
    return f"regexp_replace({markup}, {literal(_TAG)}, '')"


def _decode_entities(text: str) -> str:
    return f"replace(replace({text}, '&nbsp;', ' '), '&amp;', '&')"


def cell_text(cell: str) -> str:
    """Return a cell's text with tags stripped, entities decoded and whitespace normalized."""
    stripped = f"if(contains({cell}, '<'), {strip_tags(cell)}, {cell})"
    return f"trim(regexp_replace({_decode_entities(stripped)}, {literal(WHITE_SPACE_PATTERN + '+')}, ' '))"


def first_text(cell: str) -> str:
    """Extract a cell's first non-blank text node, which excludes footnotes after a `<br>`."""
    cleaned = trim_whitespace(
        _decode_entities(f"regexp_extract({cell}, {literal(_FIRST_TEXT)}, 1)")
    )
    return f"if({cell} RLIKE {literal(_PLAIN_NUMBER)}, {cell}, {cleaned})"
