"""Expressions for Gregorian and Republic of China (ROC) dates and calendar periods."""

from floorcast.functions.text import extract_full_match

ROC_YEAR_OFFSET = 1911

_OPTIONAL_TIME = "(?: (?s:.*))?"
_ROC_DATE = "([0-9]++/[0-9]++/[0-9]++)"
_GREGORIAN_DATE = r"((?!0000)[0-9]{4}([/-])[0-9]{2}\2[0-9]{2})"

PERIOD_UNITS = ("year", "quarter", "month")


def roc_to_gregorian_year(digits: str) -> str:
    """Convert an ROC year string to a Gregorian year."""
    return f"try_add(try_cast({digits} AS int), {ROC_YEAR_OFFSET})"


def roc_date(text: str) -> str:
    """Parse an ROC date such as '113/02/29', ignoring any time; return null if invalid."""
    digits = extract_full_match(text, _ROC_DATE + _OPTIONAL_TIME)
    year = roc_to_gregorian_year(f"substring_index({digits}, '/', 1)")
    month = (
        f"try_cast(substring_index(substring_index({digits}, '/', 2), '/', -1) AS int)"
    )
    day = f"try_cast(substring_index({digits}, '/', -1) AS int)"
    four_digit_year = f"if({year} <= 9999, {year}, NULL)"
    return f"date(try_make_timestamp_ntz({four_digit_year}, {month}, {day}, 0, 0, 0))"


def gregorian_date(text: str) -> str:
    """Parse a yyyy/mm/dd or yyyy-mm-dd date, ignoring any time; return null if invalid."""
    digits = extract_full_match(text, _GREGORIAN_DATE + _OPTIONAL_TIME)
    return f"try_cast(replace({digits}, '/', '-') AS date)"


def month_start(day: str, months_back: str | int = 0) -> str:
    """Return the first day of the month `months_back` months before `day`."""
    return f"add_months(trunc({day}, 'month'), -({months_back}))"


def month_number(day: str) -> str:
    """Return the months elapsed since the start of year 0, so consecutive months differ by one."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def period_label(day: str, unit: str) -> str:
    """Format a date as its year ('2024'), quarter ('2024Q1') or month ('2024-03')."""
    year = f"lpad(year({day}), 4, '0')"
    return {
        "year": year,
        "quarter": f"concat({year}, 'Q', quarter({day}))",
        "month": f"concat({year}, '-', lpad(month({day}), 2, '0'))",
    }[unit]
