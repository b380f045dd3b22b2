"""Number parsing and floating-point arithmetic used in feature definitions."""

from floorcast.functions.sql import literal
from floorcast.functions.text import extract_full_match, whole_match_or_null

INFINITY = "double('inf')"

_PLAIN_DECIMAL = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))"
_INTEGRAL_DECIMAL = r"([+-]?(?:[0-9]++(?:\.0*+)?|\.0++))"
_NON_AMOUNT_CHARS = r"[^0-9.\\-]"

# List the digits explicitly: Java matches listed characters with a single table lookup, but tests
# a range and the remaining characters sequentially.
_PLAIN_DIGITS = r"\A[0123456789.]+\z"


def plain_decimal(text: str) -> str:
    """Parse digits with an optional sign, decimal point and commas as a double.

    Return null for anything else, such as '1e3', '1d' or a number with a unit suffix.
    """
    without_commas = f"replace({text}, ',')"
    digits = whole_match_or_null(without_commas, _PLAIN_DECIMAL)
    return f"try_cast(if({without_commas} RLIKE {literal(_PLAIN_DIGITS)}, {without_commas}, {digits}) AS double)"


def whole_number(text: str) -> str:
    """Parse an integral decimal string as a bigint: '50.0' becomes 50 and '1.5' becomes null."""
    digits = extract_full_match(f"replace({text}, ',')", _INTEGRAL_DECIMAL)
    return f"try_cast(try_cast({digits} AS decimal(38, 0)) AS bigint)"


def accounting_number(text: str) -> str:
    """Parse trimmed accounting notation as a double: '(1,234)' is -1234 and '$ 5.5' is 5.5."""
    digits = f"regexp_replace({text}, {literal(_NON_AMOUNT_CHARS)}, '')"
    return f"(if({text} LIKE '(%)', -1, 1) * try_cast({digits} AS double))"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return f"(abs({value}) < {INFINITY})"


def finite(value: str) -> str:
    """Cast the value to double, returning null if it is infinite or NaN."""
    return f"nanvl(double({value}) + 0 * double({value}), NULL)"


def rounded(value: str, digits: int = 3) -> str:
    """Round half to even at `digits` decimal places by scaling in double precision.

    Spark's `round` and `bround` convert via a decimal string, so they break ties differently.
    """
    scale = 10**digits
    return f"(rint(({value}) * {scale}) / {scale})" if digits else f"rint({value})"


def divide(numerator: str, denominator: str) -> str:
    """Divide, returning infinity with the sign of x for x/0 and null for undefined results."""
    quotient = (
        f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, "
        f"try_divide({numerator}, {denominator}))"
    )
    return nan_to_null(quotient)


def growth(current: str, prior: str) -> str:
    """Return the change relative to `abs(prior)`, or 0 if `prior` is 0 or null."""
    change = nan_to_null(f"try_divide({current} - {prior}, abs({prior}))")
    return f"if({prior} != 0, {change}, 0D)"


def clipped(value: str, bound: float) -> str:
    """Clip a value to [-bound, bound]. Unlike `least`, this preserves nulls."""
    limit = literal(float(bound))
    return f"if(abs({value}) > {limit}, signum({value}) * {limit}, {value})"
