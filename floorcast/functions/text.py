"""Unicode-aware trimming and null marker handling."""

from floorcast.functions.sql import literal, is_in

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"

# Case-sensitive strings that the sources use for missing values.
NULL_MARKERS = (
    "nan",
    "none",
    "n/a",
    "<na>",
    "nat",
    "null",
    "NaN",
    "None",
    "N/A",
    "NULL",
    "-",
    " ",
    "",
)


def trim_whitespace(text: str) -> str:
    """Trim all Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str) -> str:
    """Convert exact null markers to null and trim other strings, so ' nan ' becomes 'nan'."""
    return f"if({is_in(text, NULL_MARKERS)}, NULL, {trim_whitespace(text)})"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A{WHITE_SPACE_PATTERN}*+{pattern}{WHITE_SPACE_PATTERN}*+\z")


def extract_full_match(text: str, pattern: str) -> str:
    """Extract group 1 if the pattern matches the entire trimmed text; otherwise return ''."""
    return f"regexp_extract({text}, {_anchor_pattern(pattern)}, 1)"


def whole_match_or_null(text: str, pattern: str) -> str:
    """Like `extract_full_match`, but return null if there is no match.

    Use this before `try_cast`, which throws and catches an exception for every empty string.
    """
    return f"get(regexp_extract_all({text}, {_anchor_pattern(pattern)}, 1), 0)"
