"""SQL expressions that find e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

from floorcast.llm.spans import let, find_matches

SPANS_TYPE = (
    "array<struct<start: int, rank: int, stop: int, kind: string, value: string>>"
)

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = (
    "int(substr(if(place_ % 2 = 1, '0123456789', '0246813579'), digit_ + 1, 1))"
)
_LUHN_SUM = (
    "aggregate(sequence(1, length(digits_)), 0, (sum_, place_) ->"
    f" sum_ + {let(_LUHN_TERM, digit_='int(substr(digits_, -place_, 1))')})"
)


class IdentifierKind(NamedTuple):
    """A regex, plus SQL expressions that validate and canonicalise each matched `value`."""

    pattern: str
    valid: str
    canonical: str


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# on long runs of letters or digits, and avoid stack overflows.
IDENTIFIER_KINDS = {
    "email": IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "lower(value)",
    ),
    "ip": IdentifierKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part_ -> double(part_) <= 255)",
        "value",
    ),
    "card": IdentifierKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        let(
            f"if(length(digits_) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)",
            digits_=_DIGITS,
        ),
        _DIGITS,
    ),
    "phone": IdentifierKind(
        r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} RLIKE '^.{{9,15}}$'", _DIGITS
    ),
}
_UNBROKEN_CARD = (
    r"(?<![0-9])(?:(?<=[0-9][\x20-])[0-9]{12,}+|[0-9]{12,}+(?=[\x20-][0-9]))"
)


def matches_to_spans(matches: str, kind: str, value: str = "value") -> str:
    """Convert `find_matches` output to `SPANS_TYPE`.

    The resulting spans sort by start position, then in `IDENTIFIER_KINDS` order.
    """
    rank = [*IDENTIFIER_KINDS, kind].index(kind)
    fields = (
        f"hit_.start, {rank}, hit_.stop, '{kind}', {let(value, value='hit_.value')}"
    )
    return f"cast(transform({matches}, hit_ -> struct({fields})) AS {SPANS_TYPE})"


def may_contain_identifier(text: str) -> str:
    """Build a cheap prefilter predicate that is true for every text containing an identifier."""
    return f"((contains({text}, '@') OR {text} RLIKE '[0-9][ ().0-9-]{{6}}') IS TRUE)"


def find_identifiers(text: str) -> str:
    """Build an expression for the sorted identifier spans in `text`, typed as `SPANS_TYPE`.

    Null text yields an empty array. Spans of different kinds may overlap.

    A card number next to other digits becomes part of a longer match, which then fails validation.
    If it is written without separators it is still detected, as a span of kind `number`.
    """
    matches = {
        name: find_matches(text, kind.pattern, kind.valid)
        for name, kind in IDENTIFIER_KINDS.items()
    }
    spans = [
        matches_to_spans(matches[name], name, kind.canonical)
        for name, kind in IDENTIFIER_KINDS.items()
    ]
    unbroken_cards = find_matches(text, _UNBROKEN_CARD, IDENTIFIER_KINDS["card"].valid)
    spans.append(
        matches_to_spans(f"array_except({unbroken_cards}, {matches['card']})", "number")
    )
    sorted_spans = f"sort_array(concat({', '.join(spans)}))"
    return f"if({may_contain_identifier(text)}, {sorted_spans}, cast(array() AS {SPANS_TYPE}))"
