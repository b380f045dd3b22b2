"""SQL expressions to find and replace text spans. Offsets are 0-based code points, end exclusive.

None of them rescans the text per span, so they scale to long texts with many spans.
"""

from __future__ import annotations

from floorcast.functions.sql import literal

_SUM_BLOCK_SIZE = 64
_TEXT_BLOCK_SIZE = 1024


def let(body: str, **bindings: str) -> str:
    """Wrap `body` in let-bindings, each evaluated once. A binding may reference earlier ones."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def _slice_sum_expr(array_expr: str, offset: str, count: str) -> str:
    return f"aggregate(slice({array_expr}, {offset} + 1, {count}), 0, (sum_, next_) -> sum_ + next_)"


def find_matches(text: str, pattern: str, condition: str = "true") -> str:
    """Build an array of the leftmost non-overlapping matches, with `start`, `stop` and `value`.

    `condition` is a predicate on `value`; matches that fail it are dropped and not retried.
    Positions are prefix sums of match and gap lengths, using block totals to avoid recomputation.
    """
    index_in_block = f"at_ % {_SUM_BLOCK_SIZE}"
    prefix_sum = (
        f"{_slice_sum_expr('blocks_', '0', f'int(at_ DIV {_SUM_BLOCK_SIZE})')}"
        f" + {_slice_sum_expr('steps_', f'at_ - {index_in_block}', f'{index_in_block} + 1')}"
    )
    span = "named_struct('start', stop_ - length(value), 'stop', stop_, 'value', value)"
    span_or_null = f"if({condition}, {let(span, stop_=prefix_sum)}, NULL)"
    return let(
        f"array_compact(transform(found_, (value, at_) -> {span_or_null}))",
        found_=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
        gaps_=f"if(size(found_) > 0, split({text}, {literal(pattern)}), NULL)",
        steps_="transform(found_, (value, at_) -> length(gaps_[at_]) + length(value))",
        blocks_=f"transform(sequence(0, int(size(found_) DIV {_SUM_BLOCK_SIZE})),"
        f" at_ -> {_slice_sum_expr('steps_', f'at_ * {_SUM_BLOCK_SIZE}', str(_SUM_BLOCK_SIZE))})",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build an expression that replaces each span in `text`. `spans` must be sorted by `start`.

    `replacement` may reference `span`; `reached`, the position up to which the text has already
    been replaced (past the span's start if spans overlap); and `stop`, the end position covered by
    this replacement.
    """

    def substring_expr(start: str, stop: str) -> str:
        first_block = f"int({start} DIV {_TEXT_BLOCK_SIZE})"
        blocks = f"slice(blocks_, {first_block} + 1, int({stop} DIV {_TEXT_BLOCK_SIZE}) - {first_block} + 1)"
        substring = f"substr(concat_ws('', {blocks}), {start} % {_TEXT_BLOCK_SIZE} + 1, {stop} - {start})"
        return f"if({stop} > {start}, {substring}, '')"

    fragment = let(
        f"concat({substring_expr('reached', 'span.start')}, {replacement})",
        reached="coalesce(get(stops_, at_ - 1), 0)",
        stop="stops_[at_]",
    )
    suffix = f"substr({text}, array_max(stops_) + 1)"
    replaced_text = let(
        f"concat_ws('', transform({spans}, (span, at_) -> {fragment}), {suffix})",
        blocks_=f"regexp_extract_all({text}, '(?s).{{1,{_TEXT_BLOCK_SIZE}}}', 0)",
        stops_=f"sort_array({spans}.stop)",
    )
    return f"if(size({spans}) > 0, {replaced_text}, {text})"
