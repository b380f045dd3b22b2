"""Markers that delimit conversation turns, and escaping that keeps them unambiguous."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc

# Opening and closing markers for each standard role.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


def _can_overlap(first: str, second: str) -> bool:
    """Check whether an occurrence of `second` can start inside an occurrence of `first`."""
    suffixes = (first[start:] for start in range(first == second, len(first)))
    return any(
        suffix.startswith(second) or second.startswith(suffix) for suffix in suffixes
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format: `begin`, then each turn's text wrapped in its role's markers.

    A turn with a custom role is rendered as `naming`, the role name, and the text wrapped in
    `other_markers`. The loss covers the texts of `learned_roles` and, if `learn_closing` is set,
    their closing markers, so that the model learns when to stop. `foreign` lists additional strings
    to escape, such as the tokenizer's own special tokens.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    naming: str = "[ROLE]"
    other_markers: tuple[str, str] = ("[TEXT]", "[/TEXT]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = True
    foreign: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        start_markers = [self.begin, self.naming, *self.openings]
        if len(set(start_markers)) < len(start_markers) or set(start_markers) & set(
            self.closings
        ):
            raise ValueError("only closing markers may be shared")
        controls = {*self.markers, *self.foreign}
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        if any(_can_overlap(*pair) for pair in product(controls, repeat=2)):
            raise ValueError(
                "control strings that can overlap cannot be escaped reversibly"
            )

    @property
    def openings(self) -> list[str]:
        """The opening marker for each of `roles`, followed by the one for custom roles."""
        return [opening for opening, _ in (*self.roles.values(), self.other_markers)]

    @property
    def closings(self) -> list[str]:
        return [closing for _, closing in (*self.roles.values(), self.other_markers)]

    @property
    def markers(self) -> list[str]:
        """All distinct markers, in the order they are appended to the tokenizer's vocabulary."""
        return list(
            dict.fromkeys([self.begin, self.naming, *self.openings, *self.closings])
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        r"""Insert a backslash after each control string's first character: `</s>` becomes `<\/s>`.

        Control strings that are already escaped get one more backslash. Other text is unchanged.
        """
        return self._replace(texts, "", r"\1\\\2")

    def unescape(self, texts: pa.Array) -> pa.Array:
        """Undo `escape`."""
        return self._replace(texts, r"\\", r"\1\2")

    def _replace(
        self, texts: pa.Array, strip_pattern: str, replacement: str
    ) -> pa.Array:
        suffixes_by_char = defaultdict(list)
        for control in (*self.markers, *self.foreign):
            suffixes_by_char[re.escape(control[0])].append(re.escape(control[1:]))
        for first_char, suffixes in suffixes_by_char.items():
            pattern = rf"({first_char}){strip_pattern}(\\*(?:{'|'.join(suffixes)}))"
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts
