"""Parse and resolve the subset of CSS that controls text visibility and line breaking.

A rule is applied only if its selector is *simple*: a tag, a *qualifier* (``.class``, ``#id`` or
``[attribute]``), or one of each. These rules are resolved by dictionary lookup rather than selector
matching, so run time stays linear regardless of how many rules a page has. All other rules, with
combinators, pseudo-classes or a condition such as ``@media``, are handled conservatively: they
never hide anything, and if one might reveal text that the stylesheet otherwise hides, the text is
kept.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

from priceloom.llm.list_markers import LIST_STYLES

BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)

# Properties used for layout, with their supported values. Other declarations are ignored.
_SUPPORTED_VALUES = {
    "display": BLOCK_DISPLAYS
    | set(
        "contents inline inline-block inline-flex inline-grid none table-cell".split()
    ),
    "visibility": {"visible", "hidden", "collapse"},
    "white-space": {"normal", "nowrap", "pre", "pre-line", "pre-wrap", "break-spaces"},
    "text-align": {"left", "center", "right", "justify"},
    "list-style-type": LIST_STYLES,
}
_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_INLINE_SPECIFICITY = 1000

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z) | "(?:[^"\\\n]|\\.)*+"? | '(?:[^'\\\n]|\\.)*+'? | <!-- | -->""",
    re.DOTALL | re.VERBOSE,
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+|\*)([.#][\w-]++|\[[\w-]++\])?")
_SELECTOR_ARGUMENTS = re.compile(r"\([^()]*+\)|\[(?![\w-]++\])[^\[\]]*+\]")
_PSEUDO_ELEMENT = re.compile(
    r"::|:(?:before|after|first-line|first-letter)\b", re.IGNORECASE
)
_SCREEN_MEDIA_QUERY = re.compile(
    r"\s*+@media\s*+(?:all|(?:only\s++)?screen)?\s*+", re.IGNORECASE
)

# A (tag, qualifier) pair. An empty component matches every element.
_Selector = tuple[str, str]


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence: the greater one takes priority."""

    important: bool
    specificity: int
    position: int
    value: str


class StyleSheet:
    """The combined rules from all ``style`` elements of a page."""

    def __init__(self) -> None:
        self._rules: dict[_Selector, dict[str, _Declaration]] = defaultdict(dict)
        self._maybe_shown: set[tuple[_Selector, str]] = set()
        self._position = 0

    def add(self, css: str, media: str = "") -> None:
        """Parse a stylesheet targeting ``media`` and add its rules, ignoring unsupported syntax."""
        # Stack of open blocks, as (prelude, whether rules inside the block apply unconditionally).
        blocks = [("@media", bool(_SCREEN_MEDIA_QUERY.fullmatch(f"@media {media}")))]
        for content, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
            if brace == "{":
                prelude = content.rpartition(";")[2].strip()
                blocks.append(
                    (
                        prelude,
                        blocks[-1][1] and bool(_SCREEN_MEDIA_QUERY.fullmatch(prelude)),
                    )
                )
            elif len(blocks) > 1:
                prelude, _ = blocks.pop()
                if not prelude.startswith("@"):
                    self._add_rule(prelude, content, certain=blocks[-1][1])

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded values, including inline styles but not inherited ones."""
        cascaded: dict[str, _Declaration] = {}
        if self._rules:
            selectors = _get_matching_selectors(tag, attributes)
            for selector in selectors:
                _apply_cascade(cascaded, self._rules.get(selector, {}))
            for name, values in _HIDDEN_VALUES.items():
                is_hidden = name in cascaded and cascaded[name].value in values
                if is_hidden and any(
                    (selector, name) in self._maybe_shown for selector in selectors
                ):
                    del cascaded[name]
        if inline_style := attributes.get("style"):
            _apply_cascade(
                cascaded, _parse_declarations(_COMMENT_OR_STRING.sub("", inline_style))
            )
        return {name: decl.value for name, decl in cascaded.items() if decl.value}

    def _add_rule(self, selectors: str, body: str, certain: bool) -> None:
        if not (declarations := _parse_declarations(body)):
            return
        self._position += 1
        visible_props = [
            n
            for n in _HIDDEN_VALUES
            if n in declarations and declarations[n].value not in _HIDDEN_VALUES[n]
        ]
        selectors = _SELECTOR_ARGUMENTS.sub(":", selectors)
        # A comma inside nested parentheses is not a selector separator.
        certain = certain and "(" not in selectors
        for selector in filter(None, map(str.strip, selectors.split(","))):
            if certain and (simple_match := _SIMPLE_SELECTOR.fullmatch(selector)):
                tag = simple_match[1].lower().strip("*")
                qualifier = simple_match[2] or ""
                specificity = bool(tag) + (
                    100 if qualifier.startswith("#") else 10 * bool(qualifier)
                )
                precedence = {"specificity": specificity, "position": self._position}
                ranked = {
                    name: decl._replace(**precedence)
                    for name, decl in declarations.items()
                }
                _apply_cascade(self._rules[tag, qualifier], ranked)
            elif not _PSEUDO_ELEMENT.search(selector):
                self._maybe_shown.update(
                    (_generalize_selector(selector), name) for name in visible_props
                )


def _parse_declarations(body: str) -> dict[str, _Declaration]:
    """Parse a declaration block, assigning inline specificity.

    An unsupported value becomes an empty string, which stands for the property's default.
    """
    declarations: dict[str, _Declaration] = {}
    for position, raw_decl in enumerate(body.lower().split(";")):
        name, _, raw_value = (part.strip() for part in raw_decl.partition(":"))
        value, important, _ = (part.strip() for part in raw_value.partition("!"))
        if name == "list-style":
            name = "list-style-type"
            value = next((word for word in value.split() if word in LIST_STYLES), "")
        if name in _SUPPORTED_VALUES:
            value = value if value in _SUPPORTED_VALUES[name] else ""
            decl = _Declaration(bool(important), _INLINE_SPECIFICITY, position, value)
            _apply_cascade(declarations, {name: decl})
    return declarations


def _apply_cascade(
    cascaded: dict[str, _Declaration], declarations: Mapping[str, _Declaration]
) -> None:
    for name, decl in declarations.items():
        cascaded[name] = max(cascaded.get(name, decl), decl)


def _get_matching_selectors(tag: str, attributes: Mapping[str, str]) -> list[_Selector]:
    """Return all simple selectors that match an element."""
    qualifiers = ["", *(f"[{name}]" for name in attributes)]
    qualifiers += (f".{name}" for name in attributes.get("class", "").split())
    if "id" in attributes:
        qualifiers.append(f"#{attributes['id']}")
    return list(product(("", tag), qualifiers))


def _generalize_selector(selector: str) -> _Selector:
    """Return a simple selector that matches a superset of the elements ``selector`` matches."""
    if re.search(r"[\\()]", selector):
        return "", ""
    subject = re.split(r"[:\[]", re.split(r"[\s>+~&*]", selector)[-1])[0]
    qualifiers = re.findall(r"[.#][\w-]++", subject)
    return ("", qualifiers[-1]) if qualifiers else (subject.lower(), "")
