"""A lenient HTML tree builder that inserts implied tags and omits non-rendered elements.

The element lists follow the parsing and rendering sections of the HTML standard. Only inline and
embedded styles are applied, not external stylesheets. Parsing takes linear time for any input.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from priceloom.llm.html_styles import StyleSheet

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
PREFORMATTED = frozenset("listing pre textarea xmp".split())
# Block elements with a vertical margin, followed by the set of all block elements.
MARGIN_BLOCKS = (
    HEADINGS | LISTS | set("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCKS = MARGIN_BLOCKS | set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form"
    " header hgroup legend li main nav search section summary".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = (_RAW_TEXT_TAGS - PREFORMATTED) | set(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_FOREIGN_TAGS = ("svg", "math")
_TABLE_SCOPE = ("table", "template")
_SCOPE = (*_TABLE_SCOPE, *CELLS, "button", "caption", "object")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*_SCOPE, *LISTS)),
    "a": (("a",), (*_SCOPE, *BLOCKS)),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("tr", "caption", "colgroup"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), (*_SCOPE, "dl"))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(CELLS, ((*CELLS, "caption", "colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUPS, ((*ROW_GROUPS, "tr", "caption", "colgroup"), _TABLE_SCOPE)
    ),
}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}

_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with its attributes, resolved ``style`` and children."""

    def __init__(
        self, tag: str, attributes: str = "", sheet: StyleSheet | None = None
    ) -> None:
        self.tag = tag
        self.attributes = _parse_attributes(attributes)
        self.style = sheet.style_of(tag, self.attributes) if sheet else {}
        self.children: list[Element | str] = []
        self.ended = False

    def is_displayed(self) -> bool:
        display = self.style.get("display")
        is_closed = self.tag == "dialog" and "open" not in self.attributes
        is_hidden = (
            display == "none" if display else is_closed or "hidden" in self.attributes
        )
        return not is_hidden and self.tag not in _NON_RENDERED_TAGS

    def number(self, attribute: str, default: int) -> int:
        match = re.match(r"\s*(-?[0-9]{1,9})", self.attributes.get(attribute, ""))
        return int(match[1]) if match else default


class _Tag(NamedTuple):
    name: str
    attributes: str
    is_end: bool


def build_tree(html: str) -> Element:
    """Parse a page and return its body element, containing only displayable content."""
    html = re.sub(r"\r\n?", "\n", html.removeprefix("\ufeff").replace("\0", ""))
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    tokens = list(_tokenize(html))
    builder = _TreeBuilder(_build_style_sheet(tokens))
    for token in tokens:
        if isinstance(token, str):
            builder.add_text(token)
        elif token.is_end:
            builder.end(token.name)
        else:
            builder.start(token.name, token.attributes)
    return builder.stack[0]


def _tokenize(html: str) -> Iterator[_Tag | str]:
    """Yield tag and text tokens. A raw text element's content follows its tag as one token."""
    position = foreign_depth = 0
    while markup := _MARKUP.search(html, position):
        yield unescape(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        is_end = bool(markup["slash"])
        # Valid head content is never displayed, and anything else in the head belongs to the body.
        if tag in ("", "html", "head", "body"):
            continue
        yield _Tag(tag, markup["attributes"], is_end)
        is_self_closing = markup["attributes"].endswith("/")
        if tag in _FOREIGN_TAGS and not is_self_closing:
            foreign_depth = max(foreign_depth + (-1 if is_end else 1), 0)
        elif (
            tag in _RAW_TEXT_TAGS
            and not is_end
            and not (foreign_depth and is_self_closing)
        ):
            end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.I | re.A).search(
                html, position
            )
            content = html[position : end_tag.start()]
            position = end_tag.start()
            yield unescape(content) if tag == "textarea" else content
    yield unescape(html[position:])


def _build_style_sheet(tokens: list[_Tag | str]) -> StyleSheet:
    """Merge all ``<style>`` elements outside templates into one page-wide stylesheet."""
    sheet, template_depth = StyleSheet(), 0
    for token, next_token in pairwise(tokens):
        if isinstance(token, str):
            continue
        if token.name == "template":
            template_depth = max(template_depth + (-1 if token.is_end else 1), 0)
        elif token.name == "style" and not token.is_end and not template_depth:
            sheet.add(next_token, _parse_attributes(token.attributes).get("media", ""))
    return sheet


def _parse_attributes(source: str) -> dict[str, str]:
    """Return the first value of each attribute, lowercased unless it is case-sensitive."""
    attributes: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        name, value = name.lower(), "".join(values)
        attributes.setdefault(
            name, value if name in ("class", "id", "type") else value.lower()
        )
    return attributes


class _TreeBuilder:
    """Build the tree using a stack of open elements and an index of stack depths by tag."""

    def __init__(self, sheet: StyleSheet) -> None:
        self.stack = [Element("body")]
        self._sheet = sheet
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        if parent.tag in PREFORMATTED and not parent.children:
            text = text.removeprefix("\n")
        if text:
            parent.children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PARTS and not self._innermost(_TABLE_SCOPE):
            self.add_text(" ")
            return
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag in CELLS and self._innermost(("tr",)) < self._innermost(_TABLE_SCOPE):
            self.start("tr")

        element = Element(tag, attributes, self._sheet)
        parent = self.stack[-1]
        if element.is_displayed():
            parent.children.append(element)
        self._depths[tag].append(len(self.stack))
        self.stack.append(element)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._innermost(_FOREIGN_TAGS)
        ):
            self._pop_to(len(self.stack) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "li":
            self._close(*_IMPLIED_END_TAGS[tag])
        elif tag in BLOCKS or tag in _SCOPE:
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE)
                and tag == "p"
            ):
                self.stack[-1].children.append(Element(tag))
        elif not self._close((tag,), (*_SCOPE, *BLOCKS)) and (
            depth := self._innermost((tag,))
        ):
            # An inline end tag cannot close a nested block, so defer it until that block closes.
            self.stack[depth].ended = True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self.stack) - 1
            and depth < self._innermost(scope_tags)
        ):
            return False
        self._pop_to(depth)
        return True

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].ended:
            self._depths[self.stack.pop().tag].pop()
