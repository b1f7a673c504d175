"""Extract the visible text of web pages, approximating browser layout.

Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by blank
lines. List items get a marker and indentation, table cells are aligned in columns, and preformatted
text keeps its whitespace. Boilerplate is not removed: menus and footers are visible and are kept.

The same rules apply at any nesting depth. A line that is too long for a table column is not
wrapped. It overflows, and the cells to its right move down a line while staying in their columns.
"""

import math
import re
import unicodedata
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from priceloom.llm.html_styles import BLOCK_DISPLAYS
from priceloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    MARGIN_BLOCKS,
    Element,
    build_tree,
)
from priceloom.llm.list_markers import TYPE_ATTRIBUTES, format_list_marker

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_PRESERVE_SPACES_MODES = ("pre", "pre-wrap", "break-spaces")
_PRESERVE_NEWLINES_MODES = (*_PRESERVE_SPACES_MODES, "pre-line")
_GUTTER = 2
# Longer lines are ignored when sizing a column, to avoid padding every other row to match.
_MAX_LINE_WIDTH = 120
# The HTML standard clamps ``colspan`` to this value.
_MAX_COLUMNS = 1000

# A layout generator yields nested layout generators. Each must be exhausted before it resumes.
_Layout = Iterator["_Layout"]


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the ``html`` column with its visible text in ``text``, without a shuffle.

    Null HTML returns null, and a page with no visible content returns an empty string. Malformed
    markup is repaired, never rejected. All rows and other columns are preserved, except that an
    existing ``text`` column is overwritten. Pages are never truncated, and empty input produces
    empty output.
    """

    @arrow_udf("string")
    def render_batch(sources: pa.Array) -> pa.Array:
        rendered = (
            render(source.as_py()) if source.is_valid else None for source in sources
        )
        return pa.array(rendered, pa.string())

    return pages.withColumn(text, render_batch(make_valid_utf8(html))).drop(
        *{html} - {text}
    )


def render(html: str) -> str:
    """Return the visible text of a single page."""
    flow = _TextFlow()
    stack = [_lay_out_children(build_tree(html), flow, _InheritedStyle())]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return "\n".join(flow.finish())


class _InheritedStyle(NamedTuple):
    """State inherited by child elements. ``numbers`` holds the list's next number and step."""

    visible: bool = True
    white_space: str = "normal"
    list_style: str = "disc"
    numbers: list[int] | None = None
    row_groups: list[list[list["_Cell"]]] | None = None


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: float
    right_aligned: bool


class _TextFlow:
    """Output line buffer that collapses adjacent margins and whitespace between words."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._margin = False
        self._lead = ""
        self._box_start = 0
        self._outer_boxes: list[tuple[int, int]] = []

    def add_text(self, text: str, white_space: str = "normal") -> None:
        if white_space in _PRESERVE_NEWLINES_MODES:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._add_to_line(line, white_space)
                self.end_line()
        self._add_to_line(text, white_space)

    def _add_to_line(self, text: str, white_space: str) -> None:
        if white_space not in _PRESERVE_SPACES_MODES:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        line = (
            "".join(self._pieces).replace("\xa0", " ").replace("\xad", "").rstrip(" ")
        )
        self._pieces = []
        if line:
            self.add_lines([line])
        elif len(self.lines) > self._box_start:
            self.lines.append("")
            self._margin = False

    def end_block(self, has_margin: bool) -> None:
        if self._pieces:
            self.end_line()
        self._margin |= has_margin and len(self.lines) > self._box_start

    def add_lines(self, lines: list[str]) -> None:
        """Append already rendered lines. The first line must not be blank."""
        if not lines:
            return
        if self._margin and self.lines[-1]:
            self.lines.append("")
        self.lines.append(self._lead + lines[0])
        self._margin, self._lead = False, " " * len(self._lead)
        rest = lines[1:]
        self.lines.extend(
            (line and self._lead + line for line in rest) if self._lead else rest
        )

    def open_box(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines to match."""
        self._outer_boxes.append((len(self._lead), self._box_start))
        self._lead, self._box_start = self._lead + marker, len(self.lines)

    def close_box(self) -> None:
        self.finish()
        indent_width, self._box_start = self._outer_boxes.pop()
        self._lead = self._lead[:indent_width]

    def finish(self) -> list[str]:
        """Trim the innermost box's trailing blank lines and margin, then return all lines."""
        self.end_block(False)
        if len(self.lines) > self._box_start:
            self._margin = False
            while not self.lines[-1]:
                self.lines.pop()
        return self.lines


def _lay_out_children(
    element: Element, flow: _TextFlow, inherited: _InheritedStyle
) -> _Layout:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        children = _find_children_by_tag(element, "summary")[:1]
    for child in children:
        if not isinstance(child, str):
            yield _lay_out(child, flow, _inherit_style(child, inherited))
        elif inherited.visible:
            flow.add_text(child, inherited.white_space)
        else:
            flow.add_text(" ")


def _find_children_by_tag(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _inherit_style(element: Element, inherited: _InheritedStyle) -> _InheritedStyle:
    if (visibility := element.style.get("visibility")) in (
        "visible",
        "hidden",
        "collapse",
    ):
        inherited = inherited._replace(visible=visibility == "visible")
    if mode := element.style.get(
        "white-space", "pre" if element.tag in PREFORMATTED else ""
    ):
        inherited = inherited._replace(white_space=mode)
    return inherited


def _get_list_style(element: Element, default: str) -> str:
    attribute_style = TYPE_ATTRIBUTES.get(element.attributes.get("type", ""), default)
    return element.style.get("list-style-type", attribute_style)


def _lay_out(element: Element, flow: _TextFlow, inherited: _InheritedStyle) -> _Layout:
    tag = element.tag
    display = element.style.get("display")
    row_groups = inherited.row_groups
    is_block = (
        display in BLOCK_DISPLAYS if display else tag in BLOCKS or tag == "option"
    )
    has_margin = tag in MARGIN_BLOCKS and not (tag in LISTS and inherited.numbers)
    if tag == "br":
        flow.end_line()
    elif tag in ROW_GROUPS and row_groups:
        row_groups.append([])
        yield _lay_out_children(element, flow, inherited)
        row_groups.append([])
    elif tag == "tr" and row_groups:
        row_groups[-1].append([])
        yield _lay_out_children(element, flow, inherited)
    elif tag in CELLS and row_groups and row_groups[-1]:
        cell_flow = _TextFlow()
        yield _lay_out_children(element, cell_flow, inherited._replace(row_groups=None))
        row_groups[-1][-1].append(_build_cell(element, cell_flow.finish()))
    elif is_block or tag == "table":
        flow.end_block(has_margin)
        yield _lay_out_block(element, flow, inherited)
        flow.end_block(has_margin)
    else:
        yield _lay_out_children(element, flow, inherited)
        if display == "table-cell":
            flow.add_text(" ")


def _lay_out_block(
    element: Element, flow: _TextFlow, inherited: _InheritedStyle
) -> _Layout:
    if element.tag == "table":
        # The caption and any other content outside the cells are rendered before the grid.
        row_groups: list[list[list[_Cell]]] = [[]]
        yield _lay_out_children(
            element, flow, inherited._replace(row_groups=row_groups)
        )
        flow.end_block(False)
        flow.add_lines(
            _render_grid([row for rows in row_groups for row in _place_cells(rows)])
        )
    elif element.tag in LISTS:
        step = -1 if "reversed" in element.attributes else 1
        start = element.number(
            "start", 1 if step > 0 else len(_find_children_by_tag(element, "li"))
        )
        list_style = _get_list_style(
            element, "decimal" if element.tag == "ol" else "disc"
        )
        child_style = inherited._replace(list_style=list_style, numbers=[start, step])
        yield _lay_out_children(element, flow, child_style)
    elif element.tag in ("li", "blockquote", "dd"):
        flow.open_box(_next_marker(element, inherited) if element.tag == "li" else "  ")
        yield _lay_out_children(element, flow, inherited)
        flow.close_box()
    else:
        yield _lay_out_children(element, flow, inherited)


def _next_marker(item: Element, inherited: _InheritedStyle) -> str:
    counter = inherited.numbers or [1, 1]
    number = item.number("value", counter[0])
    counter[0] = number + counter[1]
    return format_list_marker(_get_list_style(item, inherited.list_style), number)


def _build_cell(element: Element, lines: list[str]) -> _Cell:
    """Build a table cell. A ``rowspan`` of 0 extends to the end of the row group."""
    colspan = min(max(element.number("colspan", 1), 1), _MAX_COLUMNS)
    rowspan = max(element.number("rowspan", 1) or math.inf, 1)
    alignment = element.style.get("text-align", element.attributes.get("align"))
    return _Cell(lines, colspan, rowspan, right_aligned=alignment == "right")


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )


def _place_cells(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """Yield each row's cells with their start columns, skipping columns taken by a rowspan."""
    active_spans: list[tuple[int, int, float]] = []
    for row_index, row in enumerate(rows):
        if not row:
            continue
        active_spans = sorted(span for span in active_spans if span[-1] > row_index)
        pending_spans = deque(active_spans)
        placed_cells = []
        column = 0
        for cell in row:
            while pending_spans and pending_spans[0][0] <= column:
                column = max(column, pending_spans.popleft()[1])
            if cell.lines:
                placed_cells.append((column, cell))
            if cell.rows > 1:
                active_spans.append(
                    (column, column + cell.columns, row_index + cell.rows)
                )
            column += cell.columns
        yield placed_cells


def _compute_column_offsets(cells: list[tuple[int, _Cell]]) -> dict[int, int]:
    """Return the character offset of each column boundary at which a cell starts or ends."""
    spans_by_end: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for column, cell in cells:
        widths = (
            width
            for width in map(_display_width, cell.lines)
            if width <= _MAX_LINE_WIDTH
        )
        spans_by_end[column + cell.columns].append(
            (column, max(widths, default=0) + _GUTTER)
        )
    offsets, offset = {}, 0
    for edge in sorted({*spans_by_end, *(column for column, _ in cells)}):
        offsets[edge] = offset = max(
            [offset, *(offsets[start] + width for start, width in spans_by_end[edge])]
        )
    return offsets


def _render_grid(grid: list[list[tuple[int, _Cell]]]) -> list[str]:
    cells = list(chain.from_iterable(grid))
    if all(column == cells[0][0] and not cell.right_aligned for column, cell in cells):
        return list(chain.from_iterable(cell.lines for _, cell in cells))
    offsets = _compute_column_offsets(cells)
    lines = []
    for row in grid:
        line_index = 0
        while row := [
            (column, cell) for column, cell in row if line_index < len(cell.lines)
        ]:
            segments, cursor = [], 0
            for column, cell in row:
                if not (line := cell.lines[line_index]):
                    continue
                start = offsets[column]
                width = _display_width(line)
                if cell.right_aligned:
                    start = max(start, offsets[column + cell.columns] - _GUTTER - width)
                if segments and start < cursor + _GUTTER:
                    lines.append("".join(segments))
                    segments, cursor = [], 0
                segments.append(" " * (start - cursor) + line)
                cursor = start + width
            lines.append("".join(segments))
            line_index += 1
    return lines
