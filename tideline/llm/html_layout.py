"""Render an HTML element tree as plain text with block spacing, list markers and aligned table cells."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from tideline.llm import html_visibility as visibility
from tideline.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    ROW_GROUPS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

# Default browser layout for each tag.
LISTS = frozenset({"dir", "menu", "ol", "ul"})
PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LISTS
    | PREFORMATTED
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"legend", "option"}
INDENTED = frozenset({"blockquote", "dd"})
BOXED = frozenset({"button", "input", "text"})
ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}

# The CSS list-style-type for each list ``type`` attribute, and Roman numerals in descending order.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = dict(
    zip(
        "m cm d cd c xc l xl x ix v iv i".split(),
        [1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1],
    )
)

# These limits only cap whitespace. Text that exceeds them is still written, with less padding.
MAX_INDENTS = 16
MAX_TABLE_DEPTH = 8
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64
COLUMN_GAP = 2

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def render(page: str) -> str:
    """Return all visible text of an HTML page, preserving its layout."""
    body, css_sources = parse(page)
    buffer = _TextBuffer()
    stylesheet = visibility.Stylesheet(css_sources)
    stack = [_layout_children(body, _LayoutContext(buffer))]
    while stack:
        element, context = next(stack[-1], (None, None))
        if element is None:
            stack.pop()
            continue
        style, matches = stylesheet.of(element, context.matches)
        if not visibility.is_subtree_hidden(element, style):
            child_context = (
                context
                if matches == context.matches
                else context._replace(matches=matches)
            )
            stack.append(_layout_element(element, style, child_context))
    return "\n".join(buffer.lines())


class _TextBuffer:
    """Output buffer that defers line breaks and spaces until text follows, so adjacent ones collapse."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._indents: list[str] = []
        self._breaks, self._space = 0, False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                self._breaks += bool(index)
                self._emit(line)
        else:
            text = _SPACES.sub(" ", text)
            self._space |= text.startswith(" ")
            self._emit(text.strip(" "))
            self._space |= text.endswith(" ")

    def part(self, min_breaks: int) -> None:
        self._breaks = max(self._breaks, min_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def indent(self, marker: str) -> None:
        """Prefix the next line with ``marker`` and indent subsequent lines by its length."""
        self._indents.append(marker)

    def dedent(self) -> None:
        self._indents.pop()

    def lines(self) -> list[str]:
        text = "\n".join(
            line.rstrip(" ") for line in "".join(self._parts).split("\n")
        ).strip("\n")
        return text.split("\n") if text else []

    def _emit(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._parts:
            active_indents = self._indents[-MAX_INDENTS:]
            self._parts += ["\n" * self._breaks if self._parts else "", *active_indents]
            self._indents[-MAX_INDENTS:] = [
                " " * len(marker) for marker in active_indents
            ]
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._breaks, self._space = 0, False


@dataclass
class _ListNumbering:
    """List counter state: the CSS list-style-type (``kind``), the next number and the increment."""

    kind: str = "disc"
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element, style: dict[str, str]) -> _ListNumbering:
        default_kind = (
            LIST_TYPES.get(element.attributes.get("type"), "decimal")
            if element.tag == "ol"
            else "disc"
        )
        kind = style.get("list-style-type", default_kind)
        if "reversed" not in element.attributes:
            return cls(kind, _parse_int_attribute(element, "start", 1))
        item_count = sum(
            getattr(child, "tag", "") == "li" for child in element.children
        )
        return cls(kind, _parse_int_attribute(element, "start", item_count), -1)

    def marker(self, item: Element, style: dict[str, str]) -> str:
        kind = style.get("list-style-type", self.kind)
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        if not kind.startswith(("decimal", "lower-", "upper-")):
            return "" if kind == "none" else "* "
        numeral = _format_list_number(number, kind.rpartition("-")[2])
        return f"{numeral.upper() if kind.startswith('upper-') else numeral}. "


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]
    align: str


@dataclass
class _Table:
    depth: int
    rows: list[list[_Cell]] = field(default_factory=list)
    taken_until: Counter = field(default_factory=Counter)

    def add(self, cell: Element, lines: list[str], align: str) -> None:
        """Append a cell to the current row, skipping columns occupied by a rowspan from an earlier row."""
        row = self.rows[-1]
        start_column = row[-1].end if row else 0
        while self.taken_until[start_column] >= len(self.rows):
            start_column += 1
        end_column = min(
            start_column + max(_parse_int_attribute(cell, "colspan", 1), 1),
            MAX_ALIGNED_COLUMNS,
        )
        for column in range(start_column, end_column):
            self.taken_until[column] = (
                len(self.rows) + _parse_int_attribute(cell, "rowspan", 1) - 1
            )
        row.append(_Cell(start_column, end_column, lines, align))

    def lines(self) -> Iterator[str]:
        widths = [0] * MAX_ALIGNED_COLUMNS
        non_empty_cells = [
            cell
            for row in self.rows
            for cell in row
            if cell.lines and cell.first < cell.end
        ]
        for cell in sorted(non_empty_cells, key=lambda cell: cell.end - cell.first):
            required_width = (
                min(max(map(_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            widths[cell.end - 1] += max(
                required_width - sum(widths[cell.first : cell.end]), 0
            )
        offsets = [0, *accumulate(widths)]
        for row in self.rows:
            height = max((len(cell.lines) for cell in row), default=0)
            line_parts = [[] for _ in range(height)]
            line_widths = [0] * height
            for cell in row:
                for index, text in enumerate(cell.lines):
                    free_width = max(
                        offsets[cell.end]
                        - offsets[cell.first]
                        - COLUMN_GAP
                        - _width(text),
                        0,
                    )
                    start = offsets[cell.first] + {
                        "right": free_width,
                        "center": free_width // 2,
                    }.get(cell.align, 0)
                    padding = max(
                        start - line_widths[index],
                        COLUMN_GAP if line_parts[index] else 0,
                    )
                    line_parts[index] += [" " * padding, text]
                    line_widths[index] += padding + _width(text)
            yield from map("".join, line_parts)


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    flow: _TextBuffer
    preformatted: bool = False
    concealed: bool = False
    sizeless: bool = False
    numbering: _ListNumbering | None = None
    table: _Table | None = None
    matches: visibility.SelectorMatches = visibility.SelectorMatches()


LayoutSteps = Iterator[tuple[Element, _LayoutContext]]


def _layout_element(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> LayoutSteps:
    """Lay out one element, yielding each child element for the caller to lay out before resuming."""
    tag = element.tag
    buffer = context.flow
    table = context.table
    if style or tag in PREFORMATTED:
        white_space = style.get(
            "white-space",
            "pre" if tag in PREFORMATTED or context.preformatted else "normal",
        )
        context = context._replace(
            preformatted=white_space.startswith(("pre", "break-spaces")),
            concealed=visibility.is_visibility_hidden(style, context.concealed),
            sizeless=visibility.has_zero_font_size(style, context.sizeless),
        )
    num_breaks = _breaks(
        tag, style.get("display", ""), in_list=context.numbering is not None
    )
    buffer.part(num_breaks)
    if tag == "br":
        buffer.new_line()
    elif tag in LISTS:
        yield from _layout_children(
            element, context._replace(numbering=_ListNumbering.of(element, style))
        )
    elif tag == "li" or tag in INDENTED:
        buffer.indent(
            (context.numbering or _ListNumbering()).marker(element, style)
            if tag == "li"
            else "  "
        )
        yield from _layout_children(element, context)
        buffer.dedent()
    elif tag == "table":
        # The caption and any text outside the cells are written immediately, so they precede the rows.
        table = _Table(table.depth + 1 if table else 1)
        yield from _layout_children(element, context._replace(table=table))
        buffer.part(1)
        buffer.write("\n".join(table.lines()), preformatted=True)
    elif tag in CELLS and table.depth <= MAX_TABLE_DEPTH:
        cell_context = context._replace(flow=_TextBuffer(), numbering=None)
        yield from _layout_children(element, cell_context)
        table.add(
            element,
            cell_context.flow.lines(),
            style.get("text-align", element.attributes.get("align", "").lower()),
        )
    else:
        if tag == "tr":
            table.rows.append([])
        elif tag in ROW_GROUPS:
            table.taken_until.clear()
        yield from _layout_children(element, context)
    buffer.part(num_breaks)


def _layout_children(element: Element, context: _LayoutContext) -> LayoutSteps:
    children = visibility.get_visible_children(element)
    if element.tag in BOXED:
        children = [" ", *children, " "]
    elif element.tag == "table":
        children = sorted(
            children,
            key=lambda child: ROW_GROUP_ORDER.get(getattr(child, "tag", ""), 0),
        )
    for index, child in enumerate(children):
        if isinstance(child, Element):
            yield child, context
        elif not context.concealed and not context.sizeless:
            starts_pre_block = not index and element.tag in PREFORMATTED
            context.flow.write(
                child.removeprefix("\n") if starts_pre_block else child,
                context.preformatted,
            )


def _breaks(tag: str, display: str, in_list: bool) -> int:
    """Return the number of line breaks before and after an element. Two produce a blank line."""
    if display.startswith("inline") and tag != "li":
        return 0
    if tag in PARAGRAPH_BREAK_TAGS:
        return 1 if in_list and tag in LISTS else 2
    return int(
        tag in LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _format_list_number(number: int, system: str) -> str:
    """Format a number as letters or Roman numerals, falling back to decimal for other systems or if out of range."""
    text = ""
    if system in ("alpha", "latin"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif system == "roman" and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    return text or str(number)


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _width(text: str) -> int:
    """Return the monospace display width, counting combining marks as 0 and wide East Asian characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 1 + (unicodedata.east_asian_width(c) in ("W", "F"))
        )
        for c in text
    )
