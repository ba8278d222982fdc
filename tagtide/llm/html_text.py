"""Extract the visible text of HTML pages, using a text-browser layout.

Paragraphs and headings are separated by blank lines, list items get markers and indentation,
table cells are aligned in columns and preformatted text preserves whitespace. Menus and footers
count as visible text. Visibility is determined by tags, attributes, inline styles and stylesheets.
"""

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.batches import apply_in_slices, sanitize_text
from tagtide.llm.html_lists import ListCounter
from tagtide.llm.html_style import StyleSheet
from tagtide.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

# Default browser display rules.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAKS = dict.fromkeys(BLOCKS | {"caption", "option"}, 1) | dict.fromkeys(
    _PARAGRAPH_BREAK_TAGS, 2
)

# Padding limits keep the output size proportional to the input. They never truncate text.
_MAX_COLUMN_WIDTH = 60
_MAX_PADDING = 240
_MAX_INDENT = 40
_MAX_CELL_SPAN = 64

_COLUMN_GAP = 2
_SPACES = re.compile(r"[ \t\n\r\f]+")


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's visible text as `output_col`, replacing any existing column of that name.

    Rows are rendered independently, with no deduplication or shuffle. Null or empty pages and
    pages with no visible text produce an empty string. Malformed HTML is repaired, never rejected.
    """

    def render_batch(values: pa.Array) -> pa.Array:
        return pa.array([render(page) for page in values.to_pylist()], pa.string())

    return pages.withColumn(
        output_col, apply_in_slices(render_batch, sanitize_text(html_col), "string")
    )


def render(html: str) -> str:
    """Return the visible text of one page."""
    source = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    page, flow = parse(source), _TextFlow()
    # Run the nested layout generators on an explicit stack to avoid recursion on deep pages.
    stack = [_layout_element(page.root, flow, _Style(StyleSheet(page.sheets)))]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return flow.text()


class _Style(NamedTuple):
    """An element's computed style. Children inherit every field except `list_style`."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    list_style: str | None = None
    numbering: ListCounter | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextFlow:
    """An output buffer that defers spaces, line breaks and list markers until text follows."""

    def __init__(self) -> None:
        self.indent = ""
        self.marker = ""
        self._parts: list[str] = []
        self._breaks = 1
        self._space = False

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write_words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._space = text.endswith(" ")

    def write_lines(self, text: str) -> None:
        for line_idx, line in enumerate(text.split("\n")):
            self._breaks += line_idx > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks:
            newlines = "\n" * self._breaks if self._parts else ""
            self._parts.append(newlines + self.marker.ljust(len(self.indent)))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""

    def text(self) -> str:
        return "".join(self._parts)


def _compute_style(element: Element, parent_style: _Style) -> tuple[_Style, int] | None:
    """Return an element's style and surrounding line break count, or None if not displayed."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return None
    style = (
        parent_style._replace(preformatted=True)
        if tag in _PREFORMATTED_TAGS
        else parent_style
    )
    breaks = 1 if tag in LISTS and style.numbering else _LINE_BREAKS.get(tag, 0)
    # Ignore styles on the root: a fully hidden page is only hidden until its scripts run.
    declarations = style.sheet.declared(element) if tag != "html" else {}
    if display := declarations.get("display"):
        if display == "none":
            return None
        breaks = 0 if display.startswith("inline") else breaks or 1
    if declarations.get("visibility") in ("visible", "hidden", "collapse"):
        style = style._replace(visible=declarations["visibility"] == "visible")
    if "white-space" in declarations:
        style = style._replace(
            preformatted=declarations["white-space"].startswith("pre")
        )
    if declarations.get("list-style") != style.list_style:
        style = style._replace(list_style=declarations.get("list-style"))
    return style, breaks


def _layout_element(
    element: Element, flow: _TextFlow, parent_style: _Style
) -> Iterator[Iterator]:
    """Write an element to `flow`. Exhaust each yielded generator before resuming this one."""
    if not (computed := _compute_style(element, parent_style)):
        return
    style, breaks = computed
    tag, children, indent, marker = (
        element.tag,
        element.children,
        flow.indent,
        flow.marker,
    )
    flow.separate(breaks)
    if tag == "br":
        flow.break_line()
    elif tag in LISTS:
        style = style._replace(numbering=ListCounter(element, style.list_style))
    elif tag == "li" and breaks:
        item_marker = (style.numbering or ListCounter(element)).marker(
            element, style.list_style
        )
        flow.marker = marker.ljust(len(indent))[:_MAX_INDENT] + item_marker
        flow.indent = " " * min(len(flow.marker), _MAX_INDENT)
    elif tag in ("blockquote", "dd"):
        flow.indent = f"{indent}  "[:_MAX_INDENT]
    elif tag == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]

    if tag == "table":
        yield _layout_table(element, flow, style)
    else:
        yield from _layout_nodes(children, flow, style)
    flow.indent = indent
    flow.marker = flow.marker and marker
    flow.separate(breaks)


def _layout_nodes(
    nodes: list[Element | str], flow: _TextFlow, style: _Style
) -> Iterator[Iterator]:
    for node in nodes:
        if not isinstance(node, str):
            yield _layout_element(node, flow, style)
        elif style.visible and style.preformatted:
            flow.write_lines(node)
        elif style.visible:
            flow.write_words(node)


def _layout_table(table: Element, flow: _TextFlow, style: _Style) -> Iterator[Iterator]:
    """Lay out cells independently, then align them. Content outside cells precedes the table."""
    non_cell_nodes: list[Element | str] = []

    def iter_children(
        parent: Element, parent_style: _Style, tags: frozenset[str]
    ) -> Iterator[tuple]:
        for child in parent.children:
            if getattr(child, "tag", "") not in tags:
                non_cell_nodes.append(child)
            elif computed := _compute_style(child, parent_style):
                yield child, computed[0]

    rows: list[list[_Cell]] = []
    for group in iter_children(table, style, ROW_GROUPS):
        rowspan_ends: dict[int, int] = {}
        for row in iter_children(*group, frozenset(["tr"])):
            cells, column = [], 0
            for cell, cell_style in iter_children(*row, CELLS):
                column = next(
                    i for i in count(column) if rowspan_ends.get(i, 0) <= len(rows)
                )
                colspan, rowspan = (
                    min(max(cell.integer(attribute, 1), 1), _MAX_CELL_SPAN)
                    for attribute in ("colspan", "rowspan")
                )
                if rowspan > 1:
                    rowspan_ends |= dict.fromkeys(
                        range(column, column + colspan), len(rows) + rowspan
                    )
                cell_flow = _TextFlow()
                yield _layout_nodes(cell.children, cell_flow, cell_style)
                cells.append(_Cell(column, colspan, cell_flow.text().split("\n")))
                column += colspan
            rows.append(cells)
    yield _layout_nodes(non_cell_nodes, flow, style)
    flow.separate(1)
    flow.write_lines("\n".join(_align_columns(rows)))


def _display_width(text: str) -> int:
    """Return the width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(c) else 2 if east_asian_width(c) in "WF" else 1 for c in text
    )


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's lines, padded so each column starts after the widest preceding cell."""
    offsets: dict[int, int] = {}
    offset = prev_column = 0
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.column
    ):
        offset = max(
            offset, *(offsets.get(i, 0) for i in range(prev_column, cell.column + 1))
        )
        offsets[cell.column], prev_column = offset, cell.column
        width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
        next_column = cell.column + cell.span
        offsets[next_column] = max(
            offsets.get(next_column, 0), offset + (width and width + _COLUMN_GAP)
        )

    for row in rows:
        height = max((len(cell.lines) for cell in row if any(cell.lines)), default=0)
        lines = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_idx, text in enumerate(cell.lines):
                if text:
                    gap = min(offsets[cell.column] - widths[line_idx], _MAX_PADDING)
                    padding = max(gap, _COLUMN_GAP if lines[line_idx] else 0)
                    lines[line_idx].append(" " * padding + text)
                    widths[line_idx] += padding + _display_width(text)
        yield from map("".join, lines)
