"""Extract the visible text of an HTML page and format it as plain text.

Block elements start on a new line, paragraphs are separated by blank lines, list items get a
bullet or number, blockquotes are indented, and table cells are aligned in columns.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.columns import with_struct_fields
from corkboard.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
    parse_html,
)
from corkboard.llm.workers import apply_row_udf

BULLET, INDENT, COLUMN_GAP = "* ", "  ", "  "

# Cap padding so that it cannot blow up the output size. Wider cells overflow without truncation.
MAX_COLUMN_WIDTH = 80
MAX_PADDED_WIDTH = 400
MAX_SPAN = 100

_LINE_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
)
_WHITE_SPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text`` as columns, without a shuffle.

    Scripts, styles, templates, comments and content hidden by an attribute or an inline style are
    excluded; style sheets are not applied. Malformed markup is repaired as in a browser. The text
    is null for a null page and empty for a page with no visible content. A missing title is null.
    """
    markup = F.col(html_column).cast("string").cast("binary")
    return with_struct_fields(
        pages, apply_row_udf(_render_bytes, "title string, text string", markup)
    )


def render_page(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root = parse_html(markup)
    return next(_iter_titles(root), None), "\n".join(_render_lines(root))


def _render_bytes(markup: bytes | None) -> tuple[str | None, str | None]:
    return (
        (None, None) if markup is None else render_page(markup.decode(errors="replace"))
    )


def _iter_titles(parent: Element) -> Iterator[str]:
    for child in parent.children:
        if isinstance(child, Element) and child.tag == "title":
            yield " ".join("".join(map(str, child.children)).split())
        elif isinstance(child, Element) and child.tag != "svg":
            yield from _iter_titles(child)


class _TextWriter:
    """Line buffer that defers spaces, blank lines and list markers until text follows them."""

    def __init__(self):
        self.lines: list[str] = []
        self._margins: list[str] = []
        self._line: list[str] = []
        self._owes_space = self._owes_blank_line = False

    def write(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped)
            self._owes_space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._put(line)

    def break_line(self) -> None:
        if self._line:
            self.end_block()
        elif self.lines:
            self.lines.append("")

    def end_block(self, add_blank_line: bool = False) -> None:
        if self._line:
            self.lines.append("".join(self._line).replace("\xa0", " ").rstrip(" "))
            self._line = []
        self._owes_blank_line |= add_blank_line

    def indent(self, first_line_prefix: str) -> None:
        self._margins.append(first_line_prefix)

    def dedent(self) -> None:
        self._margins.pop()

    def _put(self, text: str) -> None:
        if not self._line:
            if self._owes_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self._line = ["".join(self._margins)]
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._owes_space:
            self._line.append(" ")
        self._line.append(text)
        self._owes_space = self._owes_blank_line = False


def _render_lines(element: Element) -> list[str]:
    writer = _TextWriter()
    _render_children(element, writer, _iter_list_markers(element), in_list=False)
    writer.end_block()
    text = "\n".join(writer.lines).strip("\n")
    return text.split("\n") if text else []


def _render_children(
    parent: Element, writer: _TextWriter, markers: Iterator[str], in_list: bool
) -> None:
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = _filter_displayed_elements(children, {"summary"})[:1]
    for child in children:
        if isinstance(child, str):
            (writer.write_verbatim if parent.keeps_spaces else writer.write)(child)
        elif child.is_displayed:
            _render_element(child, writer, markers, in_list)


def _render_element(
    element: Element, writer: _TextWriter, markers: Iterator[str], in_list: bool
) -> None:
    tag = element.tag
    display = element.style.get("display", "")
    if tag == "br":
        writer.break_line()
    elif display not in _BLOCK_DISPLAYS and (
        tag not in _LINE_TAGS or display.startswith("inline")
    ):
        _render_children(element, writer, markers, in_list)
    else:
        add_blank_line = tag in SPACED_BLOCK_TAGS and not (in_list and tag in LIST_TAGS)
        writer.end_block(add_blank_line)
        writer.indent(_get_line_prefix(element, markers))
        if tag == "table":
            writer.write_verbatim("\n".join(_render_table(element)))
        elif tag in LIST_TAGS:
            _render_children(element, writer, _iter_list_markers(element), in_list=True)
        else:
            _render_children(element, writer, markers, in_list)
        writer.end_block(add_blank_line)
        writer.dedent()


def _get_line_prefix(element: Element, markers: Iterator[str]) -> str:
    if element.tag == "li":
        return next(markers, BULLET)
    return INDENT if element.tag in ("blockquote", "dd") else ""


def _iter_list_markers(element: Element) -> Iterator[str]:
    """Yield an ordered list's item numbers. Other lists yield nothing and fall back to bullets."""
    if element.tag != "ol":
        return
    items = _filter_displayed_elements(element.children, {"li"})
    step = -1 if "reversed" in element.attributes else 1
    number = (
        _parse_int_attribute(element, "start", 1 if step > 0 else len(items)) - step
    )
    for item in items:
        number = _parse_int_attribute(item, "value", number + step)
        yield f"{number}. "


class _Cell(NamedTuple):
    columns: range
    lines: list[str]
    alignment: str


def _render_table(table: Element) -> Iterator[str]:
    for caption in _filter_displayed_elements(table.children, {"caption"}):
        yield from _render_lines(caption)
    row_groups = _filter_displayed_elements(table.children, ROW_GROUP_TAGS)
    row_groups.sort(key=lambda group: ("thead", "tbody", "tfoot").index(group.tag))
    rows = [row for group in row_groups for row in _layout_cells(group)]
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        yield from _render_row(row, offsets)


def _layout_cells(row_group: Element) -> Iterator[list[_Cell]]:
    """Yield each row's cells, skipping columns occupied by a rowspan from an earlier row."""
    next_free_row: Counter[int] = Counter()
    for row_index, row in enumerate(
        _filter_displayed_elements(row_group.children, {"tr"})
    ):
        cells, column = [], 0
        for cell in _filter_displayed_elements(row.children, CELL_TAGS):
            while next_free_row[column] > row_index:
                column += 1
            columns = range(column, column := column + _get_cell_span(cell, "colspan"))
            for spanned_column in columns:
                next_free_row[spanned_column] = row_index + _get_cell_span(
                    cell, "rowspan"
                )
            alignment = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            cells.append(_Cell(columns, _render_lines(cell), alignment))
        yield cells


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    """Return the column boundary offsets. A spanning cell widens its last column if needed."""
    widths = [0] * max((cell.columns.stop for cell in cells), default=0)
    for cell in sorted(
        (cell for cell in cells if cell.lines), key=lambda cell: len(cell.columns)
    ):
        required_width = min(
            max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH
        ) + len(COLUMN_GAP)
        widths[cell.columns[-1]] += max(
            0, required_width - sum(widths[column] for column in cell.columns)
        )
    return [min(offset, MAX_PADDED_WIDTH) for offset in accumulate(widths, initial=0)]


def _render_row(row: list[_Cell], offsets: list[int]) -> Iterator[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        left = offsets[cell.columns.start]
        right = offsets[cell.columns.stop] - len(COLUMN_GAP)
        for i, text in enumerate(cell.lines):
            free_width = max(0, right - left - _display_width(text))
            start = left + {"right": free_width, "center": free_width // 2}.get(
                cell.alignment, 0
            )
            padding = max(
                start - line_widths[i], len(COLUMN_GAP) if line_widths[i] else 0
            )
            lines[i] += " " * padding, text
            line_widths[i] += padding + _display_width(text)
    return map("".join, lines)


def _filter_displayed_elements(
    children: Iterable[Element | str], tags: Iterable[str]
) -> list[Element]:
    elements = (child for child in children if isinstance(child, Element))
    return [
        element for element in elements if element.tag in tags and element.is_displayed
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_cell_span(cell: Element, attribute: str) -> int:
    return min(max(_parse_int_attribute(cell, attribute, 1), 1), MAX_SPAN)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
