"""Extract the visible text of web pages with browser-like layout: blocks, lists and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.llm.documents import sanitize_text, with_computed_columns
from yardbook.llm.html_style import resolve_styles
from yardbook.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Tags grouped by their default browser rendering.
HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "optgroup", "option", "textarea", "tr"}
INDENTED_TAGS = frozenset({"blockquote", "dd"})
BUTTON_INPUT_TYPES = frozenset({"button", "reset", "submit"})

# The list style for each ordered list `type` attribute, and the values of Roman numerals.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Padding is capped so that pathological markup cannot inflate the output. Text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64
COLUMN_GAP = 2

# Each table copies the lines of its nested tables, so tables nested deeper than this are rendered as plain rows.
MAX_TABLE_DEPTH = 8

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a `text` column with the output of `render` for each page. Requires no shuffle.

    Null or empty pages produce empty text, and malformed or truncated markup is parsed on a best-effort
    basis. Rows are rendered independently, including duplicates, and empty input returns no rows. An
    existing `text` column is overwritten; all others are preserved.
    """

    def render_batch(batch: pa.Array) -> Iterator[tuple[str]]:
        return ((render(markup.as_py()),) for markup in batch)

    return with_computed_columns(
        pages_df, render_batch, "text string", sanitize_text(html_column)
    )


def render(markup: str) -> str:
    """Return all visible or expandable text on a page, including navigation and footers.

    Blocks start a new line, and paragraphs, headings, lists and tables are surrounded by blank lines.
    List items get a `*`, number or letter with a hanging indent, and table cells are padded into columns.
    Excludes the head, scripts, comments, fallback content, and anything hidden by the `hidden` attribute,
    an inline style or the page's embedded stylesheets (see `html_style`).
    """
    body, stylesheets = parse(markup)
    buffer = _TextBuffer()
    # Each element's generator yields its children's generators, so deep nesting needs no recursion.
    stack = [
        _Renderer(resolve_styles(body, stylesheets)).draw(body, buffer, _Context())
    ]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return "\n".join(buffer.finish())


class _TextBuffer:
    """Accumulates lines of text. Spaces, breaks and list markers are deferred until text follows them."""

    def __init__(self):
        self.indent = 0
        self.markers = ""
        self._lines: list[str] = []
        self._line: list[str] = []
        self._breaks = 0
        self._space = False

    def separate(self, breaks: int) -> None:
        """Request a line break (1) or a blank line (2). Adjacent requests collapse, like CSS margins."""
        self._breaks = max(self._breaks, breaks)

    def write(self, text: str, white_space: str = "normal") -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        for line_index, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            if line_index:
                self.end_line()
            if preserve_spaces:
                self._put(line)
            elif line := _WHITESPACE_PATTERN.sub(" ", line):
                self._space |= line[0] == " "
                self._put(line.strip(" "))
                self._space = line[-1] == " "

    def end_line(self) -> None:
        self._settle_breaks()
        self._flush()

    def finish(self) -> list[str]:
        self._flush()
        text = "\n".join(self._lines).strip("\n")
        return text.split("\n") if text else []

    def _put(self, text: str) -> None:
        if not text:
            return
        self._settle_breaks()
        if not self._line:
            self._line.append(self.markers.ljust(min(self.indent, MAX_INDENT)))
        elif self._space:
            self._line.append(" ")
        self._line.append(text)
        self.markers, self._space = "", False

    def _settle_breaks(self) -> None:
        if self._breaks and self._line:
            self._flush()
        if self._breaks > 1 and self._lines and self._lines[-1]:
            self._lines.append("")
        self._breaks = 0

    def _flush(self) -> None:
        self._lines.append(
            "".join(self._line).replace("\xa0", " ").replace("\xad", "").rstrip()
        )
        self._line = []


@dataclass
class _ListCounter:
    """Tracks a list's item numbering and marker style."""

    kind: str = "disc"
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element, list_style: str | None) -> _ListCounter:
        if element.tag != "ol":
            return cls(list_style or "disc")
        list_style = list_style or LIST_TYPES.get(
            element.attributes.get("type"), "decimal"
        )
        if "reversed" in element.attributes:
            return cls(
                list_style,
                _get_int_attribute(
                    element, "start", len(_find_children(element, ["li"]))
                ),
                -1,
            )
        return cls(list_style, _get_int_attribute(element, "start", 1))

    def marker(self, item: Element, list_style: str | None) -> str:
        item_number = _get_int_attribute(item, "value", self.number)
        list_style = list_style or self.kind
        self.number = item_number + self.step
        if list_style.startswith(("decimal", "lower-", "upper-")):
            return f"{_format_list_number(item_number, list_style)}. "
        return "" if list_style == "none" else "* "


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its ancestors."""

    visible: bool = True
    white_space: str = "normal"
    numbering: _ListCounter | None = None
    table_depth: int = 0

    def under(self, style: dict[str, str]) -> _Context:
        if not style:
            return self
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), self.visible
        )
        return replace(
            self,
            visible=visible,
            white_space=style.get("white-space", self.white_space),
        )


@dataclass
class _Cell:
    column: int
    span: int
    align: str
    lines: list[str] = field(default_factory=list)


class _Renderer:
    """Renders the elements of one page using their resolved styles."""

    def __init__(self, styles: dict[Element, dict[str, str]]):
        self._styles = styles

    def style(self, element: Element) -> dict[str, str]:
        """Return the element's default browser style, overridden by the page's declarations."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        ):
            return {"display": "none"}
        defaults = {"white-space": "pre"} if tag in PREFORMATTED_TAGS else {}
        return defaults | self._styles.get(element, {})

    def draw(
        self, element: Element, buffer: _TextBuffer, context: _Context
    ) -> Iterator[Iterator]:
        tag, style = element.tag, self.style(element)
        if style.get("display") == "none":
            return
        breaks = _breaks(tag, style.get("display"), context)
        indent = buffer.indent
        context = context.under(style)
        buffer.separate(breaks)
        if tag == "br":
            buffer.end_line()
        elif (
            tag == "input"
            and context.visible
            and element.attributes.get("type", "").lower() in BUTTON_INPUT_TYPES
        ):
            buffer.write(f" {element.attributes.get('value', '')} ")
        elif tag in LIST_TAGS:
            context = replace(
                context, numbering=_ListCounter.of(element, style.get("list-style"))
            )
        elif tag == "li" and breaks and context.visible:
            marker = (context.numbering or _ListCounter()).marker(
                element, style.get("list-style")
            )
            buffer.markers = (
                buffer.markers[:MAX_INDENT].ljust(min(indent, MAX_INDENT)) + marker
            )
            buffer.indent += len(marker)
        elif tag in INDENTED_TAGS:
            buffer.indent += 2

        if tag == "table" and context.table_depth < MAX_TABLE_DEPTH:
            yield from self._draw_table(
                element, buffer, replace(context, table_depth=context.table_depth + 1)
            )
        else:
            for child in element.children:
                if not isinstance(child, str):
                    yield self.draw(child, buffer, context)
                else:
                    buffer.write(child if context.visible else " ", context.white_space)
        buffer.indent, buffer.markers = indent, buffer.markers[:indent]
        buffer.separate(breaks)
        if not breaks and (
            tag in ("button", "li", *CELL_TAGS) or style.get("display") == "table-cell"
        ):
            buffer.write(" ")

    def _shown(
        self, parent: Element, tags: Iterable[str], context: _Context
    ) -> list[tuple[Element, _Context]]:
        child_styles = [
            (child, self.style(child)) for child in _find_children(parent, tags)
        ]
        return [
            (child, context.under(style))
            for child, style in child_styles
            if style.get("display") != "none"
        ]

    def _draw_table(
        self, table: Element, buffer: _TextBuffer, context: _Context
    ) -> Iterator[Iterator]:
        for caption in _find_children(table, ["caption"]):
            yield self.draw(caption, buffer, context)
        rows: list[list[_Cell]] = []
        groups = self._shown(table, ROW_GROUP_TAGS, context)
        for group, group_context in sorted(
            groups, key=lambda pair: ("thead", "tbody", "tfoot").index(pair[0].tag)
        ):
            next_free_row: dict[int, int] = {}
            for row_index, (row, row_context) in enumerate(
                self._shown(group, ["tr"], group_context)
            ):
                rows.append([])
                column = 0
                for cell, cell_context in self._shown(row, CELL_TAGS, row_context):
                    while next_free_row.get(column, 0) > row_index:
                        column += 1
                    colspan = min(
                        max(1, _get_int_attribute(cell, "colspan", 1)),
                        MAX_ALIGNED_COLUMNS,
                    )
                    for spanned_column in range(
                        column, min(column + colspan, MAX_ALIGNED_COLUMNS)
                    ):
                        next_free_row[spanned_column] = row_index + (
                            _get_int_attribute(cell, "rowspan", 1)
                            or len(group.children)
                        )
                    cell_buffer = _TextBuffer()
                    yield self.draw(cell, cell_buffer, cell_context)
                    align = (
                        self.style(cell).get("text-align")
                        or cell.attributes.get("align", "").lower()
                    )
                    rows[-1].append(_Cell(column, colspan, align, cell_buffer.finish()))
                    column += colspan
        buffer.write("\n".join(_format_table(rows)), "pre")


def _breaks(tag: str, display: str | None, context: _Context) -> int:
    if display and display.startswith(("inline", "contents", "table-cell")):
        return 0
    if tag in PARAGRAPH_BREAK_TAGS:
        return 1 if tag in LIST_TAGS and context.numbering else 2
    return int(
        tag in LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the aligned lines of a table. Each column starts after every cell that ends in an earlier column."""
    cells_by_end_column = defaultdict(list)
    for cell in (cell for row in rows for cell in row if cell.lines):
        cells_by_end_column[cell.column + cell.span].append(cell)
    offsets = [0]
    for column in range(
        1, min(max(cells_by_end_column, default=0), MAX_ALIGNED_COLUMNS) + 1
    ):
        required_offsets = (
            offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            + COLUMN_GAP
            for cell in cells_by_end_column[column]
        )
        offsets.append(max([offsets[-1], *required_offsets]))

    for cells in rows:
        line_index = 0
        while cells := [cell for cell in cells if line_index < len(cell.lines)]:
            parts, line_width = [], 0
            for cell in cells:
                left, right = (
                    offsets[min(i, len(offsets) - 1)]
                    for i in (cell.column, cell.column + cell.span)
                )
                width = _display_width(cell.lines[line_index])
                slack = max(0, right - left - COLUMN_GAP - width)
                start = left + {"right": slack, "center": slack // 2}.get(cell.align, 0)
                padding = max(start - line_width, COLUMN_GAP if parts else 0)
                parts.append(" " * padding + cell.lines[line_index])
                line_width += padding + width
            yield "".join(parts)
            line_index += 1


def _display_width(text: str) -> int:
    """Return the width in monospace columns, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _format_list_number(number: int, list_style: str) -> str:
    """Format a number in the given list style, falling back to digits if the style cannot represent it."""
    letters = ""
    if list_style.endswith(("alpha", "latin")):
        while number > 0:
            number, digit = divmod(number - 1, 26)
            letters = chr(ord("a") + digit) + letters
    elif list_style.endswith("roman") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            letters += symbol * count
    return (letters.upper() if list_style.startswith("upper") else letters) or str(
        number
    )


def _find_children(element: Element, tags: Iterable[str]) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
