"""Render the visible content of an HTML element tree as plain text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, zip_longest

from polypin.llm.kernels.html_style import parse_inline_style
from polypin.llm.kernels.html_tree import BLOCKS, CELLS, HEADINGS, ROW_GROUPS, Element

# Default browser rendering of each tag.
_HIDDEN_TAGS = set(
    """audio canvas colgroup datalist iframe noembed noframes noscript rp script style template
    title video desc defs metadata""".split()
)
_BLANK_LINE_TAGS = HEADINGS | {"p", "blockquote", "pre", "table", "figure", "hr", "dl"}
_LISTS = {"ul", "ol", "menu", "dir"}
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea", "tr"}
_INDENTED = {"blockquote", "dd"}
_PREFORMATTED = {"pre", "listing", "xmp", "textarea"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}

_INDENT = _CELL_GAP = "  "

# Cells are padded up to this column only, so that one long cell doesn't inflate all other rows.
_MAX_ALIGNED_WIDTH = 200

_OTHER_SPACE = re.compile(r"[\t\n\r\f]")
_SPACES = re.compile("  +")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# A table row as (cell, rendered lines) pairs.
_Row = list[tuple[Element, list[str]]]


def render(nodes: list[Element | str], visible: bool = True) -> list[str]:
    """Render the nodes as lines of plain text."""
    writer = _PageWriter()
    writer.lay_out(nodes, visible, preformatted=False, numbers=None)
    return writer.finish()


class _PageWriter:
    """Buffers completed lines, the current line, and the indentation from lists and quotes."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._margin: list[str] = []
        self._blank_due = False

    def finish(self) -> list[str]:
        self._break()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def lay_out(
        self,
        nodes: list[Element | str],
        visible: bool,
        preformatted: bool,
        numbers: list | None,
    ) -> None:
        """Render the nodes. In an ordered list, ``numbers`` holds the previous item's number."""
        for node in nodes:
            if not isinstance(node, str):
                self._element(node, visible, preformatted, numbers)
            elif visible and preformatted:
                self._verbatim(node.replace("\r\n", "\n").split("\n"))
            elif visible:
                self._words(node)

    def _element(
        self, element: Element, visible: bool, preformatted: bool, numbers: list | None
    ) -> None:
        tag = element.tag
        style = parse_inline_style(element)
        if _is_display_none(element, style):
            return
        if tag == "br":
            return self._end_line()
        visible = _is_visible(style, visible)
        preformatted |= tag in _PREFORMATTED or style.get("white-space", "").startswith(
            "pre"
        )
        is_block = (
            style["display"] in _BLOCK_DISPLAYS
            if "display" in style
            else tag in _LINE_BREAK_TAGS
        )
        if not is_block and tag != "table":
            # Pad blocks displayed inline, such as menu items, so they don't merge into one word.
            gap = [" "] if tag in _LINE_BREAK_TAGS else []
            return self.lay_out(
                gap + element.children + gap, visible, preformatted, numbers
            )

        needs_blank_line = (
            tag in _BLANK_LINE_TAGS or tag in _LISTS and not any(self._margin)
        )
        self._break(needs_blank_line)
        indent = _INDENT if tag in _INDENTED else ""
        self._margin.append(_list_marker(element, numbers) if tag == "li" else indent)
        if tag in _LISTS:
            numbers = (
                [_get_int_attribute(element, "start", 1) - 1] if tag == "ol" else None
            )
        if tag == "table":
            self._table(element, visible)
        else:
            self.lay_out(_rendered_children(element), visible, preformatted, numbers)
        self._break(needs_blank_line)
        self._margin.pop()

    def _table(self, table: Element, visible: bool) -> None:
        """Render a table, with the caption and other non-cell content first, as in a browser."""
        non_cell_nodes: list[Element | str] = []
        rows = list(_rows(table, visible, non_cell_nodes))
        self.lay_out(non_cell_nodes, visible, preformatted=False, numbers=None)
        self._break()
        self._verbatim(_render_aligned_table(rows) or [""])

    def _words(self, text: str) -> None:
        if not text.isprintable():
            text = _OTHER_SPACE.sub(" ", text)
        if "  " in text:
            text = _SPACES.sub(" ", text)
        if not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _verbatim(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            if index:
                self._end_line()
            if line:
                self._line.append(line)

    def _break(self, blank_line: bool = False) -> None:
        if self._line:
            self._end_line()
        self._blank_due |= blank_line

    def _end_line(self) -> None:
        text = "".join(self._line).replace("\xa0", " ").rstrip(" ")
        if self._blank_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if text:
            self._lines.append("".join(self._margin) + text)
            # Emit each list marker once, then replace it with spaces on continuation lines.
            self._margin = [" " * len(part) for part in self._margin]
        elif self._lines and not self._blank_due:
            self._lines.append("")
        self._line, self._blank_due = [], False


def _is_display_none(element: Element, style: dict[str, str]) -> bool:
    """Return whether the element's whole subtree is hidden, regardless of descendant styles."""
    return (
        element.tag in _HIDDEN_TAGS
        or style.get("display", "none" if "hidden" in element.attributes else "")
        == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _is_visible(style: dict[str, str], parent_visible: bool) -> bool:
    value = style.get("visibility")
    return value == "visible" or parent_visible and value not in ("hidden", "collapse")


def _rendered_children(element: Element) -> list[Element | str]:
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if getattr(child, "tag", "") == "summary"
        ][:1]
    return element.children


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_marker(item: Element, numbers: list | None) -> str:
    if numbers is None:
        return "* "
    numbers[0] = _get_int_attribute(item, "value", numbers[0] + 1)
    return f"{numbers[0]}. "


def _rows(parent: Element, visible: bool, non_cell_nodes: list) -> Iterator[_Row]:
    """Yield each row's displayed cells and their lines. Append other nodes to ``non_cell_nodes``."""
    cells = []
    for child in parent.children:
        if isinstance(child, str) or child.tag not in (*CELLS, *ROW_GROUPS, "tr"):
            non_cell_nodes.append(child)
        elif not _is_display_none(child, style := parse_inline_style(child)):
            if child.tag in CELLS:
                cells.append(
                    (child, render(child.children, _is_visible(style, visible)))
                )
            else:
                yield from _rows(child, _is_visible(style, visible), non_cell_nodes)
    if cells or parent.tag == "tr":
        yield cells


def _assign_cell_columns(rows: list[_Row]) -> Iterator[list[tuple[int, int, list]]]:
    """Yield each row's cells as (start column, exclusive stop, lines), applying colspan and rowspan."""
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        cells, stop = [], 0
        for cell, lines in row:
            start = next(
                column
                for column in count(stop)
                if next_free_row.get(column, 0) <= row_index
            )
            stop = start + max(_get_int_attribute(cell, "colspan", 1), 1)
            columns = range(start, min(stop, _MAX_ALIGNED_WIDTH))
            next_free_row |= dict.fromkeys(
                columns, row_index + _get_int_attribute(cell, "rowspan", 1)
            )
            cells.append((start, stop, lines))
        yield cells


def _render_aligned_table(rows: list[_Row]) -> list[str]:
    """Render a table as lines of text with aligned columns."""
    grid = [[cell for cell in row if cell[2]] for row in _assign_cell_columns(rows)]
    spans_by_stop = defaultdict(list)
    for start, stop, lines in (cell for row in grid for cell in row):
        spans_by_stop[start].append((start, 0))
        spans_by_stop[stop].append(
            (start, max(map(_display_width, lines)) + len(_CELL_GAP))
        )
    offsets, offset = {}, 0
    for column in sorted(spans_by_stop):
        offset = max(
            offset,
            *(offsets.get(start, 0) + width for start, width in spans_by_stop[column]),
        )
        offsets[column] = min(offset, _MAX_ALIGNED_WIDTH)
    return [
        _join_cells(cell_texts, [offsets[start] for start, _, _ in row])
        for row in grid
        for cell_texts in zip_longest(*(lines for _, _, lines in row))
    ]


def _join_cells(cell_texts: tuple[str | None, ...], offsets: list[int]) -> str:
    padded_cells, width = [], 0
    for text, offset in zip(cell_texts, offsets):
        if text:
            padding = max(offset - width, len(_CELL_GAP) if padded_cells else 0)
            padded_cells.append(" " * padding + text)
            width += padding + _display_width(text)
    return "".join(padded_cells)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    num_wide = sum(
        unicodedata.east_asian_width(character) in "WF" for character in text
    )
    return (
        len(text)
        + num_wide
        - sum(unicodedata.combining(character) > 0 for character in text)
    )
