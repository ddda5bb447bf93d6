"""Render an element tree as lines of text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pairloom.llm.html_text import tags
from pairloom.llm.html_text.grid import Cell, align_cells
from pairloom.llm.html_text.tree import Element

BULLET = "* "
INDENT = "  "

# Matches any sequence of HTML whitespace other than a single space.
_COLLAPSIBLE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)


class _Context(NamedTuple):
    """Inherited rendering state. ``counter`` holds the enclosing ordered list's next number."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    counter: list[int] | None = None


class _Canvas:
    """Text buffer that tracks completed lines, the current line and pending whitespace."""

    def __init__(self):
        self.lines: list[str] = []
        self.run: list[str] = []
        self.space_owed = False
        self.margin_owed = False

    def write(self, text: str) -> None:
        text = _COLLAPSIBLE.sub(" ", text)
        self.space_owed |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._extend_line(stripped)
            self.space_owed = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._extend_line(line)

    def break_line(self) -> None:
        line, self.run = "".join(self.run), []
        self.add_lines([line.replace("\xa0", " ").replace("\xad", "").rstrip(" ")])

    def break_block(self, has_margin: bool = False) -> None:
        if self.run:
            self.break_line()
        self.margin_owed |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            if self.margin_owed and line and self.lines and self.lines[-1]:
                self.lines.append("")
            if line or self.lines:
                self.lines.append(line)
            self.margin_owed = False

    def finish(self) -> list[str]:
        self.break_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _extend_line(self, text: str) -> None:
        self.run.append(f" {text}" if self.space_owed and self.run else text)
        self.space_owed = False


def render(body: Element) -> str:
    """Return the visible text without leading or trailing blank lines."""
    return "\n".join(_render_lines(body, _Context()))


def _render_lines(element: Element, context: _Context) -> list[str]:
    canvas = _Canvas()
    for child in element.children:
        _render_node(child, context, canvas)
    return canvas.finish()


def _render_node(
    node: Element | str, parent_context: _Context, canvas: _Canvas
) -> None:
    if isinstance(node, str):
        if parent_context.visible:
            (canvas.write_verbatim if parent_context.preformatted else canvas.write)(
                node
            )
        return
    if _is_removed(node):
        return
    context = _derive_context(node, parent_context)
    is_block = _is_block(node)
    has_margin = node.tag in tags.MARGIN_BLOCKS and not (
        parent_context.in_list and node.tag in tags.LISTS
    )
    if is_block:
        canvas.break_block(has_margin)

    if node.tag == "br":
        canvas.break_line()
    elif node.tag == "table":
        rows = list(_table_rows(node, context, canvas))
        canvas.break_block()
        canvas.add_lines(align_cells(rows))
    elif is_block and node.tag in ("li", "dd", "blockquote"):
        marker = _list_marker(node, context) if node.tag == "li" else INDENT
        canvas.add_lines(_apply_hanging_indent(_render_lines(node, context), marker))
    else:
        for child in node.children:
            _render_node(child, context, canvas)

    if is_block:
        canvas.break_block(has_margin)


def _is_removed(element: Element) -> bool:
    """Return whether the element and its descendants are excluded from the layout."""
    return (
        element.tag in tags.NON_RENDERED
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _is_block(element: Element) -> bool:
    display = element.style.get("display", "")
    is_default_block = element.tag in tags.BLOCKS or element.tag == "option"
    return display in _BLOCK_DISPLAYS or (
        is_default_block and not display.startswith("inline")
    )


def _derive_context(element: Element, context: _Context) -> _Context:
    if element.tag in tags.LISTS:
        counter = (
            [_parse_int_attribute(element, "start", 1)] if element.tag == "ol" else None
        )
        context = context._replace(in_list=True, counter=counter)
    if white_space := element.style.get("white-space"):
        context = context._replace(preformatted=white_space.startswith("pre"))
    elif element.tag in tags.PREFORMATTED:
        context = context._replace(preformatted=True)
    if (visibility := element.style.get("visibility")) in (
        "visible",
        "hidden",
        "collapse",
    ):
        context = context._replace(visible=visibility == "visible")
    return context


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_marker(item: Element, context: _Context) -> str:
    if context.counter is None:
        return BULLET
    number = _parse_int_attribute(item, "value", context.counter[0])
    context.counter[0] = number + 1
    return f"{number}. "


def _apply_hanging_indent(lines: list[str], marker: str) -> list[str]:
    """Prefix the first line with ``marker`` and indent the other non-empty lines to match."""
    indent = " " * len(marker)
    return [line and (indent if i else marker) + line for i, line in enumerate(lines)]


def _table_rows(
    parent: Element, context: _Context, canvas: _Canvas
) -> Iterator[list[Cell]]:
    """Yield each row's cells, rendering captions and other non-cell content above the table."""
    cells = []
    for child in parent.children:
        if (
            isinstance(child, str)
            or _is_removed(child)
            or not _is_cell_container(child)
        ):
            _render_node(child, context, canvas)
        elif child.tag in tags.CELLS:
            align = (
                child.style.get("text-align")
                or child.attributes.get("align", "").lower()
            )
            spans = _parse_int_attribute(child, "colspan", 1), _parse_int_attribute(
                child, "rowspan", 1
            )
            cells.append(
                Cell(
                    _render_lines(child, _derive_context(child, context)), *spans, align
                )
            )
        else:
            yield from _table_rows(child, _derive_context(child, context), canvas)
    if cells:
        yield cells


def _is_cell_container(element: Element) -> bool:
    return element.tag == "form" or (
        element.tag in tags.TABLE_PARTS and element.tag != "caption"
    )
