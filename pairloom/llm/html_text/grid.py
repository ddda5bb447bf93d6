"""Render table cells as aligned text columns."""

import unicodedata
from collections import defaultdict
from typing import NamedTuple

COLUMN_GAP = 2

# Cap cell padding so that the output size stays proportional to the markup size.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_WIDTH = 400
MAX_COLUMN_SPAN = 64


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int
    align: str


class _PlacedCell(NamedTuple):
    cell: Cell
    first: int
    after: int


def align_cells(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines of text, with the cells of each row top-aligned."""
    placed_rows = _place_cells(rows)
    edges = _column_edges([entry for row in placed_rows for entry in row])
    return [line for row in placed_rows for line in _render_row(row, edges)]


def _place_cells(rows: list[list[Cell]]) -> list[list[_PlacedCell]]:
    """Place each cell at the next column not occupied by a rowspan from an earlier row."""
    next_free_row: dict[int, int] = defaultdict(int)
    placed_rows = []
    for row_index, row in enumerate(rows):
        column, entries = 0, []
        for cell in row:
            while column < MAX_ALIGNED_WIDTH and next_free_row[column] > row_index:
                column += 1
            end_column = column + min(max(cell.columns, 1), MAX_COLUMN_SPAN)
            next_free_row.update(
                dict.fromkeys(range(column, end_column), row_index + cell.rows)
            )
            entries.append(_PlacedCell(cell, column, end_column))
            column = end_column
        placed_rows.append(entries)
    return placed_rows


def _column_edges(entries: list[_PlacedCell]) -> list[int]:
    """Return each column's smallest start offset that fits the cells ending before it."""
    edges = [0]
    for cell, start_column, end_column in sorted(
        entries, key=lambda entry: entry.after
    ):
        edges += [edges[-1]] * (end_column + 1 - len(edges))
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            edges[end_column] = max(
                edges[end_column], edges[start_column] + width + COLUMN_GAP
            )
    return edges


def _render_row(row: list[_PlacedCell], edges: list[int]) -> list[str]:
    height = max(len(entry.cell.lines) for entry in row)
    parts: list[list[str]] = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell, start_column, end_column in row:
        for line_index, line in enumerate(cell.lines):
            if not line:
                continue
            width = _display_width(line)
            slack = max(edges[end_column] - COLUMN_GAP - edges[start_column] - width, 0)
            offset = edges[start_column] + {"right": slack, "center": slack // 2}.get(
                cell.align, 0
            )
            min_padding = COLUMN_GAP if line_widths[line_index] else 0
            padding = max(
                min(offset, MAX_ALIGNED_WIDTH) - line_widths[line_index], min_padding
            )
            parts[line_index].append(" " * padding + line)
            line_widths[line_index] += padding + width
    return ["".join(line) for line in parts]


def _display_width(text: str) -> int:
    """Return the monospace display width of ``text``, or its length if too long to align."""
    if text.isascii() or len(text) > MAX_ALIGNED_WIDTH:
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
