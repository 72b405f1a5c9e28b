"""HTML tables and option lists from stored pages, parsed inside Spark tasks.

Pages are rows ``(page_id, html)``.  Each task parses its pages with the
standard library's ``html.parser`` (no third-party parser is needed) and
emits a fixed long schema, so naming and filtering happen afterwards with
DataFrame operations.  Cell text joins the text of nested tags and is not
trimmed; pages without the wanted element give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

CELL_SCHEMA = "page_id long, row_no int, col_no int, cell string, header boolean, value string"
OPTION_SCHEMA = "page_id long, div_class string, value string"


class _TableScanner(HTMLParser):
    """Collect the rows of the first table matching an attribute test."""

    def __init__(self, attr: str, values: Sequence[str]):
        super().__init__(convert_charrefs=True)
        self.attr, self.values = attr, set(values)
        self.depth = 0          # nesting depth of tables inside the chosen one
        self.done = False
        self.value: str | None = None  # the attribute's value in the chosen table
        self.rows: list[list[tuple[str, bool]]] = []
        self.cell: list[str] | None = None
        self.cell_is_header = False
        self.section = ""

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif dict(attrs).get(self.attr) in self.values:
                self.depth, self.value = 1, dict(attrs)[self.attr]
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self.section = tag
        elif tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif tag in ("td", "th") and self.rows:
            self._close_cell()
            self.cell, self.cell_is_header = [], tag == "th"

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self._close_cell()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th", "tr"):
            self._close_cell()

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.rows:
            self.rows[-1].append(("".join(self.cell), self.cell_is_header))
        self.cell = None


class _OptionScanner(HTMLParser):
    """Collect ``option`` values inside ``div`` elements whose class matches."""

    def __init__(self, classes: Sequence[str]):
        super().__init__(convert_charrefs=True)
        self.classes = set(classes)
        self.stack: list[str | None] = []
        self.found: list[tuple[str, str]] = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "div":
            self.stack.append(a.get("class") if a.get("class") in self.classes else None)
        elif tag == "option" and "value" in a:
            owner = next((c for c in reversed(self.stack) if c is not None), None)
            if owner is not None:
                self.found.append((owner, a["value"] or ""))

    def handle_endtag(self, tag):
        if tag == "div" and self.stack:
            self.stack.pop()


def _table_rows(html: str, attr: str, values: Sequence[str]):
    p = _TableScanner(attr, values)
    p.feed(html or "")
    p.close()
    p._close_cell()
    return p.value, p.rows


def table_cells(pages: DataFrame, attr: str, values: Sequence[str]) -> DataFrame:
    """Cells of the first table per page whose ``attr`` equals one of ``values``.

    Returns ``(page_id, row_no, col_no, cell, header, value)`` with rows and columns
    numbered from 1 in document order.  Every ``tr`` counts as a row; ``td``
    cells and ``th`` cells are numbered separately and ``header`` tells them
    apart.  ``value`` is that of the table's attribute.
    """
    values = list(values)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, html in zip(b["page_id"], b["html"]):
                value, rows = _table_rows(html, attr, values)
                for r, row in enumerate(rows, start=1):
                    seen = {True: 0, False: 0}
                    for text, is_th in row:
                        seen[is_th] += 1
                        out.append((pid, r, seen[is_th], text, is_th, value))
            yield pd.DataFrame(out, columns=["page_id", "row_no", "col_no", "cell", "header", "value"])

    return pages.select("page_id", "html").mapInPandas(scan, CELL_SCHEMA)


def option_values(pages: DataFrame, div_classes: Sequence[str]) -> DataFrame:
    """``(page_id, div_class, value)`` of options inside divs of an exact class."""
    classes = list(div_classes)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for pid, html in zip(b["page_id"], b["html"]):
                p = _OptionScanner(classes)
                p.feed(html or "")
                p.close()
                out.extend((pid, cls, val) for cls, val in p.found)
            yield pd.DataFrame(out, columns=["page_id", "div_class", "value"])

    return pages.select("page_id", "html").mapInPandas(scan, OPTION_SCHEMA)
