"""Reading stored results-site pages: HTML walked with the standard html.parser inside
Arrow-batched ``mapInPandas`` tasks, embedded JSON parsed with ``from_json``.

HTML from results sites is not well-formed XML (``<br>``, cut pages), so the
JVM ``xpath`` functions cannot read it. Each task parses its own pages into a
small element tree and emits flat rows; all joins, filters and grouping
around it stay in Spark. Character references are decoded by the parser, the
same way for anchors, panels and tables, so names join across pages.
"""

from __future__ import annotations

import html
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def text(self) -> str:
        out = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def elements(self, tag=None):
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                continue
            if tag is None or n.tag == tag:
                yield n
            stack.extend(reversed(n.children))

    def child_elements(self, tag=None):
        return [c for c in self.children if not isinstance(c, str) and (tag is None or c.tag == tag)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, dict(attrs), self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(text: str) -> _Node:
    b = _TreeBuilder()
    try:
        b.feed(text or "")
        b.close()
    except Exception:
        pass
    return b.root


def _heading_of(div: _Node) -> str | None:
    heads = [c for c in div.child_elements("div") if "panel-heading" in (c.attrs.get("class") or "").split()]
    return heads[0].text() if heads else None


def _round_panels(root: _Node) -> list[tuple[int, str | None, list[str], list[str]]]:
    """Round panels of a team page: the children after the first inside the results container.

    The container is the parent of the first div holding a ``panel-heading``.
    Each panel gives (position, heading or None, second-row cells, third-row cells).
    """
    first = next((d for d in root.elements("div") if _heading_of(d) is not None), None)
    if first is None or first.parent is None:
        return []
    out = []
    for n, div in enumerate(first.parent.child_elements("div")[1:], start=1):
        tables = list(div.elements("table"))
        rows = _rows_of(tables[0]) if tables else []
        names = rows[1] if len(rows) > 1 else []
        places = rows[2] if len(rows) > 2 else []
        out.append((n, _heading_of(div), names, places))
    return out


def _rows_of(table: _Node) -> list[list[str]]:
    return [[c.text() for c in tr.elements() if c.tag in ("td", "th")] for tr in table.elements("tr")]


ANCHOR_SCHEMA = "page_id bigint, line_id bigint, href string, link_text string"
PANEL_SCHEMA = "page_id bigint, line_id bigint, panel_no int, heading string, names array<string>, places array<string>"
TABLE_SCHEMA = "page_id bigint, line_id bigint, row_no int, cells array<string>"


#: Pages whose parsed rows a task holds at once.
_PAGES_AT_ONCE = 200


def _few_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same pages in small frames: rows go out as they are found, not once a whole Arrow batch is parsed."""
    for pdf in batches:
        for start in range(0, len(pdf), _PAGES_AT_ONCE):
            yield pdf.iloc[start : start + _PAGES_AT_ONCE]


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _few_pages(batches):
        out = []
        for page_id, line_id, text in zip(pdf["page_id"], pdf["line_id"], pdf["html"]):
            for a in parse_html(text).elements("a"):
                if "href" in a.attrs and a.attrs["href"] is not None:
                    out.append((page_id, line_id, a.attrs["href"], a.text()))
        yield pd.DataFrame(out, columns=["page_id", "line_id", "href", "link_text"])


def _panels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _few_pages(batches):
        out = []
        for page_id, line_id, text in zip(pdf["page_id"], pdf["line_id"], pdf["html"]):
            for n, heading, names, places in _round_panels(parse_html(text)):
                out.append((page_id, line_id, n, heading, names, places))
        yield pd.DataFrame(out, columns=["page_id", "line_id", "panel_no", "heading", "names", "places"])


def _first_table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _few_pages(batches):
        out = []
        for page_id, line_id, text in zip(pdf["page_id"], pdf["line_id"], pdf["html"]):
            tables = list(parse_html(text).elements("table"))
            if tables:
                for i, cells in enumerate(_rows_of(tables[0])):
                    out.append((page_id, line_id, i, cells))
        yield pd.DataFrame(out, columns=["page_id", "line_id", "row_no", "cells"])


PARSED_SCHEMA = (
    "page_id bigint, line_id bigint, part string, n int, a string, b string, "
    "names array<string>, places array<string>"
)


def _parse_by_kind(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One pass per page: anchors of team tabs, panels of team pages, first-table rows of speaker tabs."""
    for pdf in _few_pages(batches):
        out = []
        for page_id, line_id, kind, text in zip(pdf["page_id"], pdf["line_id"], pdf["kind"], pdf["html"]):
            root = parse_html(text)
            if kind == "team_tab":
                for a in root.elements("a"):
                    if a.attrs.get("href") is not None:
                        out.append((page_id, line_id, "anchor", None, a.attrs["href"], a.text(), None, None))
            elif kind == "team_page":
                for n, heading, names, places in _round_panels(root):
                    out.append((page_id, line_id, "panel", n, heading, None, names, places))
            elif kind == "speaker_tab":
                tables = list(root.elements("table"))
                if tables:
                    for i, cells in enumerate(_rows_of(tables[0])):
                        out.append((page_id, line_id, "row", i, None, None, cells, None))
        yield pd.DataFrame(out, columns=["page_id", "line_id", "part", "n", "a", "b", "names", "places"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every page parsed once, by its kind, into one long table (``part`` = anchor, panel or row)."""
    return pages.select("page_id", "line_id", "kind", "html").mapInPandas(_parse_by_kind, PARSED_SCHEMA)


def anchors_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("part") == "anchor").select(
        "page_id", "line_id", F.col("a").alias("href"), F.col("b").alias("link_text")
    )


def panels_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("part") == "panel").select(
        "page_id", "line_id", F.col("n").alias("panel_no"), F.col("a").alias("heading"), "names", "places"
    )


def table_rows_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("part") == "row").select(
        "page_id", "line_id", F.col("n").alias("row_no"), F.col("names").alias("cells")
    )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href: raw attribute value and decoded text."""
    return pages.select("page_id", "line_id", "html").mapInPandas(_anchors, ANCHOR_SCHEMA)


def page_panels(pages: DataFrame) -> DataFrame:
    """Every round panel (children after the first of the results container): heading, second- and third-row cells."""
    return pages.select("page_id", "line_id", "html").mapInPandas(_panels, PANEL_SCHEMA)


def page_first_table(pages: DataFrame) -> DataFrame:
    """Rows of the page's first table (row 0 is the header) as cell texts."""
    return pages.select("page_id", "line_id", "html").mapInPandas(_first_table, TABLE_SCHEMA)


@pandas_udf(ArrayType(StringType()))
def unescape_all(s: pd.Series) -> pd.Series:
    """Decode HTML character references in every element of an array column."""
    return s.map(lambda arr: None if arr is None else [None if v is None else html.unescape(v) for v in arr])


# Embedded JSON of a Tabbycat team tab: the object after 'vueData = ' in the
# first script; its first key is read as the tables list.
VUE_OBJECT = r"(?s)vueData = \{\s*\"?\w+\"?\s*:(.*?)\}\s*;?\s*</script>"
VUE_SCHEMA = (
    "tables array<struct<data:array<array<struct<text:string,"
    "popover:struct<content:array<struct<text:string>>>>>>>>"
)


def vue_tables(html_col: Column) -> Column:
    """The parsed tables of an embedded team tab, NULL when the object is missing or malformed."""
    body = F.regexp_extract(html_col, VUE_OBJECT, 1)
    doc = F.concat(F.lit('{"tables":'), body, F.lit("}"))
    parsed = F.from_json(doc, VUE_SCHEMA, {"mode": "PERMISSIVE"})
    return F.when(F.length(body) > 0, parsed["tables"])
