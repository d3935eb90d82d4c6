"""Element selection on fetched pages, run inside Arrow-batched tasks.

Spark has no HTML parser that tolerates real pages (unclosed <br>, stray end
tags), so each task builds a small element tree with the standard library's
html.parser and selects what the catalogue needs:

* listing pages: every h4 whose class list holds 'title', with its first
  anchor's text and href;
* detail pages: the h6 rows of the first 'info-block' div (text, first span
  text, anchor texts), the schedule notice text and the star score.

Only the selected raw texts leave the task; the labelling rules that turn
them into fields are Spark expressions (see reelframe.operators.extraction).
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

from reelframe.functions.shipping import ship_by_value

ship_by_value(__name__)

# Elements that never have content or an end tag.
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                 "source", "track", "wbr"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def text(self) -> str:
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self, tag: str | None = None) -> Iterator[Element]:
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if tag is None or node.tag == tag:
                yield node
            stack.extend(reversed(node.children))

    def first(self, tag: str) -> Element | None:
        return next(self.iter(tag), None)


class _TreeBuilder(HTMLParser):
    """Lenient tree building: an end tag closes the nearest open element of its name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(markup: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(markup)
    builder.close()
    return builder.root


def listing_headers(markup: str | None) -> list[dict]:
    """(name, link) of every h4.title whose first anchor has an href, in page order."""
    if markup is None:
        return []
    out = []
    for h4 in parse_html(markup).iter("h4"):
        if "title" not in h4.classes():
            continue
        a = h4.first("a")
        if a is None or "href" not in a.attrs:
            continue
        out.append({"name": a.text().strip(), "link": a.attrs["href"]})
    return out


def detail_parts(markup: str | None) -> dict:
    """Raw h6 rows of the first info block, the notice text and the star score of one page."""
    empty = {"has_block": False, "rows": [], "notice": None, "has_star": False, "score": None}
    if markup is None:
        return empty
    root = parse_html(markup)
    block = next((d for d in root.iter("div") if "info-block" in d.classes()), None)
    rows = []
    if block is not None:
        for h6 in block.iter("h6"):
            span = h6.first("span")
            rows.append({"text": h6.text(), "span": None if span is None else span.text(),
                         "anchors": [a.text() for a in h6.iter("a")]})
    notice = next((d for d in root.iter("div") if "myui-player__notice" in d.classes()), None)
    star = next((d for d in root.iter("div") if d.attrs.get("id") == "star"), None)
    return {"has_block": block is not None, "rows": rows,
            "notice": None if notice is None else notice.text(),
            "has_star": star is not None, "score": None if star is None else star.attrs.get("data-score")}


HEADER_TYPE = pa.list_(pa.struct([("name", pa.string()), ("link", pa.string())]))
ROW_TYPE = pa.list_(pa.struct([("text", pa.string()), ("span", pa.string()), ("anchors", pa.list_(pa.string()))]))


# Pages that are parsed and handed on together: what a task holds does not grow with Spark's batches.
STEP_PAGES = 256


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, STEP_PAGES):
            yield batch.slice(first, STEP_PAGES)


def listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (page_id, crawl_id, url, html) -> (page_id, crawl_id, url, headers)."""
    for batch in _steps(batches):
        cols = batch.to_pydict()
        headers = [listing_headers(h) for h in cols["html"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["page_id"], pa.int64()), pa.array(cols["crawl_id"], pa.int64()),
             pa.array(cols["url"], pa.string()), pa.array(headers, HEADER_TYPE)],
            names=["page_id", "crawl_id", "url", "headers"])


def detail_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (page_id, crawl_id, url, fetched_at, html) -> page id, keys and raw parts."""
    for batch in _steps(batches):
        parts = [detail_parts(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("crawl_id"), batch.column("url"), batch.column("fetched_at"),
             pa.array([p["has_block"] for p in parts], pa.bool_()),
             pa.array([p["rows"] for p in parts], ROW_TYPE),
             pa.array([p["notice"] for p in parts], pa.string()),
             pa.array([p["has_star"] for p in parts], pa.bool_()),
             pa.array([p["score"] for p in parts], pa.string())],
            names=["page_id", "crawl_id", "url", "fetched_at", "has_block", "rows", "notice", "has_star",
                   "score"])
