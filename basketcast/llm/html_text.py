"""Visible text of HTML pages, laid out as a browser would place it.

Tags build a stack of open elements, with end tags implied where HTML leaves
them out. Text in elements that a browser does not show is dropped. Blocks start
on new lines, paragraphs are set apart by an empty line, list items get their
marks and indents, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("audio canvas datalist head iframe noembed noframes noscript object script style template title "
                   "video".split())
HEAD = frozenset("base link meta noscript script style template title".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = SPACED | frozenset("address article aside body caption center dd details dialog div dt fieldset figcaption "
                            "footer form header hgroup hr legend li main menu nav search section summary tbody td "
                            "tfoot th thead tr".split())
#: Open elements that a start tag ends, and the elements beyond which it does not look.
ENDS = {"li": ({"li"}, {"ol", "ul", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "option": ({"option"}, {"select"}), "optgroup": ({"optgroup"}, {"select"}),
        **{t: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")}}
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
#: A cell wider than this does not widen its column.
ALIGNED_WIDTH = 40


class _Box:
    """Lines of a part of the page that is placed as a whole: the page, a list item, a cell or a table."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.gap = False
        self.rows: list[list[tuple[int, list[str]]]] = []

    def end_line(self, keep_blanks: bool = False) -> None:
        text = "".join(self.inline)
        self.inline = []
        new = text.split("\n") if keep_blanks else [BLANKS.sub(" ", text).strip(" ")]
        if any(new):
            self.place(new)

    def place(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class _Element:
    __slots__ = ("tag", "hidden", "box", "count", "span")

    def __init__(self, tag, hidden, box, span=1):
        self.tag, self.hidden, self.box, self.count, self.span = tag, hidden, box, 0, span


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("", False, _Box())
        self.stack, self.open = [self.root], {"": 1}
        self.pre = 0

    def handle_starttag(self, tag, attrs):
        if self.open.get("head") and tag not in HEAD and tag != "head":
            self._end("head")
        if tag in BLOCKS and self.open.get("p"):
            self._end_nearest({"p"}, {"table", "td", "th", "li", "button"})
        if tag in ENDS:
            self._end_nearest(*ENDS[tag])
        top = self.stack[-1]
        if not top.hidden and tag in BLOCKS | {"br"}:
            self._break(top, tag in SPACED)
        if tag in VOID or tag in ("tr", "td", "th") and not self.open.get("table"):
            return
        values = dict(attrs)
        hidden = (top.hidden or tag in HIDDEN or "hidden" in values or bool(UNSEEN.search(values.get("style") or ""))
                  or tag == "dialog" and "open" not in values)
        span = values.get("colspan") or ""
        own = not hidden and tag in ("li", "td", "th", "table")
        self.stack.append(_Element(tag, hidden, _Box() if own else top.box,
                                   min(max(int(span), 1), 1000) if re.fullmatch("[0-9]{1,9}", span) else 1))
        self.open[tag] = self.open.get(tag, 0) + 1
        if not hidden:
            self.pre += tag == "pre"
            if tag == "tr":
                top.box.rows.append([])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        elif self.open.get(tag) and tag:
            self._end(tag)

    def handle_data(self, data):
        if self.open.get("head") and self.stack[-1].tag == "head" and data.strip():
            self._end("head")
        top = self.stack[-1]
        if not top.hidden:
            top.box.inline.append(data)

    def _break(self, element, spaced):
        element.box.end_line(self.pre > 0)
        element.box.gap |= spaced and bool(element.box.lines)

    def _end_nearest(self, tags, borders):
        if any(self.open.get(t) for t in tags):
            for element in reversed(self.stack):
                if element.tag in borders:
                    return
                if element.tag in tags:
                    return self._end(element.tag)

    def _end(self, tag):
        """Close the innermost ``tag`` and all that is open within it; a cell's tags end with its table at most."""
        if tag not in ("table", "") and self.open.get("table"):
            for element in reversed(self.stack):
                if element.tag == tag:
                    break
                if element.tag == "table":
                    return
        while self._close() != tag:
            pass

    def _close(self):
        element = self.stack.pop()
        tag, parent = element.tag, self.stack[-1]
        self.open[tag] -= 1
        if element.hidden:
            return tag
        if tag in BLOCKS:
            self._break(element, tag in SPACED - {"table"})
        self.pre -= tag == "pre"
        if tag == "li":
            parent.count += 1
            mark = f"{parent.count}. " if parent.tag == "ol" else "- "
            if element.box.lines:
                parent.box.place([(" " * len(mark) if i and line else mark if not i else "") + line
                                  for i, line in enumerate(element.box.lines)])
        elif tag in ("td", "th"):
            if not parent.box.rows:
                parent.box.rows.append([])
            parent.box.rows[-1].append((element.span, element.box.lines))
        elif tag == "table":
            lines = element.box.lines + _aligned(element.box.rows)
            if lines:
                parent.box.place(lines)
            parent.box.gap = bool(parent.box.lines)
        return tag

    def text(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._close()
        self.root.box.end_line()
        return "\n".join(self.root.box.lines).replace("\xa0", " ")


def _aligned(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Lines of a table: cells start at the same place in each row, two blanks apart."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for span, lines in row:
            fit = [len(x) for x in lines if len(x) <= ALIGNED_WIDTH]
            if span == 1:
                widths[column] = max([widths.get(column, 0), *fit])
            column += span
    out = []
    for row in rows:
        for k in range(max((len(lines) for _, lines in row), default=0)):
            line, column, due = "", 0, 0
            for span, lines in row:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if len(line) > due - 2 and line else line).ljust(due) + lines[k]
                due += sum(widths.get(c, 0) + 2 for c in range(column, column + span))
                column += span
            out.append(line)
    return out


def visible_text(html: str | None) -> str:
    """The text a reader sees; null and empty pages give the empty text."""
    page = _Page()
    page.feed(html or "")
    return page.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) for every page."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.record_batch([batch.column("id"), texts], ["id", "text"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, text string")
