"""Readable text of web pages: everything a reader sees, laid out in blocks, lists and aligned tables.

A page is parsed into open elements, closing those whose end tags HTML lets authors leave out. Hidden elements are
skipped. Text flows into lines; block elements break lines, paragraphs and headings stand apart by an empty line,
list items carry markers and indents, and the cells of a table line up in columns. Formulas and drawings give their text
and labels; form fields give what they show before anyone fills them in.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript iframe object canvas audio video datalist "
                   "title".split())
# Elements of drawings and formulas that are not shown, and those whose text stands apart from its neighbours.
UNSEEN_IN = {"svg": frozenset("desc defs metadata symbol clippath mask marker pattern".split()),
             "math": frozenset("annotation annotation-xml mphantom".split())}
SPACED_IN = {"svg": frozenset(("text",)), "math": frozenset(("mfrac", "mtd"))}
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Blocks with an empty line around them, and plain ones that only start a new line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | frozenset("html body div section article aside header footer nav main address form fieldset li dt dd "
                           "figcaption details summary center caption tr".split())
EXACT = frozenset(("pre", "textarea"))
ITEMS, CELLS, SECTIONS = frozenset(("li",)), frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
# A start tag ends open elements of the second set, unless one of the third is opened within them.
LISTS, TABLE = frozenset(("ul", "ol")), frozenset(("table",))
IMPLIED_ENDS = ({t: (frozenset(("p",)), CELLS | TABLE | frozenset(("button",))) for t in BLOCKS}
                | {"li": (ITEMS | {"p"}, LISTS), "dt": (frozenset(("dt", "dd", "p")), frozenset(("dl",))),
                   "dd": (frozenset(("dt", "dd", "p")), frozenset(("dl",))), "tr": (CELLS | {"tr", "caption"}, TABLE),
                   "td": (CELLS | {"caption"}, TABLE), "th": (CELLS | {"caption"}, TABLE)}
                | {t: (CELLS | SECTIONS | {"tr", "caption"}, TABLE) for t in SECTIONS})
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
# Rules of a page's own style sheet that concern one tag, class or id. Rules for other media are left out.
AT_RULE = re.compile(r"/\*.*?\*/|@[^{};]*(?:;|\{(?:[^{}]*\{[^{}]*\})*[^{}]*\})", re.S)
STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
SIMPLE = re.compile(r"[.#]?[A-Za-z_][\w-]*\Z")
DISPLAY = re.compile(r"(?:^|;)\s*(?:display|visibility)\s*:", re.I)
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}
# Deeper lists are not indented further, and no cell spans more columns or rows.
MOST_INDENT, MOST_SPAN = 20, 1000
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
SPACE = re.compile(r"[ \t\n\r\f]+")


def width(text: str) -> int:
    """Columns that ``text`` takes: wide East Asian characters take two, combining marks none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


class Flow:
    """Lines of text under way, with the empty lines and indents due before the next word."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.gap = False
        self.space = False
        self.marker = ""
        self.indent = 0

    def text(self, data: str, exact: bool = False) -> None:
        if exact:
            first, *rest = data.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(keep_empty=True)
                self._add(line)
            return
        words = SPACE.sub(" ", data)
        if words.startswith(" "):
            self.space = bool(self.parts)
        if words := words.strip(" "):
            self._add((" " if self.space else "") + words)
            self.space = data[-1] in " \t\n\r\f"

    def _add(self, piece: str) -> None:
        if not piece:
            return
        if not self.parts:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.parts.append("  " * min(max(self.indent - bool(self.marker), 0), MOST_INDENT) + self.marker)
            self.marker = ""
        self.parts.append(piece)

    def end_line(self, keep_empty: bool = False) -> None:
        if self.parts or keep_empty:
            self.lines.append("".join(self.parts).rstrip())
        self.parts, self.space = [], False

    def end_block(self, apart: bool) -> None:
        self.end_line()
        self.gap = self.gap or apart

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


class Menu:
    """The options of a ``select``: a list shows them all, a closed menu the selected or else the first usable one."""

    def __init__(self, given: dict):
        size = given.get("size") or ""
        self.is_list = "multiple" in given or size.isdecimal() and size.lstrip("0") not in ("", "1")
        self.group_off = False
        self.options: list[tuple[int, bool, str]] = []  # (2 selected, 1 usable or 0, whether a list shows it, text)

    def shown(self) -> list[str]:
        if self.is_list:
            return [text for _, listed, text in self.options if listed]
        selected = [text for rank, _, text in self.options if rank == 2]
        return selected[-1:] or [text for rank, _, text in self.options if rank == 1][:1]


class PageText(HTMLParser):
    """Builds the open elements of a page and renders their text as they close."""

    CDATA_CONTENT_ELEMENTS = (*HTMLParser.CDATA_CONTENT_ELEMENTS, "textarea")  # tags in it are shown as they are written

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # (tag, whether it is what hides its content)
        self.hidden = self.exact = 0
        self.flows = [Flow()]
        self.lists: list[int | None] = []  # next number of each open ordered list
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands among the open elements
        self.tables: list[list[list[Cell]]] = []  # rows of cells
        self.spans: list[tuple[int, int]] = []  # columns and rows of each open cell
        self.hiding: set[str] = set()  # tags, .classes and #ids that the page's style sheet hides
        self.graphics: list[str] = []  # open drawings and formulas
        self.menus: list[Menu] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close()
        if tag in IMPLIED_ENDS:
            self._close_implied(*IMPLIED_ENDS[tag])
        if tag in VOID:
            if not self.hidden:
                self._void(tag, dict(attrs))
            return
        given = dict(attrs)
        if tag in ("option", "optgroup") and self.menus:
            self._close_implied(frozenset(("option", tag)), frozenset(("select",)))
        hides = (tag in UNSEEN or "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))
                 or tag == "dialog" and "open" not in given or self._hidden_by_sheet(tag, given))
        if self.graphics:
            hides = (hides or tag in UNSEEN_IN[self.graphics[-1]] or given.get("display") == "none"
                     or given.get("visibility") in ("hidden", "collapse"))
        if tag == "option" and self.menus and not self.hidden:
            menu = self.menus[-1]
            rank = 2 if "selected" in given else int("disabled" not in given and not menu.group_off)
            menu.options.append((rank, not hides, given.get("label") or ""))
            hides = False  # a closed menu shows its option even if the opened one does not list it
        spaced = self._stands_apart(tag, given)
        self.places[tag].append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        if self.hidden:
            return
        flow = self.flows[-1]
        if spaced:
            flow.text(" ")
        if tag in UNSEEN_IN:
            self.graphics.append(tag)
        elif tag == "select":
            self.menus.append(Menu(given))
            self.flows.append(Flow())
        elif tag == "optgroup" and self.menus:
            self.menus[-1].group_off = "disabled" in given
            self.menus[-1].options.append((0, bool(given.get("label")), given.get("label") or ""))
        elif tag == "textarea" or tag == "option" and self.menus:
            self.flows.append(Flow())
        if tag in BLOCKS:
            flow.end_block(tag in APART and not (tag in LISTS and self.lists))
        if tag in LISTS:
            start = given.get("start") or "1"
            self.lists.append(int(start) if tag == "ol" and start.isdecimal() else 1 if tag == "ol" else None)
            flow.indent += 1
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            flow.marker = "- " if number is None else f"{number}. "
            if number is not None:
                self.lists[-1] += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.flows.append(Flow())
            self.spans.append((span(given.get("colspan")), span(given.get("rowspan"), MOST_SPAN)))
        self.exact += tag in EXACT

    def _stands_apart(self, tag: str, given: dict) -> bool:
        """Whether a part of a drawing or formula is placed by itself: a label, a line of one, a half of a fraction."""
        if not self.graphics:
            return False
        return tag in SPACED_IN[self.graphics[-1]] or self.open[-1][0] == "mfrac" or tag == "tspan" and "x" in given

    def _hidden_by_sheet(self, tag: str, given: dict) -> bool:
        if not self.hiding or tag in ("html", "body"):  # sheets hide whole pages only until they are loaded
            return False
        names = {tag, f"#{given.get('id')}", *(f".{name}" for name in (given.get("class") or "").split())}
        return not names.isdisjoint(self.hiding)

    def _read_sheet(self, sheet: str) -> None:
        """Remember what simple rules hide; of several rules for the same elements, the last counts."""
        for selectors, style in STYLE_RULE.findall(AT_RULE.sub("", sheet)):
            names = {name for name in map(str.strip, selectors.split(",")) if SIMPLE.match(name)}
            if HIDDEN_STYLE.search(style):
                self.hiding |= names
            elif DISPLAY.search(style):
                self.hiding -= names

    def _field(self, lines: list[str]) -> None:
        """What a form field shows: within the line if it is one line, else in lines of its own."""
        flow = self.flows[-1]
        if len(lines) < 2:
            flow.text(f" {''.join(lines)} ")
            return
        flow.end_line()
        for line in lines:
            flow.text(line, exact=True)
            flow.end_line(keep_empty=True)

    def _void(self, tag: str, given: dict) -> None:
        flow = self.flows[-1]
        if tag == "br":
            flow.end_line(keep_empty=bool(flow.lines) and not flow.parts)
        elif tag == "hr":
            flow.end_block(True)
        elif "hidden" in given or HIDDEN_STYLE.search(given.get("style") or "") or self._hidden_by_sheet(tag, given):
            return
        elif tag == "img" and given.get("alt"):
            flow.text(given["alt"])
        elif tag == "input" and (kind := (given.get("type") or "").lower()) in BUTTONS:
            flow.text(f" {given.get('value') or BUTTONS[kind]} ")

    def _close_implied(self, ends: frozenset, within: frozenset) -> None:
        floor = self._last(within)
        found = [places[bisect_right(places, floor)] for tag in ends if (places := self.places[tag]) and places[-1] > floor]
        while found and len(self.open) > min(found):
            self._close()

    def _last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of ``tags`` stands, -1 if none is open."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def handle_endtag(self, tag: str) -> None:
        at = self._last((tag,))
        if tag not in CELLS | SECTIONS | TABLE | {"tr"} and self._last(CELLS) > at:
            return  # a stray end tag inside a cell does not end what is around the table
        while at >= 0 and len(self.open) > at:
            self._close()

    def _close(self) -> None:
        tag, hides = self.open.pop()
        self.places[tag].pop()
        if self.hidden:
            self.hidden -= hides
            return
        if tag in CELLS and self.tables:
            cell = self.flows.pop().done()
            self.tables[-1][-1].append(Cell(cell, *self.spans.pop()))
            return
        self.exact -= tag in EXACT
        if tag == "textarea":
            lines = self.flows.pop().done()
            self._field(lines[1:] if lines and not lines[0] else lines)  # a line break right after the tag is not shown
        elif tag == "option" and self.menus:
            text, options = " ".join(self.flows.pop().done()), self.menus[-1].options
            rank, listed, label = options[-1]
            options[-1] = rank, listed, label or text
        elif tag == "select":
            self.flows.pop()
            self._field(self.menus.pop().shown())
        elif tag == "optgroup" and self.menus:
            self.menus[-1].group_off = False
        elif tag in UNSEEN_IN:
            self.graphics.pop()
        flow = self.flows[-1]
        if self.graphics and tag in SPACED_IN[self.graphics[-1]]:
            flow.text(" ")
        if tag == "table" and self.tables:
            flow.end_block(True)
            for line in aligned(self.tables.pop()):
                flow.text(line, exact=True)
                flow.end_line()
        if tag in LISTS and self.lists:
            self.lists.pop()
            flow.indent = max(flow.indent - 1, 0)
        if tag in BLOCKS:
            flow.end_block(tag in APART and not (tag in LISTS and self.lists))
        if tag == "li":
            flow.marker = ""

    def handle_data(self, data: str) -> None:
        if self.cdata_elem == "textarea":
            data = unescape(data)
        if self.cdata_elem == "style":
            self._read_sheet(data)
        if not self.hidden:
            self.flows[-1].text(data, exact=bool(self.exact))

    def result(self) -> str:
        if self.cdata_elem == "textarea":
            self.handle_data(self.rawdata)  # a field that is never closed shows the rest of the page
            self.rawdata = ""
        elif CUT_TAG.match(self.rawdata):
            self.rawdata = ""  # a tag that the page's end cuts off is not text
        self.close()
        while self.open:
            self._close()
        return "\n".join(self.flows[0].done())


def span(given: str | None, zero: int = 1) -> int:
    """A cell's number of columns or rows: 1 if it is not a number, and ``zero`` for 0."""
    known = given and given.isascii() and given.isdigit()
    return min(int(given[-9:]) or zero, MOST_SPAN) if known else 1


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Each row's cells with their columns, past those that cells of earlier rows still take up."""
    taken: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    result = []
    for number, row in enumerate(rows):
        taken = sorted(t for t in taken if t[2] > number)
        column, found, waiting = 0, [], list(reversed(taken))
        for cell in row:
            while waiting and waiting[-1][0] <= column:
                column = max(column, waiting.pop()[1])
            found.append((column, cell))
            if cell.rows > 1:
                taken.append((column, column + cell.columns, number + cell.rows))
            column += cell.columns
        result.append(found)
    return result


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Text lines of a table: columns as wide as their widest line, two spaces between them.

    A cell over several columns begins at the first and only widens them if its text needs more than all of them.
    """
    table = placed(rows)
    columns = sorted({column for row in table for column, _ in row})
    widths = dict.fromkeys(columns, 0)
    wide = []
    for row in table:
        for (column, cell), (following, _) in zip(row, row[1:]):
            size = max(map(width, cell.lines), default=0)
            inner = columns[bisect_left(columns, column):bisect_left(columns, following)]
            if len(inner) == 1:
                widths[column] = max(widths[column], size)
            else:
                wide.append((inner, size))
    for inner, size in wide:
        widths[inner[-1]] += max(size - sum(widths[c] + 2 for c in inner) + 2, 0)
    starts = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    lines = []
    for row in table:
        for n in range(max((len(cell.lines) for _, cell in row), default=0)):
            line, end = [], 0
            for column, cell in row:
                text = cell.lines[n] if n < len(cell.lines) else ""
                line.append(" " * (starts[column] - end) + text)
                end = starts[column] + width(text)
            lines.append("".join(line).rstrip())
    return lines


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for NULL."""
    page = PageText()
    page.feed(html or "")
    return page.result()


def page_texts(pages: DataFrame, keep: Column, html_col: str = "html") -> DataFrame:
    """For each page: ``doc`` (``keep``) and its visible ``text``. Broken markup is read as far as it makes sense."""
    return map_texts(pages, keep, F.col(html_col), "text string", lambda: lambda pages: [(visible_text(p),) for p in pages])
