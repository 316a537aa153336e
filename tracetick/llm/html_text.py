"""Visible text of web pages, laid out as a reader sees it.

The page is read once. Open elements form a stack, on which missing end tags
and table rows are implied. Every element writes into a flow of lines: blocks
start lines of their own, list items get a mark and an indent, and the cells
of a table are aligned in columns when it closes. Elements that a browser does
not show write nothing, be it for their kind, their attributes or the style
rules of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tracetick.llm.texts import map_texts

VOID = set("area base br col embed hr img input link meta source track wbr".split())
NEVER_SHOWN = set("head script style template noscript iframe object audio video canvas datalist title".split())
#: Block elements and the blank lines that set them off.
SPACED = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split(), 1)
BLOCKS = SPACED | dict.fromkeys(
    "html body div article section header footer nav main aside address form li dt dd tr td th caption "
    "figcaption details summary option legend hr".split(),
    0,
)
#: A start tag ends these open elements, up to the nearest of the elements after them.
ENDS = {
    "li": ("li", "ul ol"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "tr": ("tr td th caption", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot tr td th caption", "table"),
    "tbody": ("thead tbody tfoot tr td th caption", "table"),
    "tfoot": ("thead tbody tfoot tr td th caption", "table"),
    "body": ("head", "body"),
}
ENDS = {tag: (set(a.split()), set(b.split())) for tag, (a, b) in ENDS.items()}
#: Blocks also end an open paragraph, unless one of these lies between.
KEEPS_PARAGRAPH = set("table td th caption button object li dd dt".split())

#: Comments and elements without markup inside; one that never ends reaches to the end of the page.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(style|script|textarea|title)\b([^<>]*)>(.*?)(?:</\1|\Z)", re.I | re.S)
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
OTHER_MEDIA = re.compile(r"\bmedia\s*=\s*[\"']?\s*(?!all\b|screen\b)\w", re.I)
#: An element's name, classes and id, all optional.
SELECTOR = re.compile(r"(?=.)(\*|[a-z][\w-]*)?((?:[.#][\w-]+)*)", re.I)
DECLARATION = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")
#: Deeper lists, cells and tables flow into the one around them, as each level copies the lines inside.
MAX_NESTED = 256
#: Wider cells run over their column instead of widening it.
MAX_COLUMN = 40


def declarations(css: str, inline: bool, weight: tuple = ()) -> dict[str, tuple]:
    """The last ``display`` and ``visibility`` of a style, each as (rank, value); important ones rank higher."""
    found: dict[str, tuple] = {}
    for name, value, important in DECLARATION.findall(css):
        ranked = ((bool(important), inline, weight), value.lower())
        if name.lower() not in found or ranked[0] >= found[name.lower()][0]:
            found[name.lower()] = ranked
    return found


class StyleRules:
    """The rules of a page's ``<style>`` elements that show or hide elements.

    Selectors of one element by name, classes and id count, wherever the rule
    stands. Those with combinators, attributes or states, and rules inside
    ``@`` blocks or for other media than a screen, don't.
    """

    def __init__(self, html: str) -> None:
        self._rules: dict[frozenset[str], dict[str, tuple]] = {}
        self._by_name: dict[str, list[frozenset[str]]] = {}
        self._read_so_far = 0
        for tag, attributes, css in RAW.findall(html):
            if tag.lower() == "style" and not OTHER_MEDIA.search(attributes):
                self._read(CSS_COMMENT.sub(" ", css))

    def _read(self, css: str) -> None:
        selectors, depth = "", 0
        for text, brace in re.findall(r"([^{}]*)([{}]|\Z)", css):
            if brace == "{":
                selectors = selectors if depth else text.rpartition(";")[2]
                depth += 1
                continue
            if depth == 1 and "@" not in selectors and DECLARATION.search(text):
                for selector in selectors.split(","):
                    self._add(selector.strip(), text)
            depth = max(depth - 1, 0)

    def _add(self, selector: str, css: str) -> None:
        parts = SELECTOR.fullmatch(selector)
        if not parts:
            return
        marks = re.findall(r"[.#][\w-]+", parts[2])
        names = frozenset([*marks, (parts[1] or "*").lower()])
        ids = sum(m[0] == "#" for m in marks)
        self._read_so_far += 1
        weight = (ids, len(marks) - ids, (parts[1] or "*") != "*", self._read_so_far)
        if names not in self._rules:
            self._by_name.setdefault(marks[-1] if marks else (parts[1] or "*").lower(), []).append(names)
        old = self._rules.get(names, {})
        new = declarations(css, False, weight)
        self._rules[names] = old | {k: v for k, v in new.items() if k not in old or v[0][0] >= old[k][0][0]}

    def style(self, tag: str, given: dict[str, str | None]) -> dict[str, str]:
        """The ``display`` and ``visibility`` that an element's rules and attributes give it."""
        best = declarations(given.get("style") or "", True)
        if self._rules:
            names = {tag, "*", f"#{given.get('id')}", *(f".{c}" for c in (given.get("class") or "").split())}
            for needed in (r for n in names for r in self._by_name.get(n, ()) if r <= names):
                for name, ranked in self._rules[needed].items():
                    best[name] = max(best.get(name, ranked), ranked)
        found = {name: value for name, (_, value) in best.items()}
        return {"display": "none"} | found if "hidden" in given else found


class Flow:
    """Lines of text with collapsed white space."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space, self._gap = False, 0

    def text(self, data: str, as_is: bool = False) -> None:
        if as_is:
            first, *more = data.split("\n")
            self._add(first)
            for line in more:
                self.lines.append("".join(self._line))
                self._line = [line]
            return
        shown = SPACE.sub(" ", data)
        if shown[:1] == " ":
            self._space, shown = True, shown[1:]
        if shown:
            ends = shown[-1] == " "
            self._add(shown[:-1] if ends else shown)
            self._space = ends

    def _add(self, shown: str) -> None:
        if self._line and self._space:
            self._line.append(" ")
        elif not self._line and self.lines:
            self.lines += [""] * self._gap
        self._line.append(shown)
        self._space, self._gap = False, 0

    def new_line(self) -> None:
        if not self._line and self.lines:
            self.lines += [""] * self._gap
            self._gap = 0
        self.lines.append("".join(self._line).rstrip())
        self._line, self._space = [], False

    def block(self, gap: int = 0) -> None:
        """End the line; at least ``gap`` blank lines come before the next text."""
        if self._line:
            self.lines.append("".join(self._line).rstrip())
        self._line, self._space = [], False
        self._gap = max(self._gap, gap)

    def write(self, lines: list[str], gap: int = 0) -> None:
        """Add finished lines as a block of their own."""
        self.block(gap)
        if lines:
            if self.lines:
                self.lines += [""] * self._gap
            self.lines += lines
            self._gap = gap

    def finished(self) -> list[str]:
        self.block()
        return self.lines


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    flow: Flow
    displayed: bool
    visible: bool
    as_is: bool
    own_flow: bool = False
    mark: str = ""
    items: int = 0
    rows: list[list[list[str]]] = field(default_factory=list)

    @property
    def shown(self) -> bool:
        return self.displayed and self.visible


def aligned(rows: list[list[list[str]]]) -> list[str]:
    """The lines of a table whose cells, each a list of lines, stand in columns."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(x) for x in cell if len(x) <= MAX_COLUMN)])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [(cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)]
            lines.append("  ".join(cells).rstrip())
    return lines


class PageReader(HTMLParser):
    def __init__(self, rules: StyleRules) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Flow()
        self._rules = rules
        self._open = [Element("", self.page, True, True, False)]
        self._nested = 0
        self._count: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._imply(tag)
        top = self._open[-1]
        if tag in BLOCKS and top.displayed:
            in_list = tag in ("ul", "ol") and any(e.tag == "li" for e in self._open[-2:])
            top.flow.block(0 if in_list else BLOCKS[tag])
        if tag == "br" and top.shown:
            top.flow.new_line()
        if tag in VOID:
            return
        style = self._rules.style(tag, dict(attrs))
        displayed = top.displayed and tag not in NEVER_SHOWN and style.get("display") != "none"
        # Unlike display, visibility can be given back to what is inside.
        visible = style["visibility"] not in ("hidden", "collapse") if style.get("visibility", "inherit") != "inherit" else top.visible
        element = Element(tag, top.flow, displayed, visible, top.as_is or tag in ("pre", "textarea"))
        if tag == "li":
            parent = next((e for e in reversed(self._open) if e.tag in ("ul", "ol")), None)
            if parent:
                parent.items += 1
            element.mark = f"{parent.items}. " if parent and parent.tag == "ol" else "- "
        if tag in ("li", "td", "th", "table", "blockquote") and self._nested < MAX_NESTED:
            element.flow, element.own_flow = Flow(), True
            self._nested += 1
        if tag == "tr" and (table := self._table()):
            table.rows.append([])
        self._open.append(element)
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        for i in range(len(self._open) - 1, 0, -1) if self._count[tag] else ():
            if self._open[i].tag == tag:
                self._close(i)
                break
            if self._open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "thead", "tbody", "tfoot"):
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].shown:
            self._open[-1].flow.text(data, self._open[-1].as_is)

    def _imply(self, tag: str) -> None:
        if tag in ENDS and any(self._count[t] for t in ENDS[tag][0]):
            ended, within = ENDS[tag]
            last = None
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag in within:
                    break
                if self._open[i].tag in ended:
                    last = i
            if last:
                self._close(last)
        if tag in BLOCKS and self._count["p"]:
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag == "p":
                    self._close(i)
                    break
                if self._open[i].tag in KEEPS_PARAGRAPH:
                    break
        if tag in ("td", "th") and (table := self._table()) and not any(
            e.tag == "tr" for e in self._open[self._open.index(table) :]
        ):
            self.handle_starttag("tr", [])

    def _table(self) -> Element | None:
        if not self._count["table"]:
            return None
        return next(e for e in reversed(self._open) if e.tag == "table")

    def _close(self, to: int) -> None:
        """End the innermost elements down to number ``to``."""
        while len(self._open) > to:
            element = self._open.pop()
            self._count[element.tag] -= 1
            around, gap = self._open[-1], BLOCKS.get(element.tag, 0)
            if not element.own_flow:
                if element.tag in BLOCKS and element.displayed:
                    around.flow.block(gap)
                continue
            self._nested -= 1
            lines = element.flow.finished()
            if not element.displayed or not (lines or element.rows or element.visible or element.tag in ("td", "th")):
                continue
            if element.tag in ("td", "th") and (table := self._table()) and table.own_flow and table.rows:
                table.rows[-1].append(lines)
            elif element.tag == "li":
                pad = " " * len(element.mark)
                mark = element.mark if element.visible else pad
                around.flow.write([(pad if i else mark) + x if x else x for i, x in enumerate(lines or [""])])
            elif element.tag == "table":
                around.flow.write(lines + aligned(element.rows), gap)
            else:
                around.flow.write(["  " * (element.tag == "blockquote") + x if x else x for x in lines], gap)

    def finished(self) -> str:
        self.close()
        self._close(1)
        return "\n".join(self.page.finished()).strip("\n")


def visible_text(html: str) -> str:
    reader = PageReader(StyleRules(html))
    reader.feed(html)
    return reader.finished()


def page_texts(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The pages (or their ``keep`` columns) with ``text``, all that a reader sees of ``html``.

    NULL and empty pages, and those with nothing to show, give empty text.
    Repeated pages stay, each with its text. A ``text`` column of the pages is
    replaced.
    """
    return map_texts(pages, "text string", lambda: lambda html: (visible_text(html),), keep=keep, text="html")
