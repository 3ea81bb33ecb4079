"""Main text of web pages by the distribution of text over their lines.

Markup is stripped to lines, one per block. Elements that cannot hold the main
text (menus, adverts, scripts and so on) are removed; container boundaries leave
empty lines. Text lengths summed over a sliding window of lines then surge where
text sets in and dive to zero where it ends. The stretch with the highest sum
leads, and every other stretch that belongs to it is joined, in page order:

* Text in ``<article>`` and ``<main>`` weighs more, so it leads over other text of like
  density, but not over a longer story elsewhere.
* The element that marks the leading stretch belongs to it whole.
* On equal terms (neither is marked) a stretch belongs when it surges to running text,
  or lies between two that do.
* Text marked apart from the leading stretch belongs when it is about as dense.

Pages are independent rows, so Arrow batches are parsed in the tasks that read
them, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from billweave.llm.tables import read

WINDOW = 3  # lines whose text lengths are summed
SURGE = 80  # characters in a window that make running text, unlike menu entries and imprints
MARKED_WEIGHT = 2  # of text in <article> and <main>

# elements whose content is never main text
DROPPED = frozenset(
    "nav header footer aside form script style noscript template head button select option textarea "
    "svg iframe object canvas dialog menu".split()
)
# words in class, id or role that mark such content in general elements. A name such as cookie-notice counts if all of
# its parts are marks or say where or what kind of box it is; with-sidebar and search-trees do not.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb "
    "breadcrumbs header footer sidebar aside cookie cookies consent notice newsletter subscribe popup modal "
    "comment comments disqus share sharing social related complementary contentinfo search".split()
)
PLAIN_WORDS = frozenset(
    "area bar bottom box container content global inner item items left link links list main outer page panel post posts primary "
    "right secondary section site slot top unit widget wrap wrapper".split()
)
CONTAINERS = frozenset("div section table ul ol dl main article body figure blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 li tr td th dt dd pre address figcaption caption thead tbody tfoot details summary "
    "title html".split()
)
# of the dropped elements, those that end a line; the others stand inside one
DROPPED_BLOCKS = BLOCKS | frozenset("nav header footer aside form head dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements whose end tag may be missing: what ends them, and the elements that this does not reach out of
PARAGRAPH_ENDS = (DROPPED_BLOCKS | {"fieldset"}) - frozenset("br caption head html summary tbody td tfoot th thead title tr".split())
CELLS = frozenset("td th tr tbody tfoot".split())
OPEN_ENDED = {
    "p": (PARAGRAPH_ENDS, frozenset("table td th caption button object template".split())),
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (CELLS, frozenset(["table"])), "th": (CELLS, frozenset(["table"])), "tr": (CELLS - {"td", "th"}, frozenset(["table"])),
}
_NAME = re.compile(r"[a-z]+")


def _marks_other_content(names: str) -> bool:
    """Whether one of the names in a class, id or role marks content that is not the main text."""
    parts = (set(_NAME.findall(name)) for name in names.lower().split())
    return any(not p.isdisjoint(DROPPED_WORDS) and p <= DROPPED_WORDS | PLAIN_WORDS for p in parts)


class _Lines(HTMLParser):
    """Collects ``(text, mark)`` lines of a page; empty lines are gaps.

    ``mark`` numbers the innermost ``<article>`` or ``<main>`` around the line, 0 if there is none;
    ``outside`` has the mark around each of them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self._text = [], []
        self._open = []  # [tag, dropped, mark outside]
        self._open_ended = Counter()  # elements among them whose end tag may be missing
        self._dropped = self._mark = 0
        self.outside = [0]
        self._heading = False  # the last line is a heading: it belongs to what follows

    def _break(self, gap: int = 0, heading: bool = False):
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.lines.append((text, self._mark))
            self._heading = heading
        if gap >= WINDOW or not self._heading:
            self.lines.extend([("", self._mark)] * gap)

    def _end_before(self, tag):
        """End the elements that the start of ``tag`` ends."""
        for name, (enders, scope) in OPEN_ENDED.items():
            if self._open_ended[name] and tag in enders:
                inner = next((entry[0] for entry in reversed(self._open) if entry[0] == name or entry[0] in scope), None)
                if inner == name:
                    self.handle_endtag(name)

    def handle_starttag(self, tag, attrs):
        self._end_before(tag)
        dropped = tag in DROPPED
        if not dropped and tag not in ("html", "body", "article", "main"):
            marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            dropped = _marks_other_content(marks)
        elif tag == "article" and attrs:
            marks = " ".join(v for k, v in attrs if k in ("class", "id") and v)
            dropped = not {"comment", "comments", "related"}.isdisjoint(_NAME.findall(marks.lower()))
        marked = tag in ("article", "main") and not dropped and not self._dropped
        if not self._dropped and tag in (DROPPED_BLOCKS if dropped else BLOCKS):
            self._break(gap=WINDOW if marked else tag in CONTAINERS or (dropped and tag not in VOID))
        if tag in VOID:
            return
        self._open.append((tag, dropped, self._mark))
        self._open_ended[tag] += tag in OPEN_ENDED
        self._dropped += dropped
        if marked:
            self.outside.append(self._mark)
            self._mark = len(self.outside) - 1

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS and not self._dropped:
            self._break()

    def handle_endtag(self, tag):
        if all(tag != entry[0] for entry in reversed(self._open)):
            return
        if tag in BLOCKS and not self._dropped:
            self._break(gap=tag in CONTAINERS, heading=tag in HEADINGS)
        while self._open:  # elements left open inside end with it
            name, dropped, mark = self._open.pop()
            self._open_ended[name] -= name in OPEN_ENDED
            self._dropped -= dropped
            if mark != self._mark:
                self._break(gap=WINDOW)
                self._mark = mark
            if name == tag:
                break

    def handle_data(self, data):
        if not self._dropped:
            self._text.append(data)

    def close(self):
        super().close()
        self._break()


def _stretches(lines: list) -> list:
    """``(peak, mark, texts)`` of every stretch from a surge to the next dive."""
    found, texts, mark, peak, total = [], [], 0, 0, 0
    weights = [len(text) * (MARKED_WEIGHT if inside else 1) for text, inside in lines] + [0] * WINDOW
    for at, weight in enumerate(weights):
        total += weight - (weights[at - WINDOW] if at >= WINDOW else 0)
        if weight:
            text, mark = lines[at]
            texts.append(text)
        peak = max(peak, total)
        if total == 0 and texts:  # dive: the window holds no text any more
            found.append((peak, mark, texts))
            texts, peak = [], 0
    return found


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, joined by single spaces."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    stretches = _stretches(page.lines)
    if not stretches:
        return ""
    lead = max(range(len(stretches)), key=lambda i: stretches[i][0])
    top, home, _ = stretches[lead]
    around, mark = set(), home  # the marked elements that hold the leading stretch
    while mark:
        around.add(mark)
        mark = page.outside[mark]

    def belongs(peak, mark):
        return mark in around or (peak >= SURGE if mark == home else peak * 2 >= top)

    kept = [i == lead or belongs(peak, mark) for i, (peak, mark, _) in enumerate(stretches)]
    if not home:  # short paragraphs between parts of the story
        story = [i for i, (_, mark, _) in enumerate(stretches) if kept[i] and not mark]
        for i in range(story[0], story[-1]):
            kept[i] = kept[i] or not stretches[i][1]
    return " ".join(text for keep, (_, _, texts) in zip(kept, stretches) if keep for text in texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    The whole page is read; a NULL, empty or text-free page gives an empty
    text. Repeated rows stay repeated.
    """

    def extract(batches):
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": batch["html"].map(main_text)})

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"page_id {kind}, url string, text string")


def page_texts(spark, root: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_main_text(read(spark, root, "pages")).selectExpr(
        "page_id", "url", "text", "cast(length(text) as bigint) n_chars"
    )
