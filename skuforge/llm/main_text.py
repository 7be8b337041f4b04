"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skuforge.llm.storage import read, texts_of

WINDOW = 3  # lines
SURGE = 60  # characters outside of links

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|title)\b(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<values>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)"""  # a tag without an end takes the rest
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S,
)
# Elements that begin a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag that the next of their kind ends, unless a list or table between them holds it.
ENDED_BY = {k: frozenset(v.split()) for k, v in {"li": "li", "dd": "dd dt", "dt": "dd dt", "td": "td th", "th": "td th", "tr": "tr", "option": "option"}.items()}
HOLDERS = frozenset("ul ol menu dl table".split())
CONTAINERS = frozenset("section div td".split())
# Elements that never hold the article, and words that name such parts in class, id and role. Words like
# comments-open or has-sidebar tell about the page, not about the part.
ASIDE = frozenset("nav footer aside menu dialog header".split())
NOTICES = r"ads?|advert\w*|comments?|consent|cookies?|disclaimer|newsletter|notice|popup|promo\w*|replies|respond|sponsor\w*|subscribe"
LAYOUT = r"banner|breadcrumbs?|footer|masthead|menu|modal|nav|navbar|navigation|related|share|sharing|sidebar|social|widget"


def labelled(words: str) -> re.Pattern[str]:
    """Finds one of the words in the class, id or role among a tag's attributes."""
    return re.compile(
        r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|[^\s"']*)(?<![a-z0-9])(?<!has[-_])(?<!with[-_])(?<!no[-_])"""
        rf"""(?:{words})(?![a-z0-9]|[-_](?:open|closed|enabled|disabled)(?![a-z0-9]))""",
        re.I,
    )


NAMED_NOTICE, NAMED_ASIDE = labelled(NOTICES), labelled(LAYOUT)


class Page:
    """Lines of a page, each with how much of it is no link and the block that it stands in; blocks are numbered in page order."""

    def __init__(self, page: str) -> None:
        self.texts: list[str] = []
        self.weights: list[int] = []
        self.blocks: list[int] = []
        self.names, self.parents = [""], [0]
        self.main = [0]  # the main element around a block
        self.article = [0]  # the outermost article around a block or, without one, the main element
        self.aside = [0]  # the innermost block around a block, or itself, that looks like a menu, form, advert or the like
        self.notices: set[int] = set()  # blocks labelled as notices, adverts or reader comments
        self._read(page)

    def _open(self, name: str, values: str) -> None:
        block, parent = len(self.names), self._stack[-1]
        around = self.article[parent]
        self.main.append(self.main[parent] or block * (name == "main"))
        self.names.append(name)
        self.parents.append(parent)
        self.article.append(block if name == "article" and self.names[around] != "article" or name == "main" and not around else around)
        is_aside = False
        if name not in ("article", "main", "body", "html"):
            if values and NAMED_NOTICE.search(values):
                self.notices.add(block)
            is_aside = block in self.notices or name == "form" or name in ASIDE and (name != "header" or not around) or bool(values and NAMED_ASIDE.search(values))
        self.aside.append(block if is_aside else self.aside[parent])
        self._places[name].append(len(self._stack))
        self._stack.append(block)

    def _close_to(self, names: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """End the innermost open block of these names, and all in it, if no block of ``within`` stands between."""
        innermost = lambda of: max((self._places[n][-1] for n in of if self._places[n]), default=0)
        place = innermost(names)
        if place > innermost(within):
            for block in self._stack[place:]:
                self._places[self.names[block]].pop()
            del self._stack[place:]

    def _read(self, page: str) -> None:
        self._stack, self._places = [0], defaultdict(list)  # open blocks, and where those of each name stand among them
        parts: list[str] = []
        linked = buttons = at = 0
        in_link = False

        def close() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                self.texts.append(text)
                self.weights.append(max(len(text) - linked, 0))
                self.blocks.append(self._stack[-1])
            parts.clear()
            linked = 0

        for tag in MARKUP.finditer(page):
            if not buttons and tag.start() > at:
                parts.append(page[at : tag.start()])
                linked += in_link * (tag.start() - at)
            at = tag.end()
            name = (tag["name"] or "").lower()
            ends = bool(tag["end"])
            if name == "button":
                buttons = max(buttons + (-1 if ends else 1), 0)
            elif buttons or not name:
                continue
            elif name == "a":
                in_link = not ends
            elif name == "br":
                parts.append(" ")
            elif name in BLOCKS:
                close()
                in_link = False
                if ends:
                    self._close_to(frozenset([name]))
                elif name != "hr":
                    if self.names[self._stack[-1]] == "p":
                        self._close_to(frozenset(["p"]))
                    if name in ENDED_BY:
                        self._close_to(ENDED_BY[name], HOLDERS)
                    self._open(name, tag["values"])
        if not buttons:
            parts.append(page[at:])
        close()

    def sums(self, values: list[int]) -> list[int]:
        """For every block the sum of ``values`` of all blocks in it and its own."""
        total = values.copy()
        for block in range(len(total) - 1, 0, -1):
            total[self.parents[block]] += total[block]
        return total

    def asides(self) -> set[int]:
        """Blocks to leave out: those that look like a menu, form, advert or the like, unless they hold the article.

        A form around the whole page, or a block whose class only tells that the page has
        a sidebar, holds a main element, or more text than all that would stay without it.
        Such a block is opened, the fullest first, and the blocks in it are judged in turn.
        Next to an article or main element that stays, no other block is taken for the article.
        A form is no article next to running text, or to any text of an article around it. Notices,
        adverts and comments are only opened for a main element, or for an article when no other text stays.
        """
        lines, articles, mains = [0] * len(self.names), [0] * len(self.names), [0] * len(self.names)
        for block, weight in zip(self.blocks, self.weights):
            lines[block] += weight
        inner: dict[int, list[int]] = {}
        for block, name in enumerate(self.names):
            articles[block], mains[block] = int(name in ("article", "main")), int(name == "main")
            if block and self.aside[block] == block:
                inner.setdefault(self.aside[self.parents[block]], []).append(block)
        held, articles, mains = self.sums(lines), self.sums(articles), self.sums(mains)
        left_out = {b for blocks in inner.values() for b in blocks}
        stays = marked = 0
        rest = held.copy()  # of an article, the text that stays

        def holds_article(block: int) -> bool:
            around = self.article[block]
            if mains[block]:
                return True
            if block in self.notices:
                return articles[block] > 0 and not marked and not stays
            if self.names[block] == "form" and (rest[around] if around else stays >= SURGE):
                return False
            return held[block] > stays and (not marked or around > 0)

        waiting = [(False, False, -held[0], 0)]
        while waiting:
            opened = heappop(waiting)[-1]
            if opened and not holds_article(opened):
                continue
            left_out.discard(opened)
            stays += held[opened]
            marked += articles[opened]
            rest[self.article[opened]] += held[opened] * (opened > 0)
            for block in inner.get(opened, ()):
                stays -= held[block]
                marked -= articles[block]
                rest[self.article[block]] -= held[block]
                if self.names[block] not in ASIDE:
                    heappush(waiting, (not mains[block], block in self.notices, -held[block], block))
        return left_out

    def without_asides(self) -> list[int]:
        """Numbers of the lines outside of menus, forms, adverts and the like."""
        left_out = self.asides()
        hidden = [False]
        for block in range(1, len(self.names)):
            hidden.append(block in left_out or hidden[self.parents[block]])
        return [i for i, block in enumerate(self.blocks) if not hidden[block]]


def main_text(page: str) -> str:
    """Text between the first surge and the last dive of the page's line windows, and the rest of the article around it.

    A window's weight is the text outside of links in three lines in a row. The
    text reaches from the first window that weighs 60 characters, or as much as
    the fullest one, to the last, without lines at its ends that are links only. Short
    lines and links before and after it belong to it if they stand in the same article.
    """
    read = Page(page)
    lines = read.without_asides()
    weights = np.array([read.weights[i] for i in lines], np.int64)
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1 :] if len(weights) >= WINDOW else np.array([weights.sum()])
    full = np.flatnonzero(sums[: max(len(weights) - WINDOW + 1, 1)] >= min(SURGE, sums.max()))
    surge, dive = int(full[0]), min(int(full[-1]) + WINDOW, len(lines))
    inside = surge + np.flatnonzero(weights[surge:dive])
    first, last = whole_article(read, lines, int(inside[0]), int(inside[-1]))
    return "\n".join(read.texts[i] for i in lines[first : last + 1])


def whole_article(read: Page, lines: list[int], first: int, last: int) -> tuple[int, int]:
    """Extend a range of lines over the articles that it begins and ends in.

    Where a page marks no article, the innermost section, div or table cell that holds more
    than half of the range's text takes its place. Text that stands in none of these is
    joined by the lines next to it that are in none either and are not links only.
    """
    blocks = [read.blocks[i] for i in lines]
    own = [0] * len(read.names)
    for i in range(first, last + 1):
        own[blocks[i]] += read.weights[lines[i]]
    held = read.sums(own)
    container = max((b for b, name in enumerate(read.names) if name in CONTAINERS and 2 * held[b] > held[0]), default=0)
    within = [not container]  # whether a block is in the container, or in none if there is none
    for b in range(1, len(read.names)):
        within.append(b == container or within[read.parents[b]] and (container > 0 or read.names[b] not in CONTAINERS))

    def joins(edge: int, line: int) -> bool:
        a, b, has_text = blocks[edge], blocks[line], read.weights[lines[line]] > 0
        if read.article[a] or read.article[b]:
            # A main element may hold the heading ahead of its article.
            return read.article[a] == read.article[b] or line < edge and has_text and 0 < read.main[a] == read.article[b]
        return within[b] and (container > 0 or has_text)

    while first > 0 and joins(first, first - 1):
        first -= 1
    while last + 1 < len(lines) and joins(last, last + 1):
        last += 1
    return first, last


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows page_id, url, text, n_chars for every page; ``html`` that is null, empty or without an article gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kept = pages.select("page_id", "url")
    return pages.select("page_id", "url", "html").mapInArrow(run, kept.schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read(spark, data_dir, "pages"))
