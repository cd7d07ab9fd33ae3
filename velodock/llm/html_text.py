"""Main text of web pages by tag-path ratios.

A page's content shares a few paths of block elements, which carry long runs of punctuated
text; menus and lists of links do not.  Text length and punctuation are summed per path from
the root to the block, divided by the number of blocks, fused into one score, and smoothed
with the scores of the neighbouring blocks.  The element that holds the best paths is the
content's container, and all its blocks are content, short list items and table cells too.
Outside it, paths above a share of the page's best are content, with the headings among them.
Parts that say what they are (navigation, forms, scripts, adverts, comments and the like)
never take part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.llm.batches import small_batches

THRESHOLD = 0.15  # of the best path's score
CONTAINED = 0.5  # of the best path's score; such paths lie in the content's container
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_SKIPPED = frozenset("head title script style noscript template nav footer aside form button select "
                     "textarea iframe object svg canvas audio video menu dialog".split())
_FRAME = frozenset(("html", "body", "main", "article"))
# Words in class names, ids and roles of page parts that are not content.
_SKIPPED_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising adsense banner sponsor sponsored "
    "sponsors promo promos promotion cookie cookies consent gdpr notice notices alert alerts notification "
    "notifications announcement newsletter newsletters subscribe subscription signup comment comments commentlist "
    "respond reply replies disqus sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs footer "
    "masthead share sharing social related recommended recommendations popup modal contentinfo complementary "
    "search widget widgets pagination pager toolbar".split())
_LAYOUT_WORDS = frozenset("no not has have with without hide".split())  # "no-sidebar" tells how a page is laid out
_SITE_HEADERS = frozenset(("site-header", "global-header", "top-header"))
_NAME_WORDS = re.compile(r"[a-z0-9]+|[A-Z](?:[a-z0-9]+|[A-Z0-9]*(?![a-z]))")
_COMMENT = re.compile("comment|reply", re.I)
# Parts of a text, which don't hold all of it.
_PIECES = _HEADINGS | frozenset("p ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre "
                                "figure figcaption details summary address".split())
_CLOSES_P = frozenset("address article aside blockquote center details dir div dl fieldset figure footer "
                      "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
             "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")


def _names_other_part(names: str) -> bool:
    """Whether class names, ids or roles say that an element is not content."""
    for name in names.split():
        if name.lower().replace("_", "-") in _SITE_HEADERS:
            return True
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        if _LAYOUT_WORDS.isdisjoint(words) and not _SKIPPED_WORDS.isdisjoint(words):
            return True
    return False


class _Open(NamedTuple):
    """An open element; what holds for its parent's text mostly holds for its own."""

    tag: str
    block: int  # number of the innermost block element
    skipped: bool
    linked: bool
    in_article: bool
    in_code: bool


class _Blocks(HTMLParser):
    """Cuts a page into blocks of text.

    Block elements are numbered in page order, each with its parent's number, so that sums over
    whole elements take one step per element however deeply they are nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", 0, False, False, False, False)]
        self.open: Counter[str] = Counter()  # how many elements of a tag are open
        self.parent, self.tags, self.path = [0], [""], [0]  # per element
        self.paths: dict[tuple[int, str], int] = {}  # number of each path, by its parent's and its last tag
        self.blocks: list[tuple[int, str, int]] = []  # element, text, length of links
        self.named: set[int] = set()  # elements with names of parts that are not content
        self.headed: set[int] = set()  # elements with a main heading or an article right below
        self.text: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.stack[-1].block, text, self.linked))
        self.text, self.linked = [], 0

    def close_from(self, i: int) -> None:
        self.open.subtract(element.tag for element in self.stack[i:])
        del self.stack[i:]

    def pop_to(self, tags: tuple[str, ...], walls: tuple[str, ...]) -> None:
        """Close the innermost open element among ``tags``, if no wall lies before it."""
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.flush()
                self.close_from(i)
                return
            if self.stack[i].tag in walls:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            if tag in _CLOSES_P:
                self.pop_to(("p",), ("td", "th", "li", "button"))
            if tag in _SIBLINGS:
                self.pop_to(_SIBLINGS[tag], ("ul", "ol", "dl", "table", "select"))
            self.flush()
        if tag in _VOID:
            return
        _, block, skipped, linked, in_article, in_code = self.stack[-1]
        above = block
        if tag not in _INLINE:
            path = self.paths.setdefault((self.path[block], tag), len(self.paths) + 1)
            block = len(self.parent)
            self.parent.append(above)
            self.tags.append(tag)
            self.path.append(path)
        skipped = skipped or tag in _SKIPPED or tag == "header" and not in_article
        names = ""
        if not skipped and attrs:
            own = dict(attrs)
            names = " ".join(own.get(a) or "" for a in ("class", "id", "role"))
            if tag not in _FRAME:
                skipped = ("hidden" in own or own.get("aria-hidden") == "true"
                           or "display:none" in (own.get("style") or "").replace(" ", "").lower())
                if not in_code and _names_other_part(names):  # highlighted code names its comments
                    # Larger elements may turn out to hold the article.
                    skipped = skipped or tag in _INLINE
                    self.named.add(block)
        if not skipped and (tag in ("h1", "main") or tag == "article" and not _COMMENT.search(names)):
            self.headed.add(above)
        self.open[tag] += 1
        self.stack.append(_Open(tag, block, skipped, linked or tag == "a", in_article or tag == "article",
                                in_code or tag in ("pre", "code")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        i = len(self.stack) - 1
        while self.stack[i].tag != tag:
            i -= 1
        if tag not in _INLINE:
            self.flush()
        self.close_from(i)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].skipped:
            return
        self.text.append(data)
        if self.stack[-1].linked:
            self.linked += len(data.strip())

    def sums(self, of: dict[int, int]) -> list[int]:
        """Per element, the sum over itself and all below it."""
        total = [of.get(i, 0) for i in range(len(self.parent))]
        for i in range(len(total) - 1, 0, -1):
            total[self.parent[i]] += total[i]
        return total

    def below(self, tops: set[int]) -> list[bool]:
        """Per element, whether it is one of ``tops`` or lies below one."""
        inside = [0 in tops]
        for i in range(1, len(self.parent)):
            inside.append(inside[self.parent[i]] or i in tops)
        return inside

    def content(self) -> list[tuple[int, str, int]]:
        """The blocks outside parts that are named as something else.

        An element that holds a heading or an article and half of the page's text is no such part.
        """
        if not self.named:
            return self.blocks
        held: dict[int, int] = defaultdict(int)
        for block, text, linked in self.blocks:
            held[block] += max(0, len(text) - linked)
        held, headed = self.sums(held), self.sums(dict.fromkeys(self.headed, 1))
        skipped = self.below({i for i in self.named if not headed[i] or 2 * held[i] < held[0]})
        return [block for block in self.blocks if not skipped[block[0]]]

    def container(self, blocks: list[int]) -> int:
        """The innermost element that holds all ``blocks`` and may hold a whole text."""
        held = self.sums(Counter(blocks))
        inner = max(i for i, count in enumerate(held) if count == len(blocks))
        while self.tags[inner] in _PIECES:
            inner = self.parent[inner]
        above = inner
        while above:
            if self.tags[above] == "article":
                inner = above
            above = self.parent[above]
        return inner


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line in page order; empty if there are none.

    Character references are decoded and white space within a block becomes one space.
    """
    parser = _Blocks()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!--"):  # a comment without an end takes the rest of the page
        parser.rawdata = ""
    parser.close()
    parser.flush()
    blocks = parser.content()
    if not blocks:
        return ""
    path_of = parser.path
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for block, text, linked in blocks:
        total = sums[path_of[block]]
        total[0] += max(0, len(text) - linked)
        total[1] += len(_PUNCTUATION.findall(text)) * (linked < len(text))
        total[2] += 1
    longest = max(s[0] / s[2] for s in sums.values()) or 1
    densest = max(s[1] / s[2] for s in sums.values()) or 1
    fused = {p: (s[0] / s[2] / longest + s[1] / s[2] / densest) / 2 for p, s in sums.items()}

    row = [fused[path_of[block]] for block, *_ in blocks]
    smooth: dict[int, list[float]] = defaultdict(list)
    for i, (block, *_) in enumerate(blocks):
        around = row[max(0, i - 1):i] + row[i + 1:i + 2]
        smooth[path_of[block]].append(row[i] * 0.75 + 0.25 * sum(around) / len(around) if around else row[i])
    score = {path: sum(v) / len(v) for path, v in smooth.items()}
    least = THRESHOLD * max(score.values())
    chosen = {path for path, value in score.items() if value >= least and fused[path] > 0}
    if not chosen:
        return ""
    best = CONTAINED * max(score[path] for path in chosen)
    inside = parser.below({parser.container([
        block for block, *_ in blocks if path_of[block] in chosen and score[path_of[block]] >= best])})
    parents = {above for (above, _), path in parser.paths.items() if path in chosen}
    return "\n".join(text for block, text, _ in blocks
                     if inside[block] or path_of[block] in chosen or (
                         parser.tags[block] in _HEADINGS and path_of[parser.parent[block]] in parents))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns one row per row of ``pages``: ``page_id``, ``url`` and ``text``.  Null and empty
    pages, and pages without content, have an empty text; broken markup is read as browsers
    do in the common cases (unclosed paragraphs, list items and table cells).  Whole pages are
    read, equal pages give equal texts, and other columns are ignored.
    """
    small_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return pages.select("page_id", "url", text_of(F.coalesce("html", F.lit(""))).alias("text"))
