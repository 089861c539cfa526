"""Main text of web pages, found by scoring the page's element tree.

Each paragraph passes points for its length and commas to the elements around it, fewer the
farther away, and the points of an element count less the more of its text is links. The best
element is the article; siblings that score well too belong to it. Where no tag marks the
article, so do its siblings of paragraphs and headings with few links: title, lead, closing words.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An attribute's value may be in quotes; a quote that isn't closed, or stands elsewhere, is an ordinary character.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+)?+"""
_ATTRIBUTES = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))?+)?+""")
# A comment, a declaration or a tag. Nothing here gives up characters once matched, so time grows with the page.
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>", re.S)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_CLOSES_ITSELF = re.compile(r"""(?:^|[\s"'])/$""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)

# Elements whose content is no text of the page.
_SKIPPED = frozenset("script style noscript template textarea title iframe svg".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split())
# Elements that are never part of an article.
CHROME = frozenset("head nav aside footer form button select menu dialog search".split())
# Words in class, id and role that mark parts other than the article.
CHROME_NAMES = frozenset("ad ads adv advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that names of such parts also have, as in "ad-box"; any other word, as in "share-price", speaks of the content.
PLACE_NAMES = frozenset("area bar block bottom box button buttons container form holder inner item items left link links list outer panel right section slot top unit wrap wrapper".split())
# Those of them whose parts can have more text than the article beside them.
WORDY_NAMES = frozenset("comment comments consent cookie cookies disqus gdpr related replies".split())
# How an element is marked as not part of the article: surely, or unless it turns out to be around the article.
_NEVER, _WORDY, _MAYBE = 3, 2, 1
#: Characters from which a text outside paragraphs counts as one when the text around an article is looked for.
_LONG_BLOCK = 80
# A start tag that ends an open element of the same kind.
_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that hold one paragraph or heading.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
#: The largest share of links in the text of a short part beside the best element.
MOST_LINKED = 0.25
_LISTS = frozenset("ul ol dl table select".split())


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    mark: int
    chrome: bool = False
    held: float = 0.0
    points: float = 0.0
    length: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


@dataclass(slots=True)
class _Page:
    """Elements and text blocks of a page, in page order."""

    top: _Element
    blocks: list[tuple[_Element, str, int]] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=list)


def _mark(tag: str, attributes: str, inside_article: bool) -> int:
    """Whether tag or names mark an element as not part of the article; 0 if they do not."""
    if tag in CHROME and tag != "form" or tag == "header" and not inside_article:
        return _NEVER
    if tag in ("html", "body", "main"):
        return 0
    if not attributes:
        return _MAYBE if tag == "form" else 0
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTES.finditer(attributes)))}
    names = set()
    for name in " ".join(found.get(a, "") for a in ("class", "id", "role")).split():
        words = set(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if words <= CHROME_NAMES | PLACE_NAMES:
            names |= words & CHROME_NAMES
    if not names.isdisjoint(WORDY_NAMES):
        return _WORDY
    hidden = "hidden" in found or found.get("aria-hidden", "").lower() == "true" or _HIDDEN.search(found.get("style", ""))
    return _MAYBE if tag == "form" or names or hidden else 0


def _free_titles(tree: _Page) -> None:
    """Where no tag marks the article, a header with a heading and without links or lists is its title."""
    if any(e.tag in ("article", "main") for e in tree.elements):
        return
    header: dict[int, _Element] = {}
    headed, linked = set(), set()
    for e in tree.elements:
        around = e if e.tag == "header" else header.get(id(e.parent))
        if around:
            header[id(e)] = around
            if e.tag in ("h1", "h2", "h3"):
                headed.add(id(around))
            elif e.tag in ("a", "nav", "ul", "ol", "form"):
                linked.add(id(around))
    for e in tree.elements:
        if e.tag == "header" and id(e) in headed - linked:
            e.mark = 0


def _find_chrome(tree: _Page) -> None:
    """Set ``chrome`` for all elements that are, or are in, a part other than the article.

    A form or a name such as "with-sidebar" can be around the whole page. So they do not count on
    an element around the article or main element, nor on one with most of the text in there, or
    in the page if it has neither.
    """
    _free_titles(tree)
    marks, paragraphs = {id(tree.top): 0}, set()
    for e in tree.elements:
        above = marks[id(e.parent)]
        marks[id(e)] = 0 if e.tag == "main" and above < _NEVER else max(e.mark, above)
        if e.tag in _PARAGRAPHS or id(e.parent) in paragraphs:
            paragraphs.add(id(e))
    for e, block, linked in tree.blocks:
        if marks[id(e)] < _WORDY and (id(e) in paragraphs or len(block) >= _LONG_BLOCK):
            e.held += _points(block) * (1 - linked / len(block))
    for e in reversed(tree.elements):
        e.parent.held += e.held
    usable = [e for e in tree.elements if marks[id(e)] < _NEVER]
    mains = [e for e in usable if e.tag == "main"]
    # A small article in a marked part is a teaser or a reader's comment.
    articles = [e for e in usable if e.tag == "article" and (not marks[id(e)] or 2 * e.held >= tree.top.held)]
    article = max(articles or mains or [tree.top], key=lambda e: e.held)
    around, inside = set(), {id(article)}
    for e in [article, *mains]:
        while e and id(e) not in around:
            around.add(id(e))
            e = e.parent
    for e in tree.elements:
        if id(e.parent) in inside:
            inside.add(id(e))
        most = e.mark == _MAYBE and id(e) in inside and 2 * e.held > article.held
        named = 0 < e.mark < _NEVER and e.tag != "article" and id(e) not in around and not most
        e.chrome = e.parent.chrome or e.mark == _NEVER or named


def _parse(page: str) -> _Page:
    """Read markup as browsers do in the cases that matter for text: unclosed and stray tags included."""
    out = _Page(_Element("#page", None, 0))
    stack, is_open = [out.top], Counter()
    text: list[str] = []
    links = articles = 0
    linked = 0

    def flush() -> None:
        nonlocal linked
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                out.blocks.append((stack[-1], block, min(linked, len(block))))
            text.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal links, articles
        while True:
            done = stack.pop().tag
            is_open[done] -= 1
            links -= done == "a"
            articles -= done in ("article", "main")
            if done == tag:
                return

    # Behind the last ">" there can be no whole tag. An unfinished one hides what follows it.
    end = page.rfind(">") + 1
    unfinished = _UNFINISHED.search(page, end)
    page = page[: unfinished.start() if unfinished else len(page)]
    unclosed: set[str] = set()
    at = 0
    while m := _MARKUP.search(page, at, end):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * bool(links)
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                page = page[:at]
            continue
        if tag in _SKIPPED and not m[1] and tag not in unclosed:
            closing = re.compile(rf"</{tag}[^>]*+>", re.I).search(page, at, end)
            if closing:
                at = closing.end()
                continue
            unclosed.add(tag)
            if tag in ("script", "style"):
                page = page[:at]
                break
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            text.append(" ")
        if m[1]:
            if is_open[tag]:
                close(tag)
            continue
        if tag in BLOCKS and is_open["p"]:
            close("p")
        if tag in _SAME:
            for e in reversed(stack):
                if e.tag in _SAME[tag]:
                    close(e.tag)
                    break
                if e.tag in _LISTS:
                    break
        if tag == "a" and links:
            close("a")
        if tag in VOID or _CLOSES_ITSELF.search(m[3]) and tag not in BLOCKS:
            continue
        element = _Element(tag, stack[-1], _mark(tag, m[3], articles > 0))
        stack.append(element)
        out.elements.append(element)
        is_open[tag] += 1
        links += tag == "a"
        articles += tag in ("article", "main")
    if at < len(page):
        text.append(page[at:])
    flush()
    _find_chrome(out)
    return out


def _points(block: str) -> float:
    """What a text counts for: itself, its commas and its length."""
    return 1 + block.count(",") + min(len(block) / 100, 3)


def _holder(element: _Element) -> _Element:
    """The nearest element around a text that can hold several paragraphs."""
    while element.parent and (element.tag not in BLOCKS or element.tag in _PARAGRAPHS or element.tag == "li"):
        element = element.parent
    return element


def _short_parts(tree: _Page, blocks: list[tuple[_Element, str, int]], around: _Element | None) -> set[int]:
    """Children of ``around`` that have paragraphs or headings and few links."""
    # For each element below, the child it is in and whether it is in a paragraph.
    part: dict[int, tuple[int, bool]] = {}
    for element in tree.elements:
        if element.parent is around or id(element.parent) in part:
            child, inside = part.get(id(element.parent), (id(element), False))
            part[id(element)] = child, inside or element.tag in _PARAGRAPHS
    length, links, prose = Counter(), Counter(), set()
    for element, block, linked in blocks:
        if id(element) in part:
            child, inside = part[id(element)]
            length[child] += len(block)
            links[child] += linked
            if inside:
                prose.add(child)
    return {child for child in prose if links[child] <= MOST_LINKED * length[child]}


def main_text(page: str | None) -> str:
    """The article of a page, one line per block of text; empty if the page has none."""
    tree = _parse(page or "")
    blocks = [b for b in tree.blocks if not b[0].chrome]
    if not blocks:
        return ""
    holders: dict[int, _Element] = {}
    for element, block, linked in blocks:
        points, holder, far = _points(block), _holder(element), 1
        while holder and far <= 6:
            holder.points += points / far
            holder.length += len(block)
            holder.linked += linked
            holders[id(holder)] = holder
            holder, far = holder.parent, far + 1
    best = max(holders.values(), key=_Element.score)
    around = best
    while around and around.tag not in ("article", "main"):
        around = around.parent
    best = around or best
    least = 0.2 * best.score()
    while not around and best.parent and best.parent.length == best.length:
        best = best.parent
    kept = {id(best)} | {id(e) for e in holders.values() if e.parent is best.parent and e.score() >= least}
    if not around and best.parent:
        kept |= _short_parts(tree, blocks, best.parent)

    inside: dict[int, bool] = {}

    def belongs(element: _Element | None) -> bool:
        path = []
        while element is not None and id(element) not in inside and id(element) not in kept:
            path.append(id(element))
            element = element.parent
        found = element is not None and (id(element) in kept or inside[id(element)])
        inside.update(dict.fromkeys(path, found))
        return found

    return "\n".join(block for element, block, _ in blocks if belongs(element))


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extract_text(page: Column) -> Column:
    """The main text of an HTML page; empty for a null or empty page and for one without an article."""
    return _main_texts(F.coalesce(page, F.lit("")))
