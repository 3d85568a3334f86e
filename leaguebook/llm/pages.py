"""Main text of web pages by scoring the containers of their paragraphs.

Every block of text passes points for its length and commas to the elements
around it, less the further out; an element's points are discounted by the
share of its text that is links. The element with the most points and those
of its siblings that look alike hold the article. Names in class and id
attributes remove a part only if they say nothing but what surrounds an
article ("cookie-banner"); with other words in them ("share-price") the part
must also consist of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NOISE = frozenset("aside button datalist dialog fieldset footer form head header iframe menu nav noscript object script "
                   "select style svg template textarea canvas audio video input".split())
_NOISE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class and id attributes that mark parts around an article.
_NOISE_WORDS = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                         "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
                         "popup promo promoted recommended related replies share sharing sidebar signup skip social sponsor sponsored "
                         "subscribe toolbar widget".split())
# Words that say where a part stands or how it is built, not what it holds.
_LAYOUT_WORDS = frozenset("area bar block bottom box btn buttons center column container content fixed global icons inner item items js left links "
                          "list main outer overlay page primary right secondary section site slot sticky top unit wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NOISE_ARTICLES = frozenset("ad ads advert advertisement comment comments promo reply sponsored".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"}}
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption summary".split())


class _Page(HTMLParser):
    """Elements as parallel lists (parents before children) and blocks of text in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.noise, self.suspect = ["#page"], [-1], [False], [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        noise, suspect = _judge(tag, dict(attrs))
        if tag in _INLINE and not noise:
            self.in_link |= tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        if tag not in _INLINE:
            self.flush()
            closed = _CLOSES.get(tag, set()) | {"p"}
            while self.tags[self.open[-1]] in closed:
                self.open.pop()
        if tag not in _VOID:
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.noise.append(noise)
            self.suspect.append(suspect)
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag not in _INLINE:
            self.flush()
            self.in_link = False
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == tag:
                del self.open[k:]
                return
            if tag in _INLINE and self.tags[self.open[k]] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.noise[self.open[-1]] and (self.tags[self.open[-1]] in _INLINE or self.tags[self.open[-1]] in ("script", "style")):
            return
        self.parts.append(data)
        self.linked += len(data) if self.in_link else 0


def _judge(tag: str, attrs: dict[str, str | None]) -> tuple[bool, bool]:
    """Whether a part surely surrounds the article, and whether it does if it consists of links."""
    if tag in ("html", "body", "main"):
        return False, False
    marks = _NOISE_ARTICLES if tag == "article" else _NOISE_WORDS
    named = suspect = False
    for value in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
        words = set(re.findall(r"[a-z]+", value))
        if words & marks and not value.startswith(("has-", "with-", "no-")):
            named |= words <= marks | _LAYOUT_WORDS
            suspect = True
    return (named or tag in _NOISE or "hidden" in attrs or (attrs.get("role") or "").lower() in _NOISE_ROLES
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()), suspect


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty when the page has no text outside its surroundings."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    n, parents = len(page.tags), page.parents
    wraps_main = [tag == "main" for tag in page.tags]
    for k in range(n - 1, 0, -1):
        wraps_main[parents[k]] |= wraps_main[k]
    noise, in_article, in_header = [False] * n, [False] * n, [False] * n
    for k in range(1, n):
        in_article[k] = in_article[parents[k]] or page.tags[k] == "article"
        own_header = page.tags[k] == "header" and in_article[k]  # holds the article's title
        in_header[k] = in_header[parents[k]] or own_header
        noise[k] = noise[parents[k]] or page.noise[k] and not wraps_main[k] and not own_header
    blocks = [b for b in page.blocks if not noise[b[0]] and (not in_header[b[0]] or page.tags[b[0]] in _HEADINGS)]

    points, size, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, links in blocks:
        size[element] += len(text)
        linked[element] += links
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        holder = parents[element] if page.tags[element] in _PARAGRAPHS else element
        for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
            if holder > 0:
                points[holder] += worth * share
                holder = parents[holder]
    for k in range(n - 1, 0, -1):
        size[parents[k]] += size[k]
        linked[parents[k]] += linked[k]
    density = [links / total if total else 0.0 for links, total in zip(linked, size)]
    scores = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=scores.__getitem__)

    outer, k = best, best
    while k > 0:  # a marked article or main part holds the best element with all that belongs to it
        outer = k if page.tags[k] in ("article", "main") else outer
        k = parents[k]
    marked = page.tags[outer] in ("article", "main")
    kept = [False] * n
    for k in range(n):
        alike = parents[k] == parents[outer] and k > 0 and density[k] < 0.25 and (
            scores[k] >= max(10.0, scores[outer] / 5) or page.tags[k] == "h1" or page.tags[k] == "p" and not marked)
        kept[k] = k == outer or alike or k > 0 and kept[parents[k]]
    menu, links_only = [False] * n, [False] * n
    for k in range(1, n):
        menu[k] = menu[parents[k]] or page.suspect[k] and density[k] > 0.5
        links_only[k] = links_only[parents[k]] or page.tags[k] in ("ul", "ol", "div", "table", "section") and density[k] > 0.8
    blocks = [b for b in blocks if kept[b[0]] and not menu[b[0]]]
    # Lists of links belong to the article, as its sources do, if its prose stands around them or if they end a marked article.
    prose = [k for k, b in enumerate(blocks) if not links_only[b[0]] and page.tags[b[0]] not in _HEADINGS]
    first, last = (prose[0], len(blocks) if marked else prose[-1]) if prose else (0, 0)
    return "\n".join(text for k, (element, text, _) in enumerate(blocks) if not links_only[element] or first < k < last)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its number of characters for every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    blank, blocks are joined by line feeds in page order. A NULL or empty page
    gives an empty text.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {id_type}, url string, text string, n_chars long")
