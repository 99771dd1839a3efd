"""Extract the main text of web pages, with the pages of a host agreeing on where it stands.

Each page looks for the smallest container that leaves no title and no sentence behind and
votes for its path of tags and classes.  The path that wins a host's vote is then read on
all its pages, so a page with a short article and much else follows its neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, staged

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article.
_OUTSIDE = frozenset("""head title nav header footer aside form script style noscript template button select textarea
                        iframe object svg canvas dialog menu""".split())
#: Words of class, id and role values that mark what surrounds an article.
_OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
                              consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter
                              notice popup promo promoted related share sharing sidebar social sponsor sponsored
                              subscribe widget complementary contentinfo""".split())
_COMMENTS = frozenset("comment comments disqus".split())
#: Class words such as with-sidebar or no-comments tell what else the page has, not what the element is.
_ELSEWHERE = re.compile(r"(?<!\S)(?:no|with|without|has|have)[-_]\S*")
#: What may stand in a head; anything else ends it.
_IN_HEAD = frozenset("title meta link script style base noscript template".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figcaption figure table tbody thead tr td th".split())
_BLOCKS = _TEXT_BLOCKS | frozenset("address article body details div fieldset hr html main section summary".split()) | _OUTSIDE
#: An opening tag ends an open element of these kinds, unless one of the containers lies between.
_ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
_WORDS = re.compile(r"[a-z]+")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLES = frozenset("article main".split())
#: Share of the text outside links that counts as nearly all of it.
_NEARLY_ALL = 0.9
#: Characters outside links from which a block counts as a sentence.
_SENTENCE = 40


class _Text(NamedTuple):
    """A block of text: its container, its characters outside links, and the innermost element around
    it whose name marks it as no part of an article."""

    place: int
    text: str
    size: int
    heading: bool
    mark: int
    article: bool


class _Open(NamedTuple):
    """An open element and what it inherits from those around it."""

    tag: str = ""
    place: int = 0
    mark: int = 0
    outside: bool = False
    #: Inside the header of an article, of which only the headings count.
    header: bool = False
    article: bool = False
    heading: bool = False
    link: bool = False


class _Page(HTMLParser):
    """Collects the blocks of text outside menus and the like.

    Containers are numbered as they appear, so each one comes after its parent; siblings with the same tag and
    classes share a number.  Number 0 is the page.  Marks, the elements with telling names, are numbered alike.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Text] = []
        self.steps, self.parents = [""], [0]
        self.places: dict[tuple[int, str], int] = {}
        self.marks: list[tuple[int, bool]] = [(0, False)]
        self.open = [_Open()]
        self.counts: dict[str, int] = defaultdict(int)
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.drop_marked()

    def place(self, path: list[str]) -> int | None:
        """The container with this path, if the page has it."""
        place = 0
        for step in path:
            place = self.places.get((place, step))
            if place is None:
                return None
        return place

    def path(self, place: int) -> list[str]:
        steps = []
        while place:
            steps.append(self.steps[place])
            place = self.parents[place]
        return steps[::-1]

    def below(self, place: int) -> list[int]:
        """The numbers of the blocks in a container."""
        inside = [False] * len(self.steps)
        inside[place] = True
        for inner in range(place + 1, len(inside)):
            inside[inner] = inside[self.parents[inner]]
        return [number for number, block in enumerate(self.blocks) if inside[block.place]]

    def drop_marked(self) -> None:
        """Drop what stands in elements marked by name, unless such an element wraps the article.

        It does if it holds most of the text in article and main elements (of all text on a page without
        them), or nearly all text.  Only the latter counts for comments, which can outgrow the article.
        """
        articles = any(block.article for block in self.blocks)
        total = sum(block.size for block in self.blocks)
        most = sum(block.size for block in self.blocks if block.article or not articles)
        held, inside = [0] * len(self.marks), [0] * len(self.marks)
        for block in self.blocks:
            held[block.mark] += block.size
            inside[block.mark] += block.size * (block.article or not articles)
        for mark in range(len(self.marks) - 1, 0, -1):
            held[self.marks[mark][0]] += held[mark]
            inside[self.marks[mark][0]] += inside[mark]
        outside = [False]
        for mark, (parent, comments) in enumerate(self.marks[1:], 1):
            outside.append(outside[parent] or held[mark] <= _NEARLY_ALL * total and (comments or 2 * inside[mark] <= most))
        self.blocks = [block for block in self.blocks if not outside[block.mark]]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = self.open[-1]
            self.blocks.append(_Text(around.place, text, max(0, len(text) - self.linked), around.heading, around.mark, around.article))
        self.text, self.linked = [], 0

    def close_to(self, ends: set[str], within: set[str]) -> None:
        if not any(self.counts[tag] for tag in ends):
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in within:
                return
            if self.open[place].tag in ends:
                while len(self.open) > place:
                    self.counts[self.open.pop().tag] -= 1
                return

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.counts[self.open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag in _BLOCKS:
            self.end_block()
            self.close_to({"p"}, _BLOCKS - {"p"})
        elif tag == "br":
            self.handle_data(" ")
        if tag in _ENDED_BY:
            self.close_to(*_ENDED_BY[tag])
        if tag == "body":
            self.close_to({"head"}, set())
        if tag in _VOID:
            return
        values, around = dict(attrs), self.open[-1]
        place, mark = around.place, around.mark
        header = around.header or tag == "header" and around.article and not around.outside
        outside = around.outside or "hidden" in values or tag in _OUTSIDE and not (header and tag == "header")
        marks = set() if outside else _marks(tag, values, around.article)
        if marks:
            self.marks.append((mark, marks <= _COMMENTS))
            mark = len(self.marks) - 1
        if tag in _BLOCKS and tag not in _TEXT_BLOCKS:
            step = ".".join([tag, *sorted(set(_WORDS.findall((values.get("class") or "").lower())))])
            place = self.places.setdefault((around.place, step), len(self.steps))
            if place == len(self.steps):
                self.steps.append(step)
                self.parents.append(around.place)
        self.counts[tag] += 1
        self.open.append(_Open(tag, place, mark, outside, header, around.article or tag in _ARTICLES,
                               around.heading or tag in _HEADINGS, around.link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        self.close_to({tag}, set() if tag in _BLOCKS else _BLOCKS)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        around = self.open[-1]
        if not around.outside and (around.heading or not around.header):
            self.text.append(data)
            self.linked += len(data) * around.link


def _marks(tag: str, values: dict[str, str | None], article: bool) -> set[str]:
    """The words of an element's class, id and role that mark it as no part of an article.

    Inside an article, ids and classes are often made from its titles (related-work, share-price).  There an
    id counts only as a whole, so do the classes of paragraphs and the like, and headings are never marked.
    """
    if tag in ("html", "body", "article", "main") or article and tag in _HEADINGS:
        return set()
    names = {name: (values.get(name) or "").lower() for name in ("class", "id", "role")}
    whole = {word for name in names.values() for word in name.split()}
    if article:
        names["id"] = ""
        if tag in _TEXT_BLOCKS:
            names["class"] = ""
    return set(_OUTSIDE_NAMES.intersection(whole.union(_WORDS.findall(_ELSEWHERE.sub(" ", " ".join(names.values()))))))


def _title_before(blocks: Iterable[_Text]) -> bool:
    """Whether a heading stands in these blocks, other than that of a list of links."""
    title = False
    for block in blocks:
        if block.heading:
            title = True
        elif 2 * block.size < len(block.text):
            title = False
    return title


def best_container(page: _Page) -> int | None:
    """The container of the article: an article or main element with most of the text, or else the smallest
    container that holds nearly all text outside links and leaves no title and no sentence behind.

    Each block is looked at a fixed number of times, however deep the page is nested.
    """
    blocks, parents = page.blocks, page.parents
    if not blocks:
        return None
    if not any(block.size for block in blocks):
        blocks = [block._replace(size=len(block.text)) for block in blocks]
    sizes, first = [0] * len(parents), [len(blocks)] * len(parents)
    own, inner = defaultdict(list), defaultdict(list)
    for number, block in enumerate(blocks):
        sizes[block.place] += block.size
        first[block.place] = min(first[block.place], number)
        own[block.place].append(number)
    for place in range(len(parents) - 1, 0, -1):
        sizes[parents[place]] += sizes[place]
        first[parents[place]] = min(first[parents[place]], first[place])
        if first[place] < len(blocks):
            inner[parents[place]].append(place)

    articles, around = defaultdict(list), [0] * len(parents)
    for place in range(1, len(parents)):
        parent = parents[place]
        around[place] = parent if page.steps[parent].split(".")[0] in _ARTICLES else around[parent]
        if first[place] < len(blocks) and page.steps[place].split(".")[0] in _ARTICLES:
            articles[around[place]].append(place)
    best = max(articles[0], key=sizes.__getitem__, default=0)
    if best and 2 * sizes[best] >= sizes[0]:
        if page.steps[best].split(".")[0] == "main" and articles[best]:
            article = max(articles[best], key=sizes.__getitem__)
            before = (blocks[number] for number in page.below(best) if number < first[article])
            if 2 * sizes[article] >= sizes[best] and not _title_before(before):
                return article
        return best

    place = 0
    while inner[place]:
        heaviest = max(inner[place], key=sizes.__getitem__)
        if sizes[heaviest] < _NEARLY_ALL * sizes[0]:
            break
        left, others = list(own[place]), [other for other in inner[place] if other != heaviest]
        while others:
            other = others.pop()
            left += own[other]
            others += inner[other]
        if any(blocks[number].size >= _SENTENCE for number in left):
            break
        if _title_before(blocks[number] for number in sorted(left) if number < first[heaviest]):
            break
        place = heaviest
    return place


def main_text(page: _Page, path: list[str] | None) -> str:
    """The blocks below ``path``, or below the page's own best container if the page has no text there."""
    place = None if path is None else page.place(path)
    found = [] if place is None else page.below(place)
    if not found and page.blocks:
        found = page.below(best_container(page))
    return "\n\n".join(page.blocks[number].text for number in found)


def _pages(batch: pa.RecordBatch) -> Iterator[_Page]:
    for html in batch.column("html"):
        yield _Page(html.as_py() or "")


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [None if (place := best_container(page)) is None else page.path(place) for page in _pages(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(best, pa.list_(pa.string()))], ["host", "path"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: (page_id, url, text), from (page_id, url, html).

    Blocks are joined by an empty line; white space inside a block becomes one space.
    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out;
    the headings in an article's own header stay.
    A NULL or empty page has an empty text.  Pages without a url vote together.
    Repeated rows get equal texts; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    votes = pages.select("host", "html").mapInArrow(_vote, "host string, path array<string>").where("path is not null")
    # Ties go to the outermost path, which holds more, then to the one that sorts last, so reruns agree.
    # As a table of known size they are broadcast if small, or else joined with large hosts split over many tasks.
    winners = staged(votes.groupBy("host", "path").count().groupBy(F.col("host").alias("_host")).agg(
        F.max(F.struct("count", -F.size("path"), "path"))["path"].alias("path")), "host_paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            texts = [main_text(page, path) for page, path in zip(_pages(batch), paths)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.join(winners, F.col("host") == F.col("_host"), "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
