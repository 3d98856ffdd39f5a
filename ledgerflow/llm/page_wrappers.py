"""Extracts the main text of web pages with a wrapper for each host.

Pages of one host come from few templates. Their token streams (tags and texts)
are aligned one after another, and what all pages have in common is a regular
expression without alternatives, the host's wrapper:

* a token that some pages lack becomes optional;
* a token that comes again makes a repeated group of all from its first place on;
* texts that differ become text slots, and equal ones stay fixed text.

As tags nest, an element is a token of its parent's stream and has a stream of
its own. A wrapper has each kind of element once per stream, so its size depends
on the templates and not on the number of pages.

The wrapper tells where the article is: in the element named so, or else in the
one that holds most of the text outside links. Menus, notices, forms and the
like are left out by what their elements are called, and so is fixed text that
pages with different articles repeat.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

# Elements without content or whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
# Elements that continue the line of text around them.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag on the left ends an open element on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
# A paragraph ends where one of these begins.
BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that are no part of an article, by their tag or by a word in their class, id or role.
OTHER_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
HEADER = "header"  # of the page; an article's own holds its title
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer"
    " disqus footer form menu nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended related reply replies"
    " respond search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE_TAGS = ("article", "main")
ARTICLE_WORDS = frozenset("article articlebody main".split())
# Running text in these is the author's, even if other pages have the same.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | INLINE | frozenset("p li blockquote pre td th dd dt figcaption".split())
LEAST_PAGES = 3
HOSTS_HELD = 5000
# What is nested deeper counts as part of the element at this depth.
MOST_DEPTH = 150

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[A-Za-z][A-Za-z0-9:-]*)(?P<more>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|(?P<text>[^<]+|<)", re.DOTALL
)
_NAMING = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An element of a page or, with what is known from all pages, of a wrapper."""

    kind: str  # the tag, then the words of its class, id and role
    items: list[Element | str] = field(default_factory=list)
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    text: str | None = ""  # hash of its direct texts; None for a slot
    letters: int = 0  # in direct texts

    @property
    def tag(self) -> str:
        return self.kind.partition(" ")[0]


def _kind(tag: str, more: str) -> str:
    """The tag with the words of its class, and those of its id and role that say what it is; other ids may differ on every page."""
    names = set()
    for attribute, *values in _NAMING.findall(more):
        words = {word.lower() for word in _NAME_PARTS.findall("".join(values))}
        names |= words if attribute.lower() == "class" else words & (OTHER_WORDS | ARTICLE_WORDS | {HEADER})
    return " ".join([tag, *sorted(names)])


def _text_hash(texts: list[str]) -> str:
    text = " ".join(unescape("".join(texts)).split())
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest() if text else ""


def read_page(html: str) -> Element:
    """The elements of a page, also if end tags are missing or wrong."""
    root = Element("html")
    path, at = [root], 0
    while m := _TOKEN.match(html, at):
        at = m.end()
        if m["text"]:
            path[-1].items.append(m["text"])
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag == tag:
                    del path[depth:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        ended = {"p"} if tag in BLOCKS else ENDS.get(tag, set())
        for depth in range(len(path) - 1, 0, -1):
            if path[depth].tag in ended:
                del path[depth:]
                break
            if path[depth].tag in BLOCKS and path[depth].tag != "p":
                break
        element = Element(_kind(tag, m["more"]))
        path[-1].items.append(element)
        if tag not in VOID and len(path) < MOST_DEPTH:
            path.append(element)
    return root


def as_wrapper(page: Element) -> Element:
    """The wrapper of a single page."""
    texts = [item for item in page.items if isinstance(item, str)]
    wrapper, at = Element(page.kind, text=_text_hash(texts), letters=sum(map(len, texts))), 0
    for item in page.items:
        if isinstance(item, Element):
            at = _add(wrapper, as_wrapper(item), at)
    return wrapper


def _add(wrapper: Element, item: Element, at: int) -> int:
    """Fit ``item`` into the stream of ``wrapper``, where the last one was at ``at - 1``; returns the place after it."""
    place = next((i for i, known in enumerate(wrapper.items) if known.kind == item.kind), None)
    if place is None:
        wrapper.items.insert(at, item)
        return at + 1
    if place < at:  # it comes again, so all since then are one repeated group
        for known in wrapper.items[place:at]:
            known.repeated = True
    align(wrapper.items[place], item)
    return place + 1


def align(wrapper: Element, other: Element) -> None:
    """Make ``wrapper`` fit all that ``other``, a wrapper of the same kind of element, fits."""
    here, missing = wrapper.pages, {item.kind for item in wrapper.items} ^ {item.kind for item in other.items}
    at = 0
    for item in other.items:
        at = _add(wrapper, item, at)
    for item in wrapper.items:
        item.optional = item.optional or item.kind in missing
    wrapper.pages = here + other.pages
    wrapper.repeated = wrapper.repeated or other.repeated
    wrapper.optional = wrapper.optional or other.optional
    wrapper.text = wrapper.text if wrapper.text == other.text else None
    wrapper.letters += other.letters


def _packed(element: Element) -> list:
    return [element.kind, element.pages, element.optional, element.repeated, element.text, element.letters, [_packed(i) for i in element.items]]


def _unpacked(values: list) -> Element:
    kind, pages, optional, repeated, text, letters, items = values
    return Element(kind, [_unpacked(i) for i in items], pages, optional, repeated, text, letters)


def _is_other(kind: str, in_article: bool = False) -> bool:
    tag, *names = kind.split(" ")
    if tag in OTHER_TAGS or (HEADER in (tag, *names) and not in_article):
        return True
    return tag not in ("html", "body", "main") and not OTHER_WORDS.isdisjoint(names)


def _is_article(kind: str) -> bool:
    tag, *names = kind.split(" ")
    return tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(names)


def _letters(element: Element) -> int:
    """How much text an element holds outside links and other parts."""
    if element.tag == "a" or _is_other(element.kind):
        return 0
    return element.letters + sum(map(_letters, element.items))


def article_rules(wrapper: Element) -> dict[str, list]:
    """Where the pages of a host have their article, from their wrapper.

    ``path`` leads to the element with most of the text, for pages that name
    none as their article. ``fixed`` has the texts that are part of the template.
    """
    path, element = [], wrapper
    while element.items and not any(item.tag in HEADINGS for item in element.items):  # a title belongs to what is beside it
        largest = max(element.items, key=_letters)
        if largest.repeated or largest.tag in PROSE or 2 * _letters(largest) <= _letters(element):
            break
        path.append(largest.kind)
        element = largest

    fixed = set()

    def look(element: Element, prose: bool) -> bool:
        """Whether some text in ``element`` differs between pages; notes the texts that don't."""
        prose = prose or element.tag in PROSE
        if element.text and element.pages >= LEAST_PAGES and not element.repeated and not prose:
            fixed.add(element.text)
        return any([element.text is None, *(look(item, prose) for item in element.items)])

    article = next(iter(_articles(wrapper)), element)
    return {"path": path, "fixed": sorted(fixed) if look(article, False) else []}


def _articles(page: Element) -> list[Element]:
    """The elements that are named as articles, or else as the place of one."""

    def outermost(element: Element, wanted: Callable[[Element], bool]) -> Iterator[Element]:
        for item in element.items:
            if isinstance(item, Element) and not _is_other(item.kind):
                yield from [item] if wanted(item) else outermost(item, wanted)

    return list(outermost(page, lambda e: e.tag == "article")) or list(outermost(page, lambda e: _is_article(e.kind)))


def main_text(page: Element, rules: dict[str, list]) -> str:
    """The article's blocks, each with single spaces, joined by spaces."""
    named = articles = _articles(page)
    if not articles:
        here = page
        for kind in rules["path"]:
            here = next((i for i in here.items if isinstance(i, Element) and i.kind == kind), here)
        articles = [here]
    fixed, out = set(rules["fixed"]), []

    def write(element: Element) -> None:
        for item in element.items:
            if isinstance(item, str):
                out.append(unescape(item))
            elif _is_other(item.kind, bool(named)):
                continue
            elif not fixed or item.tag in PROSE or _text_hash([i for i in item.items if isinstance(i, str)]) not in fixed:
                # A block stands apart from the text around it.
                apart = "" if item.tag in INLINE else " "
                out.append(apart)
                write(item)
                out.append(apart)

    for article in articles:
        out.append(" ")
        write(article)
    return " ".join("".join(out).split())


def host_rules(pages: DataFrame) -> DataFrame:
    """``(host, rules)`` from all of ``pages`` (``host``, ``html``), with the rules as JSON."""
    names = ["host", "wrapper"]

    def rows(wrappers: dict[str, Element]) -> pa.RecordBatch:
        packed = [json.dumps(_packed(w)) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(packed, pa.string())], names=names)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Element] = {}
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                own, key = as_wrapper(read_page(html.as_py() or "")), host.as_py()
                if key in held:
                    align(held[key], own)
                else:
                    held[key] = own
                if len(held) == HOSTS_HELD:
                    yield rows(held)
                    held = {}
        yield rows(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (pair for batch in batches for pair in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True))
        for host, group in groupby(every, lambda pair: pair[0]):
            wrapper = _unpacked(json.loads(next(group)[1]))
            for _, other in group:
                align(wrapper, _unpacked(json.loads(other)))
            yield rows({host: wrapper})

    def conclude(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in merge(batches):
            rules = json.dumps(article_rules(_unpacked(json.loads(batch["wrapper"][0].as_py()))))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([rules], pa.string())], names=["host", "rules"])

    schema = "host string, wrapper string"
    found = pages.select("host", "html").mapInArrow(infer, schema).withColumn("part", F.spark_partition_id() % 64)
    # A host has one wrapper from each task; those of a host on many pages are merged in two steps.
    merged = found.repartition("host", "part").sortWithinPartitions("host").select(*names).mapInArrow(merge, schema)
    return merged.repartition("host").sortWithinPartitions("host").mapInArrow(conclude, "host string, rules string")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Returns a row per row: ``page_id``, ``url``, ``text`` and ``n_chars``, its
    code points. The text is the article with character references decoded and
    white space within a block made one space; its blocks are joined by one
    space. A null or empty page, or one without an article, has an empty text.
    Pages without a url are taken for one host; repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    named = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    rules = stored(host_rules(named), "rules")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(read_page(html.as_py() or ""), json.loads(own.as_py())) for html, own in zip(batch["html"], batch["rules"], strict=True)]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    joined = named.join(rules, "host").select("page_id", "url", "html", "rules")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
