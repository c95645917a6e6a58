"""The main text of web pages, without what a site repeats on its pages.

Every container element of a page is hashed with all it holds. Spark counts
in how many pages of a host each hash stands beside different text; what
recurs often is the site's template and goes, wherever it stands. What a page
alone tells goes too: elements that are menus, footers, forms and the like by
tag or name, and, where a page marks its article, all around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.storage import shared_folder, stored

#: A subtree is a template if so many pages of its host have it, and at least this share of them.
PAGES, SHARE = 3, 0.02
#: Rows of a frequent key are dealt over so many tasks.
SALTS = 16

_words = lambda text: frozenset(text.split())
UNSEEN = _words("head script style noscript template iframe object svg canvas audio video datalist")
IN_HEAD = _words("title meta link base script style noscript template")
FURNITURE = _words("nav footer aside form menu dialog button select textarea")
VOID = _words("area base br col embed hr img input link meta param source track wbr")
PROSE = _words("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption caption summary tr")
CONTAINERS = _words("div section ul ol dl table figure details header fieldset center hgroup search") | (FURNITURE - {"button", "select", "textarea"})
PAGE = _words("html body main article")
BLOCKS = PROSE | CONTAINERS | PAGE | _words("thead tbody tfoot hr legend option")
#: An opening tag ends an open element of these, unless one of the others lies between.
ENDS = {
    tag: (_words(ended), _words(between))
    for tags, ended, between in [("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("tr", "tr", "table"), ("td th", "td th", "table tr"), ("option", "option", "select")]
    for tag in tags.split()
}
HEAD, PARAGRAPH = frozenset(["head"]), frozenset(["p"])
NO_PROSE = CONTAINERS | PAGE
BEFORE_ARTICLE, AROUND_ARTICLE = _words("nav header footer menu p"), _words("article aside")
#: Text up to the end tag, whatever it looks like.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}
#: A comment, a declaration, or a tag with its slash, name and attributes. An end that is missing is the page's.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</(?![a-zA-Z])[^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: Deeper elements count as their ancestor of this depth, as in browsers; their text stays.
DEPTH = 512
#: Words in a class, id or role that name what is no part of an article.
NAMED = _words(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pager pagination popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget"
)
COMMENTS = _words("comment comments commentlist disqus discussion replies reply respond")
#: A name that starts so describes its page: "has-sidebar".
DESCRIBES = _words("has with without no is not")


class Element:
    __slots__ = ("tag", "parent", "names", "depth", "inside", "content", "chars", "out", "kept", "digest")

    def __init__(self, tag: str, parent: Element | None, names: frozenset[str]):
        self.tag, self.parent, self.names = tag, parent, names
        self.depth = parent.depth + 1 if parent else 1
        self.inside = bool(parent) and (parent.inside or parent.tag == "article")
        self.content, self.chars, self.digest = [], 0, None
        self.out = tag in UNSEEN  # no part of an article, by tag or name
        self.kept = False  # in what the page marks as its article

    def around(self) -> Iterator[Element]:
        """The element and all around it, from the inside."""
        at = self
        while at:
            yield at
            at = at.parent


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def _names(attributes: str) -> frozenset[str]:
    """The words that name an element, and "hidden" if it isn't shown."""
    found = set()
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key in ("class", "id", "role"):
            for name in value.split():
                parts = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
                if parts and parts[0] not in DESCRIBES:
                    found.update(parts)
        elif key == "hidden" or (key == "style" and re.search(r"display\s*:\s*none", value)):
            found.add("hidden")
    return frozenset(found)


class Page:
    """A page's elements, and its text as pieces in page order: number of the block, innermost element, text."""

    def __init__(self, html: str):
        self.elements, self.pieces, self.block, self.at, place = [], [], 0, None, 0
        while markup := MARKUP.search(html, place):
            if markup.start() > place:
                self._add(unescape(html[place : markup.start()]))
            place = markup.end()
            closing, tag, attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
                if tag.lower() in RAW:
                    end = RAW[tag.lower()].search(html, place)
                    place = end.start() if end else len(html)
        self._add(unescape(html[place:]))
        while self.at:
            self._end()

    def _open(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_open(HEAD, HEAD)
        if tag in PAGE:  # nobody puts an article into a menu: the menu's end is missing
            self._end_open(BEFORE_ARTICLE, AROUND_ARTICLE)
        elif tag in BLOCKS:
            self._end_open(PARAGRAPH, NO_PROSE)
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in BLOCKS:
            self.block += 1
        elif tag in ("br", "td", "th"):
            self._add(" ")
        if tag not in VOID and not (self.at and self.at.depth == DEPTH):
            self.at = Element(tag, self.at, _names(attributes) if attributes else frozenset())
            self.elements.append(self.at)

    def _close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if tag not in ("html", "body"):  # text after them still belongs to the page
            self._end_open(frozenset([tag]), frozenset() if tag in PAGE else PAGE)

    def _add(self, text: str) -> None:
        self.pieces.append((self.block, self.at, text))
        if self.at and (known := " ".join(text.split())):
            self.at.content.append(known)
            self.at.chars += len(known)

    def _end_open(self, tags: frozenset[str], between: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``between`` is open in it."""
        element = self.at
        while element and element.tag not in tags:
            if element.tag in between:
                return
            element = element.parent
        while element and self.at is not element.parent:
            self._end()

    def _end(self) -> None:
        done, self.at = self.at, self.at.parent
        if done.content:
            done.digest = _digest("\0".join([done.tag, *done.content]))
            if done.parent and done.tag not in UNSEEN:
                done.parent.content.append(done.digest.hex())
                done.parent.chars += done.chars
        done.content = None


def _mark(elements: list[Element]) -> bool:
    """Set ``out`` and ``kept`` on the elements of a page, parents before children; whether it marks its article."""
    whole = sum(e.chars for e in elements if not e.parent)
    for e in elements:
        wraps = 2 * e.chars > whole  # a form or a named element around the text itself
        e.out = e.out or bool(
            (e.parent and e.parent.out)
            or "hidden" in e.names
            or (e.names & COMMENTS and e.tag not in ("html", "body", "main"))
            or (e.tag in FURNITURE and not (e.tag == "form" and wraps))
            or ((e.tag == "header" or "header" in e.names) and not e.inside and e.tag not in PAGE and not wraps)
            or (e.names & NAMED and e.tag not in PAGE and not wraps)
        )
    marked = [e for e in elements if e.tag == "article" and not e.inside and not e.out]
    mains = [e for e in elements if e.tag == "main" and not e.out][:1]
    if len(marked) > 1 and 2 * sum(e.chars for e in marked) < (mains[0].chars if mains else whole):
        marked = []  # teasers beside the text
    for e in elements:
        e.kept = e in (marked or mains) or bool(e.parent and e.parent.kept)
    return bool(marked or mains)


def read_page(html: str) -> dict[str, list]:
    """A page's blocks of text and its subtrees.

    ``texts`` are the blocks and ``within`` the hashes of the subtrees around
    each. ``subtrees`` are all hashes, and ``beside`` tells for each the two
    longest blocks beside it, by which copies of one article are told from
    different pages.
    """
    page = Page(html)
    marked = _mark(page.elements)
    number = lambda digest: int.from_bytes(digest, "big", signed=True)
    # Containers count, and running text where no article is marked. Furniture goes whole, so its parts don't count.
    counted = CONTAINERS if marked else CONTAINERS | PROSE
    hashes = {id(e): number(e.digest) for e in page.elements if e.digest and e.tag in counted and not (e.parent and e.parent.out)}

    parts: dict[int, tuple[Element | None, list[str]]] = {}
    for block, e, text in page.pieces:
        if (e.kept or not marked) and not e.out if e else not marked:
            parts.setdefault(block, (e, []))[1].append(text)
    blocks = [(text, [hashes[id(up)] for up in e.around() if id(up) in hashes] if e else []) for e, some in parts.values() if (text := " ".join("".join(some).split()))]
    longest = sorted(blocks, key=lambda b: (-len(b[0]), b[0]))
    beside = lambda h: "\n".join(islice((text for text, within in longest if h not in within), 2))
    subtrees = list(set(hashes.values()))
    return {
        "texts": [text for text, _ in blocks],
        "within": [within for _, within in blocks],
        "subtrees": subtrees,
        "beside": [number(_digest(beside(h))) for h in subtrees],
    }


PARSED = pa.struct({"texts": pa.list_(pa.string()), "within": pa.list_(pa.list_(pa.int64())), "subtrees": pa.list_(pa.int64()), "beside": pa.list_(pa.int64())})


def host_of(url: Column) -> Column:
    """The host of a web address in lower case, NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _salted(df: DataFrame) -> DataFrame:
    """Each row once for every salt, to meet rows of a frequent key wherever they are."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def templates(parsed: DataFrame, pages: int = PAGES, share: float = SHARE) -> DataFrame:
    """(host, hash) of the subtrees that recur on a host, from its parsed pages (host, subtrees, beside).

    A page counts by the text beside the subtree, so any number of copies of
    one article counts once, and an article is never its host's template.
    """
    seen = parsed.filter("host is not null").select("host", F.explode(F.arrays_zip("subtrees", "beside")).alias("s")).select("host", F.col("s.subtrees").alias("hash"), "s.beside").distinct()
    recurring = seen.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= pages)
    sizes = seen.select("host", "beside").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    salt = F.pmod("hash", F.lit(SALTS)).cast("int").alias("salt")
    return recurring.select("*", salt).join(_salted(sizes), ["host", "salt"]).filter(F.col("n") >= F.col("size") * share).select("host", "hash")


def extract(pages: DataFrame, least_pages: int = PAGES, share: float = SHARE) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    ``text`` is the article: its blocks in page order with an empty line
    between two, white space inside a block turned into one space. It is
    empty for NULL or empty html and for pages without an article. Rows whose
    url is NULL or has no host are judged alone; repeated rows all stay.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                found = pa.array([read_page(html or "") for html in some["html"].to_pylist()], PARSED)
                yield pa.RecordBatch.from_arrays([some["page_id"], some["url"], some["host"], *found.flatten()], ["page_id", "url", "host", *PARSED.names])

    folder = shared_folder(pages.sparkSession, "page-text")
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, texts array<string>, within array<array<long>>, subtrees array<long>, beside array<long>"
    parsed = stored(rows.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), folder, "parsed")
    repeated = stored(templates(parsed, least_pages, share), folder, "templates")

    # Only pages of which something might go take part in the join.
    around = F.array_distinct(F.flatten("within"))
    open_to = F.col("host").isNotNull() & (F.size(around) > 0)
    hashes = parsed.filter(open_to).select("row", "host", F.explode(around).alias("hash")).withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
    gone = hashes.join(_salted(repeated), ["host", "hash", "salt"]).groupBy("row").agg(F.collect_set("hash").alias("gone"))
    cut = parsed.filter(open_to).join(gone, "row", "left")
    stays = F.filter("texts", lambda text, i: ~F.coalesce(F.arrays_overlap(F.get("within", i), "gone"), F.lit(False)))
    texts = parsed.filter(~open_to).select("page_id", "url", "texts").unionByName(cut.select("page_id", "url", stays.alias("texts")))
    return texts.select("page_id", "url", F.array_join("texts", "\n\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
