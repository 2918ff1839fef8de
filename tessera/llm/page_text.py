"""The main text of web pages: the article, without the site's own template.

A page's markup is read once into text blocks. Menus, footers, forms, scripts, adverts, notices and reader comments
are left out by element name or class. If the page marks its article, only the blocks in it go on.

Every element subtree around these blocks gets a hash of its tags and text; Spark counts, per host, on how many
different pages each hash occurs. Subtrees that recur on many pages are the site's template and go, within marked
articles too, and the blocks left over are the text.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, utf8
from tessera.sources.store import materialized

#: A comment, a tag or a declaration. One that never ends reaches to the end of the page, as in browsers, so each
#: character is read once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no markup; it ends at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
#: Elements that never hold article text.
LEFT_OUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog", "object"}
#: Words of a class, id or role that mark an element as no article text.
LEFT_OUT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsored", "subscribe",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
    "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Elements that a site uses for boxes of its own within an article, if they also have a class, id or role.
BOXES = {"details", "div", "dl", "fieldset", "header", "ol", "section", "table", "ul"}
_PRIME, _ROOT = (1 << 61) - 1, 1_000_003
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

#: A subtree's hash and the first and last block that it holds.
_ELEMENT = T.StructType([T.StructField(name, T.LongType()) for name in ("subtree", "first", "last")])
_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("content", T.LongType()),
        T.StructField("blocks", T.ArrayType(T.StringType())),
        T.StructField("elements", T.ArrayType(_ELEMENT)),
    ]
)


def _left_out(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    for found in _NAMES.finditer(attributes) if "=" in attributes else ():
        if LEFT_OUT_NAMES.intersection(re.split(r"[\s_-]+", (found[1] or found[2] or found[3] or "").lower())):
            return tag not in ("html", "body", "article", "main") or "comment" in found[0].lower()
    return False


class Page:
    """Text blocks of a page, each with whether it stands in the article and the elements around it."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, bool, list[int]]] = []
        self.spans: dict[int, tuple[int, int]] = {}  # first and last token of each element
        self.boxes: dict[int, str] = {}  # elements that may be template, with what tells them apart besides their content
        self.tokens: list[str] = []
        self.stack: list[tuple[str, int, bool, bool]] = []  # tag, element, left out, in the article
        self.text: list[str] = []
        self.first = -1  # first token of the current block
        self._read(source)

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            found = _MARKUP.search(source, at)
            self._say(source[at : found.start() if found else len(source)])
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self._end(tag)
                continue
            self._start(tag, found[3] or "")
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                self._end(tag)
        while self.stack:
            self._end(self.stack[-1][0])
        self._flush()

    def _say(self, text: str) -> None:
        if text and not (self.stack and self.stack[-1][2]):
            if self.first < 0 and not text.isspace():
                self.first = len(self.tokens)
            self.text.append(text)
            self.tokens.append(text)

    def _flush(self) -> None:
        words = html.unescape("".join(self.text)).split()
        if words:
            article = bool(self.stack) and self.stack[-1][3]
            # An element that starts within the block and is still open doesn't hold all of it.
            around = [s[1] for s in self.stack if self.spans[s[1]][0] < self.first]
            self.blocks.append((" ".join(words), article, around))
        self.text, self.first = [], -1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._flush()
            # A paragraph ends where the next block starts, an item where the next item does.
            for k in range(len(self.stack) - 1, -1, -1):
                if self.stack[k][0] == "p" or tag == "li" == self.stack[k][0]:
                    self._end(self.stack[k][0])
                    break
                if self.stack[k][0] in BLOCKS:
                    break
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        outer = self.stack[-1] if self.stack else ("", 0, False, False)
        article = outer[3] or tag in ("article", "main")
        if not article:
            self.boxes[len(self.spans)] = ""
        elif tag in BOXES and (names := [m[0] for m in _NAMES.finditer(attributes)]):
            self.boxes[len(self.spans)] = " ".join([*(s[0] for s in self.stack), tag, *names])
        self.spans[len(self.spans)] = (len(self.tokens), -1)
        self.stack.append((tag, len(self.spans) - 1, outer[2] or _left_out(tag, attributes, outer[3]), article))
        self.tokens.append(f"<{tag}>")

    def _end(self, tag: str) -> None:
        if not any(s[0] == tag for s in self.stack):
            return
        if tag in BLOCKS:
            self._flush()
        while self.stack:
            name, element, _, _ = self.stack.pop()
            self.spans[element] = (self.spans[element][0], len(self.tokens))
            if name == tag:
                break

    def subtree_hashes(self) -> dict[int, int]:
        """A 61-bit polynomial hash of the tokens of each element that may be template, taken from sums over the whole
        page. Within an article, the element's place and names count as well."""
        sums = [0]
        for token in self.tokens:
            sums.append((sums[-1] * _ROOT + _hash(token.strip()) + 1) % _PRIME)
        spans = {e: (*self.spans[e], _hash(box) if box else 0) for e, box in self.boxes.items()}
        return {e: (sums[b] - sums[a] * pow(_ROOT, b - a, _PRIME) + box) % _PRIME for e, (a, b, box) in spans.items()}


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7).digest(), "big")


def content_key(texts: list[str], marked: bool) -> int:
    """Equal for pages that say the same, which count as one page.

    Versions of one marked article differ in a few words, and what they share is no template. Their key is therefore
    the smallest hash of three words in a row, which articles share about as often as they share their text. Pages
    without a mark may be mostly template, so only the same text makes them equal.
    """
    data = "\n".join(texts).encode("utf-8", "replace")
    words = np.fromiter(map(zlib.crc32, data.split()), np.uint64) if marked else ()
    if len(words) < 3:
        return int.from_bytes(hashlib.blake2b(data, digest_size=7).digest(), "big")
    mixed = (words[:-2] * _MIX[0] + words[1:-1] * _MIX[1] + words[2:] * _MIX[2]) * _MIX[3]
    return int(mixed.min() >> np.uint64(1))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_PAGE)
    for batch in batches:
        contents, blocks, elements = [], [], []
        for i, source in enumerate(utf8(batch.column("html"))):
            page = Page((source or b"").decode("utf-8", "replace"))
            marked = [b for b in page.blocks if b[1]]
            main = marked or page.blocks
            blocks.append([text for text, _, _ in main])
            # Pages without text match nothing; different keys spread them over the tasks.
            contents.append(content_key(blocks[-1], bool(marked)) if main else i)
            hashes = page.subtree_hashes() if main else {}
            held: dict[int, list[int]] = {}
            for k, (_, _, around) in enumerate(main):
                for e in filter(page.boxes.__contains__, around):
                    held.setdefault(e, [k, k])[1] = k
            # Where one element holds another with the same blocks, the inner one recurs at least as often.
            inner = {tuple(held[e]): e for e in sorted(held)}
            elements.append([{"subtree": hashes[e], "first": a, "last": b} for (a, b), e in inner.items()])
        yield batch_of(schema, [batch.column("page_id"), batch.column("url"), contents, blocks, elements])


def main_text(
    pages: DataFrame,
    min_pages: int = 5,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Per page: ``page_id``, ``url`` and ``text``, the blocks of the article joined by line breaks.

    A subtree is template if it occurs on at least ``min_pages`` different pages of its host, however many the host has:
    the menu of one section is template too. Within a marked article only boxes can be template, that is, grouping elements
    with a class, id or role; its headings and paragraphs always stay. Copies of a page and versions of an article count once. Null, empty and
    textless pages have an empty text; a null address is a host of its own. Repeated pages keep their rows and other
    columns are ignored.
    """
    read = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    ).mapInArrow(_read_pages, _PAGE)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    # The pages are read twice, which takes less disk than keeping their text; the key is the same both times.
    read = read.withColumn("host", host).withColumn("page", F.xxhash64("page_id", "url", "content"))
    marks = materialized(read.where(F.size("blocks") > 0).select("page", "host", "content", "elements"), "elements")

    elements = marks.select("page", "host", "content", F.inline("elements"))
    elements = elements.withColumn("subtree", F.xxhash64("host", "subtree")).drop("host")
    on_pages = elements.select("content", "subtree").distinct().groupBy("subtree").agg(F.count("*").alias("n"))
    template = on_pages.where(F.col("n") >= min_pages).select("subtree")
    found = elements.join(template, "subtree").groupBy("page").agg(F.collect_set(F.struct("first", "last")).alias("gone"))
    kept = F.filter(
        "blocks", lambda _, k: ~F.coalesce(F.exists("gone", lambda g: k.between(g["first"], g["last"])), F.lit(False))
    )
    texts = read.select("page", "page_id", "url", "blocks")
    return texts.join(found, "page", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
