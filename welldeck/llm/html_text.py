"""Main text of web pages, with what a whole site repeats removed by a site style tree.

The pages of a host are merged into one tree whose nodes are the paths of block elements.
A node matters as far as it varies between the pages: in what it says (content) and in how it
is built (presentation), both measured as entropy. The fewer pages show a node, the less its
repetition counts. What a page marks as its article or main part is the other half of the
importance: text inside stays even where many pages repeat it, as copies of an article do, and
text beside it stays only if it clearly varies, as a headline above the article does. A node of
low importance loses the text directly in it; the nodes below are judged by themselves, so what
varies stays. Elements that announce themselves as menus, adverts, forms and so on have no
importance from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small, prepare_workers
from welldeck.llm.url_filter import url_parts
from welldeck.session import shared_dir

MIN_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
MARK_WEIGHT = 0.5       # of standing inside or beside a marked article, where a page marks one

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "nobr", "picture", "q", "rb", "rp", "rt", "ruby", "s", "samp", "small", "source",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Noise that stands within a line: the text around it is one block.
INLINE_NOISE = {"audio", "button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
                "textarea", "video"}
NOISE_TAGS = {"head", "title", "nav", "footer", "aside", "form", "dialog", "menu"} | INLINE_NOISE
NOISE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split())
# Words that a longer name of such an element is made of besides, as in cookie-bar or related-posts.
PLACE_WORDS = set(
    "area articles bar block bottom box buttons container form icons left links list main posts primary right secondary "
    "section signup site slot top wrapper".split())
MAIN_TAGS = {"article", "main"}
# Elements an opening tag closes where HTML lets the closing tag be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head", "title"}}


def names_noise(names: str) -> bool:
    """Does a class, id or role name a menu, advert and so on? Each name counts as a whole: no-sidebar does not."""
    parts = [set(re.split("[_-]+", name.strip("_-"))) for name in names.lower().split()]
    return any(p & NOISE_WORDS and p <= NOISE_WORDS | PLACE_WORDS for p in parts)


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class Element(NamedTuple):
    """An open element. Inline ones are kept only if they are noise or inside such a one."""
    tag: str
    path: int       # hash of the path from the root, so that deep nesting takes no more memory than flat text
    noise: str      # "tag" or "name" tells by what
    main: str       # "article" or "main" if inside such a part
    in_line: bool   # in noise that stands within a line


class Page(HTMLParser):
    """Blocks of text with the path of the element that holds each.

    An article or main part stays whatever it or the elements around it are named. Only an article
    inside another one is judged by names, as it holds a comment or a teaser there.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool, str]] = []   # path, in the main part, text
        self.parents: dict[int, int] = {}
        self.styles: dict[int, list[str]] = {}          # path, child elements
        self._open = [Element("", 0, "", "", False)]
        self._tags: Counter[str] = Counter()            # open elements by tag
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                self.blocks.append((self._open[-1].path, bool(self._open[-1].main), text))

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._tags[element.tag] += 1

    def _close_from(self, place: int) -> None:
        self._tags.subtract(e.tag for e in self._open[place:])
        del self._open[place:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        _, path, noise, main, in_line = self._open[-1]
        if in_line or tag in INLINE_NOISE:
            if tag not in VOID:
                self._push(Element(tag, path, "tag", main, True))
            return
        if tag in INLINE:
            # In program text, names tell the parts of speech of the language: a comment belongs there.
            named = not noise and names_noise(names) and not self._tags["pre"]
            if tag not in VOID and (named or noise and any(self._tags[t] for t in INLINE)):
                self._push(Element(tag, path, noise or "name", main, False))
            return
        self._end_block()
        if tag in VOID:
            return
        closes = CLOSES.get(tag, {"p"})
        while (last := self._last_block()) and self._open[last].tag in closes:
            self._close_from(last)
        _, path, noise, main, _ = self._open[-1]
        if tag in MAIN_TAGS and main != "article":
            noise, main = noise if noise == "tag" else "", tag
        elif tag in NOISE_TAGS or (tag == "header" and not main):
            noise = "tag"
        elif not noise and tag not in ("html", "body") and names_noise(names):
            noise = "name"
        node = f"{tag}.{names}" if names else tag
        self.styles.setdefault(path, []).append(node)
        below = _hash(f"{path}/{node}")
        self.parents[below] = path
        self._push(Element(tag, below, noise, main, False))

    def _last_block(self) -> int:
        """Place of the innermost open element that is not inline."""
        return next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i].tag not in INLINE)

    def handle_endtag(self, tag: str) -> None:
        place = len(self._open) - 1
        if self._tags[tag]:
            place = next(i for i in range(place, 0, -1) if self._open[i].tag == tag)
        if tag not in INLINE and not self._open[place].in_line:
            self._end_block()
        if self._tags[tag]:
            self._close_from(place)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].noise:
            self._text.append(data)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at each node: (host, path, page, is content, feature, mark).

    The mark is 1 inside the page's article or main part, -1 beside it, and 0 if the page has none.
    """
    for batch in batches:
        out: list[tuple] = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = Page(html.as_py() or "")
            whole = _hash("\n".join(b[2] for b in page.blocks))
            marks = {path: 1 if main else -1 for path, main, _ in page.blocks}
            marked = 1 in marks.values()
            around = {path: page.parents.get(path, 0) for path in marks}
            built = {parent: _hash(" ".join(page.styles.get(parent, ()))) for parent in set(around.values())}
            out += {(host, path, whole, True, _hash(text), 0) for path, _, text in page.blocks}
            out += [(host, path, whole, False, built[around[path]], mark if marked else 0) for path, mark in marks.items()]
        columns = list(zip(*out)) or [()] * 6
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["host", "path", "page", "content", "feature", "mark"])


def node_importance(pages: DataFrame) -> DataFrame:
    """Importance from 0 to 1 of every text node of the hosts' style trees: host, path, n_pages, importance.

    ``pages`` has host and html. Pages with the same text count once. A feature on all n pages
    of a node has entropy 1 (logarithms to base n), a feature of one page 0; content importance
    is what the mean over a node's features leaves. Presentation importance is the entropy of
    the different ways in which pages build the element around the node. As few pages repeat
    something by chance, one page more is counted, on which the node varies, or does not if it
    stands beside a marked article. On pages with such a mark, standing inside it is the other
    ``MARK_WEIGHT`` of the importance.
    """
    prepare_workers(pages.sparkSession)
    seen = (pages.select("host", "html").mapInArrow(
        _nodes, "host string, path long, page long, content boolean, feature long, mark int").distinct())
    spread = seen.groupBy("host", "path", "content", "feature").agg(
        F.count("*").alias("n"), F.count_if(F.col("mark") > 0).alias("inside"), F.count_if(F.col("mark") < 0).alias("beside")).checkpoint()
    node = spread.groupBy("host", "path").agg(
        F.sum(F.when(~F.col("content"), F.col("n"))).alias("n_pages"),
        F.avg(F.when(F.col("content"), F.ln("n"))).alias("repeated"),
        F.sum(F.when(~F.col("content"), F.col("n") * F.ln("n"))).alias("styles"),
        F.sum("inside").alias("inside"), F.sum("beside").alias("beside"))
    base = F.ln(F.greatest("n_pages", F.lit(2)))
    content = 1 - F.least(F.col("repeated") / base, F.lit(1.0))
    presentation = (F.ln("n_pages") - F.col("styles") / F.col("n_pages")) / base
    inside, beside = F.col("inside") / F.col("n_pages"), F.col("beside") / F.col("n_pages")
    measured = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    variation = (1 - beside + F.col("n_pages") * measured) / (F.col("n_pages") + 1)
    return node.select("host", "path", "n_pages",
                       ((1 - MARK_WEIGHT * (inside + beside)) * variation + MARK_WEIGHT * inside).alias("importance"))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, cut in zip(batch.column("html"), batch.column("cut").to_pylist()):
            blocks = Page(html.as_py() or "").blocks
            if cut:
                low = set(cut)
                blocks = [b for b in blocks if b[0] not in low]
            texts.append(" ".join(text for _, _, text in blocks))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())],
                                         [*batch.schema.names[:-2], "text"])


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url and the main text of every page.

    Character references are decoded, white space is one space, blocks are joined by one
    space. A NULL or empty page has an empty text; a page whose URL names no host is judged
    with all such pages. Other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    named = pages.select("page_id", "url", url_parts(F.col("url"))[0].alias("host"), "html")
    low = (node_importance(named).where(F.col("importance") < min_importance)
           .groupBy(F.col("host").alias("on")).agg(F.collect_set("path").alias("cut")).checkpoint())
    low = broadcast_if_small(low, 64 + 8 * F.size("cut"))
    rows = named.join(low, F.col("host") == F.col("on"), "left").select("page_id", "url", "html", "cut")
    kinds = dict(pages.dtypes)
    return rows.mapInArrow(_main_text, f"page_id {kinds['page_id']}, url string, text string")


def extracted_pages(spark, source_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    texts = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
