"""Main text of web pages by tag-path ratios.

Every run of text in a page hangs on a path of tags from the root. Paths that carry an article
hold long, punctuated text in each of their nodes; menus, links and notices hold little. The
text length and the punctuation per node of each path are smoothed along the page and fused
into one score, and the paths above the page's threshold mark where the article is. The whole
element around them is kept, less the parts whose markup declares them to be something else.
A class, id or role only declares that if the article is not found in the element itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm.common import small_batches, table

_TAG = re.compile(
    r"<(?:!--(?:>|->|.*?(?:--!?>|\Z))|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)>)", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
#: Elements that run along within a line of text; any other tag ends the block of text before it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never belong to an article's text.
APART = frozenset("head nav footer aside form button select svg canvas object audio video dialog menu".split())
#: Whole names in class, id or role that declare an element to be something other than the article.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices alert gdpr sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments "
    "disqus replies respond share sharing social related recommended newsletter subscribe signup popup modal "
    "complementary contentinfo search ad-banner ad-container ad-slot cookie-banner cookie-notice cookie-consent site-footer page-footer "
    "main-menu main-navigation site-navigation share-buttons social-links social-share related-posts related-articles related-links "
    "comment-list comments-area comments-section newsletter-signup search-form".split()
)
HEADER_NAMES = frozenset("header site-header page-header".split())
#: Elements whose id is only a target for links, often made from their text.
ANCHORS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd".split())
#: A declared element holds the article if its best path scores more than so many times the best one elsewhere.
OUTWEIGHS = 2
#: A start tag of the first kind ends an open element of the second kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = ("article", "main")
#: A block of text with the numbers and the names of its open elements.
Block = tuple[str, tuple[int, ...], tuple[str, ...]]


def _declared(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in ("html", "body", *CONTAINERS) or "=" not in attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id" and tag in ANCHORS:
            continue
        names = set("".join(values).lower().replace("_", "-").split())
        if names & APART_NAMES or names & HEADER_NAMES and not inside_article:
            return True
    return False


def text_blocks(page: str, apart: set[int] | None = None) -> tuple[list[Block], set[int]]:
    """Each block of text, with the numbers and the names of its open elements, and the declared elements.

    The elements numbered in ``apart`` are left out. Without it, all declared ones are read as
    blocks of their own.
    """
    blocks: list[Block] = []
    declared: set[int] = set()
    names: list[str] = []
    nodes: list[int] = []
    side = 0  # depth of the outermost element that is set apart, 0 for none
    pieces: list[str] = []
    where: tuple[tuple[int, ...], tuple[str, ...]] = ((), ())
    at = count = 0

    def add(piece: str) -> None:
        nonlocal where
        if not side and piece:
            if not pieces or not "".join(pieces).strip():
                where = (tuple(nodes), tuple(names))
            pieces.append(piece)

    def end_block() -> None:
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                blocks.append((text, *where))
            pieces.clear()

    def close(depth: int) -> None:
        nonlocal side
        if apart is None and not declared.isdisjoint(nodes[depth:]):
            end_block()
        del names[depth:], nodes[depth:]
        side = 0 if side > depth else side

    last = page.rfind(">") + 1
    while at < last and (tag := _TAG.search(page, at, last)):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            end_block()
        elif name == "br":
            add(" ")
        if tag[1]:
            if name in names:
                close(len(names) - 1 - names[::-1].index(name))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            at = page.find(">", end.start()) + 1 if end else len(page)
            at = at or len(page)
            continue
        if name in VOID:
            continue
        if name == "body" and "head" in names:
            close(names.index("head"))
        if name not in INLINE and "p" in names:
            close(len(names) - 1 - names[::-1].index("p"))
        for other in CLOSES.get(name, ()):
            if names and other in names[-3:]:
                close(len(names) - 1 - names[::-1].index(other))
        count += 1
        names.append(name)
        nodes.append(count)
        if side:
            continue
        inside_article = any(x in names for x in CONTAINERS)
        if name in APART or name == "header" and not inside_article or apart and count in apart:
            side = len(names)
        elif apart is None and _declared(name, tag[3], inside_article):
            end_block()
            declared.add(count)
    add(page[at:])
    end_block()
    return blocks, declared


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Text length and punctuation per node of each block's tag path, smoothed along the page and fused."""
    totals: dict[tuple[str, ...], list[float]] = {}
    for text, _, path in blocks:
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    ratios = np.array([[totals[path][0] / totals[path][2], totals[path][1] / totals[path][2]] for _, _, path in blocks])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    return np.sqrt(smooth[:, 0] * (1 + smooth[:, 1]))


def side_matter(blocks: list[Block], declared: set[int]) -> set[int]:
    """The declared elements without those that hold the article.

    An element holds it if the page has an article or main element only there, or if its paths
    outweigh all others. Beside an article element, only what lies within it can be part of it.
    """
    apart = set(declared)
    scores = path_scores([(text, nodes, tuple(f"{x} {n}" if n in declared else x for n, x in zip(nodes, path))) for text, nodes, path in blocks])
    article = [next((n for n, x in zip(nodes, path) if x in CONTAINERS), 0) for _, nodes, path in blocks]
    while True:
        outer = [next((n for n in nodes if n in apart), 0) for _, nodes, _ in blocks]
        rest = [k for k, n in enumerate(outer) if not n]
        within = [k for k in rest if article[k]]
        hidden = [k for k, n in enumerate(outer) if n and (not within or 0 < article[k] < n)]
        only = [] if within else [k for k in hidden if article[k]]
        best = max(only or hidden, key=lambda k: scores[k], default=None)
        if best is None or not only and scores[best] <= OUTWEIGHS * max((scores[k] for k in within or rest), default=0):
            return apart
        apart.remove(outer[best])


def main_text(page: str | None) -> str:
    """The article of a page: its blocks of text in page order, one per line; empty if there is none."""
    blocks, declared = text_blocks(page) if page else ([], set())
    if blocks and declared:
        blocks, _ = text_blocks(page, side_matter(blocks, declared))
    if not blocks:
        return ""
    scores = path_scores(blocks)
    core = np.flatnonzero(scores >= min(scores.max(), scores.mean()))
    whole: set[int] = set()
    loose = []
    for k in core:
        _, nodes, path = blocks[k]
        held = next((nodes[path.index(x)] for x in CONTAINERS if x in path), None)
        if held is None:
            loose.append(k)
        else:
            whole.add(held)
    if not whole:
        shared = 0
        paths = [blocks[k][1] for k in loose]
        while all(len(p) > shared and p[shared] == paths[0][shared] for p in paths):
            shared += 1
        path = blocks[loose[0]][2]
        while shared and (path[shared - 1] in INLINE or re.fullmatch(r"p|h[1-6]|li|blockquote|pre", path[shared - 1])):
            shared -= 1
        if not shared:
            return "\n".join(text for text, _, _ in blocks)
        whole.add(paths[0][shared - 1])
    return "\n".join(text for text, nodes, _ in blocks if not whole.isdisjoint(nodes))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``.

    A null or empty page, or one without an article, gives an empty text and 0 characters. Rows
    are handled one by one: repeated rows give repeated results, other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    small_batches(pages.sparkSession)
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html_column).alias("html"))
    kind = dict(own.dtypes)
    out = own.mapInArrow(extract, f"page_id {kind['page_id']}, url string, text string")
    return out.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, source_dir, "pages"))
