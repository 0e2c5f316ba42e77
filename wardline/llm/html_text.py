"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass judges each block by where it
stands, its length, the share of its characters inside links and its density of stop words. The
second pass settles blocks too short to judge: they take the label of the nearest decided
neighbour, the one before them if two are equally near. White space inside a block
becomes one space, and the blocks kept are joined by one space in page order.

A null or empty page, and one without any kept block, gives an empty text. Broken markup (open
tags, a page cut short, bare ampersands) is read as far as it goes. Repeated rows are handled
row by row; columns other than those named in the result are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import text_slices
from wardline.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i if in is it its not of on or
she so that the their them they this to was we were which who will with would you your
aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es
für hat ich im ist mit nach nicht noch nur sich sie sind über um und von vor war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous on ou
par pas plus pour qu que qui sa se ses son sont sur un une vous
al como con del el ella ellos es esta este ha hay las lo los más me mi muy no o para pero por porque
sin sobre su sus también todo una uno y ya
""".split())

# Elements whose whole content is left out.
_SILENT = frozenset("script style noscript template svg math iframe object canvas head textarea select button".split())
_ASIDE = frozenset("nav header footer aside form menu dialog".split())
# Elements that hold sentences: inside an article only a whole name marks them, not a part of it.
_WRITTEN = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
_BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option
p pre section summary table tbody td tfoot th thead title tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_OPTIONAL_END = frozenset("p li dt dd td th tr option".split())
# Words in a class, id or role that mark boilerplate.
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|comments?|consent|cookies?|copyright|disclaimer"
    r"|disqus|footer|gdpr|header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*"
    r"|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|alert"
    r"|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-z][a-z0-9:-]*))", re.I)
_TAG_END = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_SILENT_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in _SILENT}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKED_WHOLE = re.compile(_MARKED.pattern.replace(r"[\s_-]", r"\s"), re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

SHORT, LINKED, DENSE = 70, 0.4, 0.15


class Block:
    """Text between two block-level tags, with where it stands."""

    __slots__ = ("parts", "linked", "aside", "article")

    def __init__(self, aside: bool, article: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.aside, self.article = aside, article


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of each tag; comments and silent elements have no name.

    Every character is looked at a bounded number of times, also on broken pages: a tag without an end takes the rest
    of the page, and after an open quotation mark without its partner tags end at the next ``>``.
    """
    at, quoted = 0, True
    while found := _TAG.search(page, at):
        name, inside = (found[2] or "").lower(), found.end()
        if found[0] == "<!--":
            end = page.find("-->", inside) + 3
            at = end if end > 2 else len(page)
        else:
            end = _TAG_END.match(page, inside) if quoted and name else None
            if end:
                at = end.end()
            else:
                quoted = quoted and not name
                at = page.find(">", inside) + 1 or len(page)
            if name in _SILENT and not found[1]:
                if page[at - 2 : at] != "/>" or name not in ("svg", "math"):
                    end = _SILENT_END[name].search(page, at)
                    at = end.end() if end else len(page)
                name = ""
        yield found.start(), at, bool(found[1]), name, page[inside : at - 1] if name else ""


def blocks(page: str) -> list[tuple[str, Block]]:
    """The page's blocks that hold text, with their text."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool]] = []
    opened = Counter()
    asides = articles = links = 0
    block = None
    at = 0

    def close(name: str) -> None:
        nonlocal asides, articles
        tag = None
        while opened[name] and tag != name:
            tag, aside = open_tags.pop()
            opened[tag] -= 1
            asides -= aside
            articles -= tag in ("article", "main")

    def add(text: str) -> None:
        nonlocal block
        if text:
            if block is None:
                block = Block(asides > 0, articles > 0)
                found.append(block)
            block.parts.append(text)
            if links:
                block.linked += len(text)

    for start, end, closes, name, attributes in tags(page):
        add(page[at:start])
        at = end
        if name == "a":
            links = 0 if closes else 1
        if name not in _BLOCKS:
            continue
        block = None
        if closes:
            links = 0
            close(name)
        elif name not in _VOID:
            if name in _OPTIONAL_END and open_tags and open_tags[-1][0] == name:
                close(name)
            marks = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            marked = _MARKED_WHOLE if name in _WRITTEN and articles > 0 else _MARKED
            inner = name == "header" and articles > 0 and not marks
            aside = (name in _ASIDE and not inner) or name not in ("html", "body", "article", "main") and bool(
                marks and marked.search(marks) or attributes and _HIDDEN.search(attributes))
            open_tags.append((name, aside))
            opened[name] += 1
            asides += aside
            articles += name in ("article", "main")
    add(page[at:])
    texts = ((" ".join(html.unescape("".join(b.parts)).split()), b) for b in found)
    return [(text, b) for text, b in texts if text]


def first_pass(text: str, block: Block, with_article: bool) -> bool | None:
    """True for text, False for boilerplate, None where the block is too short to tell."""
    if block.aside or with_article and not block.article:
        return False
    words = text.lower().split()
    dense = sum(w.strip(".,;:!?*$%&#|\"'()") in STOP_WORDS for w in words) >= DENSE * len(words)
    if block.linked > LINKED * len(text):
        # A sentence of an article may be one long link; lists of links have no sentences.
        return block.article and dense and block.linked < len(text) and text[-1] in ".!?"
    if len(text) < SHORT:
        return None
    return True if dense or len(text) >= 3 * SHORT else None


def main_text(page: str | None) -> str:
    """The page's article text."""
    found = blocks(page or "")
    with_article = any(b.article and not b.aside for _, b in found)
    labels = [first_pass(text, b, with_article) for text, b in found]
    decided = [i for i, x in enumerate(labels) if x is not None]
    before: list[int | None] = []
    last = None
    for i, x in enumerate(labels):
        before.append(last)
        last = i if x is not None else last
    after: list[int | None] = [None] * len(labels)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        after[i] = last
        last = i if labels[i] is not None else last
    kept = []
    for i, (text, block) in enumerate(found):
        keep = labels[i]
        if keep is None:
            # Inside an article element only other blocks of the article count as neighbours.
            near = [j for j in (before[i], after[i]) if j is not None and not (block.article and not labels[j])]
            closest = min((abs(j - i) for j in near), default=0)
            keep = next(labels[j] for j in near if abs(j - i) == closest) if near else block.article or not decided
        if keep:
            kept.append(text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text: the main text of every page."""
    def run(batches):
        for part in text_slices(batches, "html"):
            texts = [main_text(page) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    pages = pages.select("page_id", "url", "html")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
