"""The main text of web pages: the highest-scoring run of blocks.

Words score positive and tags negative.  How much depends on where they stand,
as learnt from pages whose markup labels its own content with an article or
main element.  One pass over a page's blocks finds the contiguous run with the
highest sum.  Elements that are no content by their nature (menus, forms,
adverts and the like) count against a run and are left out of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages to learn from, at most.
MAX_LABELLED = 5_000

#: Elements whose content is not text of the page.
UNREAD = frozenset("script style noscript template svg math head title iframe object select textarea button".split())
#: Elements, and words in class, id and role, that mark what is not content.
APART = frozenset("nav footer aside form menu dialog".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split())
#: Words that say nothing of what an element holds, as in ``comment-list`` or ``site-footer``.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box buttons col column container content entry first global icons id inner item items js last left "
    "link links list main outer page post posts primary right row secondary section site slot text thread top unit wrap wrapper".split())
#: Elements that label the content.
CONTENT = frozenset(("article", "main"))
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
#: Blocks whose end tag is often left out, each with the elements that its start tag ends.
LIGHT = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
         "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",)}
#: Elements within a line of text.
INLINE = frozenset("a abbr b cite code del em font i ins label mark q s small span strong sub sup time u".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-zA-Z!?][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE)
#: Class names that tell what an element contains or lacks, not what it is.
_CONTAINS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S+", re.IGNORECASE)
#: The words of a name such as ``site-footer``, ``commentList`` or ``ADS``.
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Block:
    """A block's text, the element it stands in, the tags before it, and whether it is labelled or apart."""

    text: str
    place: str
    tags: list[str]
    labelled: bool
    apart: bool


@dataclass
class Mark:
    """An element that its name or class sets apart, the one around it, and what it holds."""

    around: int
    form: bool = False
    words: int = 0
    headings: int = 0
    articles: int = 0

    def wraps_content(self, page: Mark) -> bool:
        """Whether it stands around the content of the page, as layouts and forms can.

        It then has an article and every main heading, or most words and one of the two.
        Lists of comments or teasers can hold as many words, but in several articles and without a main heading.
        """
        if self.articles and self.headings and self.headings == page.headings:
            return True
        return 2 * self.words > page.words and (self.form or self.headings > 0 or self.articles == 1)


@dataclass
class Weights:
    """What a word scores by place, and what a tag costs; unknown ones have fixed values."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)


def _is_apart(name: str, marks: str, labelled: bool) -> bool:
    """Whether the element is no content by its name, or by a class, id or role as a whole."""
    if name in APART or name == "header" and not labelled:
        return True
    # The page as a whole may carry any mark, and content has headers of its own.
    if not marks or name in ("html", "body", *CONTENT):
        return False
    for mark in _CONTAINS.sub(" ", marks).split():
        words = {word.lower() for word in _WORDS.findall(mark)}
        kinds = words & APART_WORDS
        if kinds and words <= APART_WORDS | PLAIN_WORDS and not (labelled and kinds == {"header"}):
            return True
    return False


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and white space made single."""
    marked = [Mark(0)]
    found = list(_marked_blocks(page, marked))
    for block, mark in found:
        marked[mark].words += block.text.count(" ") + 1
    for mark in reversed(marked[1:]):
        around = marked[mark.around]
        around.words += mark.words
        around.headings += mark.headings
        around.articles += mark.articles
    apart = [False]
    for mark in marked[1:]:
        apart.append(apart[mark.around] or not mark.wraps_content(marked[0]))
    for block, mark in found:
        block.apart = apart[mark]
    return [block for block, _ in found]


class Open:
    """The open elements of a page, which are found by name without a search."""

    def __init__(self) -> None:
        # Name, place, labelled, mark, and whether text in it is left out.
        self.stack: list[tuple[str, str, bool, int, bool]] = [("", "", False, 0, False)]
        self.at: dict[str, list[int]] = {}

    def push(self, name: str, *state) -> None:
        self.at.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, *state))

    def last(self, names) -> int:
        """Where the innermost of these elements is, or 0."""
        return max((self.at[name][-1] for name in names if self.at.get(name)), default=0)

    def cut(self, k: int) -> None:
        """End the k-th element and all in it."""
        while len(self.stack) > k:
            self.at[self.stack.pop()[0]].pop()


def _marked_blocks(page: str, marked: list[Mark]) -> Iterator[tuple[Block, int]]:
    """The page's blocks, each with the mark it stands in; ``marked`` gets every element that is set apart."""
    opened = Open()
    # Where the innermost container is: light and inline elements don't reach beyond it.
    containers = [0]
    parts: list[str] = []
    tags: list[str] = []
    at = 0

    def block() -> Iterator[tuple[Block, int]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, place, labelled, mark, _ = opened.stack[-1]
            yield Block(text, place, tags[:], labelled, False), mark
            tags.clear()

    def cut(k: int) -> None:
        opened.cut(k)
        while containers[-1] >= k:
            containers.pop()

    for m in _MARKUP.finditer(page):
        if not opened.stack[-1][4]:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        tags.append(name)
        if name in BLOCKS:
            yield from block()
        elif name == "br":
            parts.append(" ")
        if name in VOID:
            continue
        small = name in LIGHT or name in INLINE
        if m["close"]:
            k = opened.last((name,))
            if k > (containers[-1] if small else opened.last(CONTENT) if name not in CONTENT else 0):
                cut(k)
            continue
        if name in BLOCKS:
            # A paragraph ends where any block begins, a list item at the next one, and so on.
            k = opened.last(("p", *LIGHT.get(name, ())))
            if k > containers[-1]:
                cut(k)
        if not (small or name in BLOCKS or name in UNREAD):
            continue
        marks = " ".join(a or b or c for a, b, c in _MARKS.findall(m["rest"])) if "=" in m["rest"] else ""
        _, place, labelled, mark, unread = opened.stack[-1]
        labelled = labelled or name in CONTENT
        apart = _is_apart(name, marks, labelled)
        if small:
            # Only those that are set apart matter, and what has the same name in them.
            if apart or opened.last((name,)) > containers[-1]:
                if apart and name in LIGHT:
                    marked.append(Mark(mark))
                    mark = len(marked) - 1
                opened.push(name, place, labelled, mark, unread or apart and name in INLINE)
            continue
        marked[mark].headings += name == "h1"
        marked[mark].articles += name == "article"
        if name == "main":
            # A page has one main element, whatever stands around it.
            mark = 0
        elif apart:
            marked.append(Mark(mark, name == "form"))
            mark = len(marked) - 1
        containers.append(len(opened.stack))
        unread = name in UNREAD or opened.last(UNREAD) > 0
        opened.push(name, f"{name} {marks}".strip(), labelled, mark, unread)
    if not opened.stack[-1][4]:
        parts.append(page[at:])
    yield from block()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, name, labelled, count) of words by place and of tags, over pages that label their content."""
    for batch in batches:
        count: Counter = Counter()
        for value in batch.column(0):
            page = list(blocks(value.as_py() or ""))
            if any(b.labelled for b in page):
                for b in page:
                    count["word", b.place, b.labelled] += b.text.count(" ") + 1
                    count.update(("tag", tag, b.labelled) for tag in b.tags)
        rows = [(*key, n) for key, n in count.items()]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.bool_(), pa.int64()))],
            names=["kind", "name", "labelled", "n"])


def fit_weights(pages: DataFrame, id_col: str, html_col: str, max_labelled: int = MAX_LABELLED) -> Weights:
    """Learn from at most ``max_labelled`` pages, drawn by the hash of the id."""
    drawn = pages.select(F.col(id_col).alias("_drawn")).where("_drawn is not null").distinct()
    drawn = drawn.orderBy(F.xxhash64("_drawn"), "_drawn").limit(max_labelled)
    sample = pages.join(F.broadcast(drawn), pages[id_col] == drawn["_drawn"]).select(pages[html_col].cast("string"))
    counts = sample.mapInArrow(_counts, "kind string, name string, labelled boolean, n long")
    rows = counts.groupBy("kind", "name").agg(
        F.sum(F.when(F.col("labelled"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("labelled"), 0).otherwise(F.col("n"))).alias("outside")).where("inside + outside >= 20").collect()
    weights = Weights()
    for row in rows:
        odds = log((row.inside + 1) / (row.outside + 1))
        if row.kind == "word":
            weights.words[row.name] = min(max(odds, -3.0), 3.0)
        else:
            # A tag costs more the more it is used outside the content, and always something.
            weights.tags[row.name] = -min(max(0.1 - 0.1 * odds, 0.02), 0.5)
    return weights


def best_run(values: list[float]) -> tuple[int, int]:
    """Where the contiguous run with the highest sum above zero begins and ends; the first of equal ones."""
    best, run, total, first = 0.0, (0, 0), 0.0, 0
    for k, value in enumerate(values):
        if total <= 0:
            total, first = 0.0, k
        total += value
        if total > best:
            best, run = total, (first, k + 1)
    return run


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best run, one per line.

    Every word scores what was learnt for its place.  Where a page labels its
    content, that counts for the labelled words and against the others; blocks
    with a score below zero are then left out, and hardly part the text around them.
    """
    found = blocks(page)
    has_labels = any(b.labelled and not b.apart for b in found)
    values, kept = [], []
    for b in found:
        score = weights.words.get(b.place, 1.0)
        if has_labels:
            score = max(score + 3.0, 1.0) if b.labelled else score - 2.5
        kept.append(not b.apart and (score > 0 or not has_labels))
        if kept[-1]:
            value = score * (b.text.count(" ") + 1)
            values.append(value + max(sum(weights.tags.get(tag, -0.1) for tag in b.tags), -0.9 * max(value, 1.0)))
        else:
            values.append(0.0 if has_labels else -0.5)
    first, end = best_run(values)
    return "\n".join(b.text for b, keep in zip(found[first:end], kept[first:end]) if keep)


def page_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """The id, the address, the main ``text`` and its length ``n_chars`` for every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out.  White space inside a block becomes one space and
    blocks are joined by a line break.  A null or empty page has an empty text.
    """
    weights = fit_weights(pages, id_col, html_col, max_labelled)

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in column], pa.string())

    texts = pages.select(id_col, url_col, extract(F.col(html_col).cast("string")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
