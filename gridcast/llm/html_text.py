"""Main text of web pages by maximum-scoring subsequence.

A page is read as a row of blocks: paragraphs, headings, list items and so on.
Words of a block score for or against the article, depending on where they stand
(in a paragraph, in a list of links...), and every tag costs a little.  The
contiguous run of blocks with the highest sum is the article, which one scan from
start to end finds.

The weights come from pages that say themselves where their article is, by an
``article`` or ``main`` element; all other pages are judged by what those teach.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000  # self-labelled pages that the weights are fitted on, chosen by a hash of their ids

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID = frozenset("hr".split())
_ARTICLE = frozenset(("article", "main"))
# Elements that stand beside an article, and words in class, id or role that mark such elements.
_ASIDE = frozenset("aside button dialog footer form head header menu nav".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies footer "
    "menu nav navbar navigation newsletter notice popup promo related respond search share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_HINTS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Score of a word by the block it stands in, before anything is learnt, as if so many words had been seen.
_PRIOR = {"p": 1.0, "h1": 1.0, "h2": 1.0, "h3": 1.0, "pre": 1.0, "blockquote": 1.0, "link": -1.0}
_PRIOR_WORDS = 20.0
TAG_COST = 0.05
# Scores of a word inside and outside the article of a page that marks it.  Inside, tags cost nothing,
# so lists of links and deeply nested paragraphs stay.
INSIDE, OUTSIDE = 1.0, -3.0
# An element around the whole article may be marked as well ("has-sidebar").  So text in marked
# elements counts, but only so much for each of them that stands around it.
MARKED = 0.1


class Block:
    """A run of text without block borders: its words' place on the page and the tags before it.

    ``marks`` is the number of elements around it that are marked as standing beside an article;
    ``dropped`` text stands in an element that never holds any of it.
    """

    __slots__ = ("text", "kind", "inside", "tags", "linked", "marks", "dropped")

    def __init__(self, kind: str, inside: bool, tags: int, marks: int, dropped: bool):
        self.text: list[str] = []
        self.kind, self.inside, self.tags, self.marks, self.dropped = kind, inside, tags, marks, dropped
        self.linked = 0

    def close(self) -> bool:
        text = html.unescape("".join(self.text)).split()
        if self.linked * 2 > sum(map(len, self.text)):
            self.kind = "link"
        self.tags += len(text) == 0
        self.text = text
        return bool(text)


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE:
        # An article has a header of its own, with its title.
        return not (in_article and name == "header")
    for values in _HINTS.findall(attributes) if "=" in attributes else ():
        if _ASIDE_WORDS.intersection(re.split(r"[^a-z]+", "".join(values).lower())):
            return name not in ("html", "body") and name not in _ARTICLE
    return False


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have words, in order."""
    found: list[Block] = []
    # Open block elements: name, in an article, number of marked elements, in something that has no article.
    stack: list[tuple[str, bool, int, bool]] = []
    n_open: Counter = Counter()
    block, tags, links, at = Block("body", False, 0, 0, False), 0, 0, 0

    def border() -> None:
        nonlocal block, tags
        if block.text and block.close():
            found.append(block)
            tags = 0
        name, inside, marks, dropped = stack[-1] if stack else ("body", False, 0, False)
        block = Block(name, inside, tags, marks, dropped)

    def add(text: str) -> None:
        if text:
            block.text.append(text)
            block.linked += len(text) * (links > 0)

    for tag in _TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            links = max(0, links + (-1 if tag["end"] else 1))
        elif name == "br":
            add(" ")
        elif name in _BLOCKS:
            tags += 1
            block_ends = name if tag["end"] else None
            if block_ends:
                if n_open[name]:
                    closed = None
                    while closed != name:
                        closed = stack.pop()[0]
                        n_open[closed] -= 1
            elif name not in _VOID:
                if stack and stack[-1][0] == "p" or stack and name == stack[-1][0] == "li":
                    n_open[stack.pop()[0]] -= 1
                _, inside, marks, dropped = stack[-1] if stack else ("", False, 0, False)
                marks += _is_aside(name, tag["attributes"], inside)
                if name in _ARTICLE:
                    inside, dropped = True, False
                elif name in _ASIDE and not (inside and name == "header"):
                    inside, dropped = False, True
                stack.append((name, inside, marks, dropped))
                n_open[name] += 1
            links = 0
            border()
            block.tags = tags
    add(page[at:])
    border()
    return found


def _weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Score of a word by kind of block: log odds of being inside an article, drawn to the prior where little was seen."""
    out = dict(_PRIOR)
    for kind, (inside, outside) in counts.items():
        learnt = math.log((inside + 0.5) / (outside + 0.5))
        seen = inside + outside
        mean = (learnt * seen + _PRIOR.get(kind, 0.1) * _PRIOR_WORDS) / (seen + _PRIOR_WORDS)
        out[kind] = max(-3.0, min(3.0, mean))
    return out


def learn_weights(pages: DataFrame, page_id: str = "page_id", html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Weights from a bounded sample of the pages that mark their article themselves.

    The sample is chosen by hash and counted where the pages lie, so no page is shuffled.
    """
    own = pages.where(F.lower(html_column).rlike("<(article|main)[ >]"))
    order = F.xxhash64(page_id, html_column)
    last = own.select(order.alias("o")).orderBy("o").limit(sample_pages).agg(F.max("o")).first()[0]
    if last is None:
        return _weights({})
    chosen = own.where(order <= last).select(html_column)

    def count(batches):
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                found = blocks(page)
                least = min((b.marks for b in found if b.inside), default=0)
                for b in found:
                    beside = b.dropped or b.marks > least
                    (inside if b.inside and not beside else outside)["aside" if beside else b.kind] += len(b.text)
        kinds = sorted({*inside, *outside})
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))],
            names=["kind", "inside", "outside"],
        )

    counted = chosen.mapInArrow(count, "kind string, inside bigint, outside bigint")
    rows = counted.groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    return _weights({kind: (a, b) for kind, a, b in rows})


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best-scoring run, one a line, without what stands beside the article."""
    best, best_run = 0.0, []
    found = blocks(page)
    own = any(b.inside for b in found)
    most = max(INSIDE, *weights.values()) * sum(len(b.text) for b in found)
    for marks in sorted({b.marks for b in found if not b.dropped}):
        share = MARKED**marks
        if most * share <= best:
            break
        total, start = 0.0, 0
        kept = [not b.dropped and b.marks <= marks for b in found]
        run = None
        for i, b in enumerate(found):
            if not (own and b.inside):
                total -= TAG_COST * b.tags
            if total <= 0:
                total, start = 0.0, i
            if kept[i]:
                total += (weights.get(b.kind, 0.1) if not own else INSIDE if b.inside else OUTSIDE) * len(b.text)
            if total * share > best:
                best, run = total * share, (start, i + 1)
        if run:
            best_run = [b for b, keep in zip(found[slice(*run)], kept[slice(*run)], strict=True) if keep]
    return "\n".join(" ".join(b.text) for b in best_run)


def extract_text(pages: DataFrame, page_id: str = "page_id", html_column: str = "html") -> DataFrame:
    """Every page's id and the ``text`` of its article; empty if it has none.

    Null and empty pages give an empty text.  Character references are decoded, and
    white space inside a block becomes one space.  Rows that repeat get a row each;
    other columns are ignored.
    """
    slim = pages.select(F.col(page_id).alias("id"), F.coalesce(html_column, F.lit("")).alias("html"))
    weights = learn_weights(slim, "id", "html")

    def run(batches):
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    schema = f"id {slim.schema['id'].dataType.simpleString()}, text string"
    return slim.mapInArrow(run, schema).withColumnRenamed("id", page_id)
