"""Main text of web pages by the maximum-scoring stretch of blocks.

A page is read as a row of text blocks, parted by block-level tags.  Words
score by where they stand: what surrounds them (elements' classes and ids) has
a weight, learned from pages that mark their article, and every tag costs a
little.  A bare tag name has none, as lists and sections stand in articles too.  One linear scan finds the stretch of blocks with the highest total.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.tables import hash_share, read_text_table

#: Pages that the weights are learned from, about.
LEARNED_PAGES = 2_000
TAG_COST = -0.5
KEPT_WEIGHTS = 5_000

# Elements whose text is not the page's.
NO_TEXT = frozenset(("head script style noscript template button select textarea iframe svg canvas "
                     "object").split())
# Elements that are parts beside the article, unless they hold it.
PARTS = frozenset("nav header footer aside menu dialog".split())
# What <head> can hold; anything else ends it.
HEAD_ELEMENTS = frozenset("base link meta noscript script style template title".split())
# Their content is not markup.
RAW_TEXT = ("script", "style", "textarea", "title", "noscript", "iframe")
# Elements that do not part blocks.
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                    "label mark q ruby rp rt s samp small span strike strong sub sup time tt u var "
                    "wbr").split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MARKED = ("article", "main")
# Elements that are no such part, whatever their class is called.
WHOLE = ("html", "body", *MARKED)
#: How much better a page must score with a part that holds most of its words
#: than without it, for the part to count as the article.
PART_GAIN = 3
# What class names and ids call page parts that are not the article ...
PART_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)", re.I)
# ... and the words that such a name can hold beside it.  With any other word, as in
# "related-work", it is a name of its own.
BESIDE_NAMES = re.compile(
    r"(?:\d*|area|articles|bar|block|bottom|box|buttons?|container|content|form|global|header|icons|"
    r"inner|items?|left|links?|list|main|media|message|overlay|page|panel|posts?|primary|right|"
    r"secondary|section|site|slot|stories|text|thread|top|unit|wrap|wrapper)", re.I)

# A quote begins a value only after "="; one that is never closed is a letter like others.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|"
                  r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|$)", re.S)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def names_a_part(label: str) -> bool:
    """Whether a class, id or role names a part beside the article."""
    for name in label.split():
        words = re.split(r"[-_]+", name)
        if any(map(PART_NAMES.fullmatch, words)) and all(
                PART_NAMES.fullmatch(w) or BESIDE_NAMES.fullmatch(w) for w in words):
            return True
    return False


@dataclass(eq=False)
class Element:
    name: str
    places: tuple[str, ...]  # its features
    part: bool  # beside the article, by its tag, class, id or role
    words: int = 0
    doubtful: bool = False  # a part by its name, but with most of the page's words


@dataclass
class Block:
    text: str
    words: int
    tags: int  # since the last block
    places: tuple[str, ...]  # features of the elements around it
    marked: bool  # inside an element that marks the article
    left_out: bool
    doubtful: bool


def _judge_parts(rows: list[tuple[str, int, int, tuple[Element, ...]]]) -> None:
    """Clear ``part`` of elements that hold the article or most of the page's words.

    The article is <main> and the longest <article>; shorter ones can be
    comments or previews.  On a page that marks one, a long <footer> or <nav>
    outside it stays a part.
    """
    total = 0
    for _, words, _, around in rows:
        if not any(e.name in NO_TEXT for e in around):
            total += words
            for e in around:
                e.words += words
    articles = {e for *_, around in rows for e in around if e.name == "article"}
    marked = any(e.name in MARKED for *_, around in rows for e in around)
    longest = max((e.words for e in articles), default=0)
    for *_, around in rows:
        held = max((i for i, e in enumerate(around) if e.name == "main"
                    or (e.name == "article" and e.words == longest)), default=0)
        for e in around[:held]:
            e.part = e.part and e.name in NO_TEXT
    for e in {e for *_, around in rows for e in around if e.part and e.name not in NO_TEXT}:
        if 2 * e.words > total and not (marked and e.name in PARTS):
            e.part, e.doubtful = False, True


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space and references resolved."""
    rows: list[tuple[str, int, int, tuple[Element, ...]]] = []
    stack: list[Element] = []
    parts: list[str] = []
    tags = at = 0

    def close_block() -> None:
        nonlocal tags
        words = html.unescape("".join(parts)).split()
        parts.clear()
        if words:
            rows.append((" ".join(words), len(words), tags, tuple(stack)))
            tags = 0

    while True:
        m = _TAG.search(page, at)
        parts.append(page[at:m.start() if m else len(page)])
        if m is None:
            break
        at = m.end()
        if m[2] is None:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if name not in INLINE:
            close_block()
            tags += 1
        elif name == "br":
            parts.append(" ")
        if closing:
            if any(e.name == name for e in stack):
                if stack[-1].part:
                    close_block()  # text after a part that is left out stands apart from it
                while stack.pop().name != name:
                    pass
        elif name not in EMPTY:
            if stack and stack[-1].name == "head" and name not in HEAD_ELEMENTS:
                stack.pop()
            if name == "p":  # a new paragraph ends the last one, and what is open in it
                inner = next((i for i in range(len(stack) - 1, -1, -1)
                              if stack[i].name not in INLINE), -1)
                if inner >= 0 and stack[inner].name == "p":
                    del stack[inner:]
            labels = [" ".join(found) for found in _NAME.findall(m[3])]
            # An article's own header holds its headline.
            own = name == "header" and any(e.name in MARKED for e in stack)
            part = name in NO_TEXT or (name in PARTS and not own) or name == "form" or (
                name not in WHOLE and any(map(names_a_part, labels)))
            if part and name in INLINE:
                close_block()
            places = () if name in INLINE else (
                f"{name}.{w}" for x in labels for w in x.split())
            stack.append(Element(name, places, part))
            if name in RAW_TEXT:
                end = re.compile(rf"</{name}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    close_block()
    _judge_parts(rows)
    return [Block(text, words, tags, tuple(dict.fromkeys(p for e in around for p in e.places)),
                  any(e.name in MARKED for e in around), any(e.part for e in around),
                  any(e.doubtful for e in around)) for text, words, tags, around in rows]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """(start, end) of the contiguous part with the highest sum, the longest of
    equals; (0, 0) if no sum is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > 0 and total >= best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, a line a block; empty if there is none.

    Parts beside the article (menus, forms, adverts, comments and so on) do not
    count for the scan and are left out of the stretch.  One that holds most of
    the page's words is taken only if little is found without it.
    """
    blocks = [b for b in page_blocks(page or "") if not b.left_out]
    scores = [b.words * min([1.0, *(weights.get(p, 1.0) for p in b.places)]) + TAG_COST * b.tags
              for b in blocks]
    start, end = best_stretch(scores)
    if any(b.doubtful for b in blocks):
        rest = best_stretch([-b.words if b.doubtful else s for b, s in zip(blocks, scores)])
        if rest[1] and PART_GAIN * sum(scores[slice(*rest)]) >= sum(scores[start:end]):
            start, end = rest
    return "\n".join(b.text for b in blocks[start:end])


def learn_weights(pages: DataFrame, learned_pages: int = LEARNED_PAGES) -> dict[str, float]:
    """The log-odds of standing inside the article for what surrounds words.

    Pages with an <article> or <main> element label themselves; about
    ``learned_pages`` of them are used, chosen by a hash of their id.  Parts that
    are left out anyway say nothing about the text that is chosen from.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    share = min(1.0, learned_pages / max(1, marked.count()))
    sample = marked.where(hash_share("page_id", 1 << 30) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for b in page_blocks(page):
                    for place in () if b.left_out else b.places:
                        (inside if b.marked else outside)[place] += b.words
        places = [*(inside | outside)]
        yield pa.RecordBatch.from_pydict(
            {"place": pa.array(places, pa.string()),
             "inside": pa.array([inside[p] for p in places], pa.int64()),
             "outside": pa.array([outside[p] for p in places], pa.int64())})

    counts = (sample.select("html").mapInArrow(count, "place string, inside long, outside long")
              .groupBy("place").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")))
    kept = counts.orderBy(F.desc(F.col("i") + F.col("o")), "place").limit(KEPT_WEIGHTS)
    # What stands around whole pages, such as <body>, tells nothing.
    return {r["place"]: math.log((r["i"] + 1) / (r["o"] + 1)) for r in kept.collect()
            if min(r["i"], r["o"]) * 100 < max(r["i"], r["o"])}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``.

    A null or empty page has an empty text.  Other columns keep their values;
    one named ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def batch(rows: pa.Array) -> pa.Array:
        return pa.array([main_text(p, shared.value) for p in rows.to_pylist()], pa.string())
    batch.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return pages.withColumn("text", F.arrow_udf(batch, "string")("html")).drop("html")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, with its length in characters."""
    pages = read_text_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, learn_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
