"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: the pieces of text between
block-level tags.  Each block is described by its ancestors' tags, classes and
ids and by its text (length, links, sentence ends).  A conditional random
field over the sequence labels blocks as main text or not; the best labelling
is found by the Viterbi algorithm, so a block's neighbours count as well.

The model is trained on labelled pages.  ``markup_labels`` labels pages whose
author marked the article with its own element; the fitted weights then judge
every page.  Training takes a bounded sample of pages, chosen by a hash of
their ids; decoding takes all pages whole.  Half of the sample hides that element
from the model, which so learns to find the text of pages without it.

Odd input: null or empty html gives an empty text; unclosed and stray tags are
tolerated; repeated pages are decoded one by one; pages with a null id are decoded but not trained on; without labelled pages the
markup rule itself decides.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea iframe svg title select".split())
CLOSED_BY_SIBLING = frozenset("p li dt dd tr td th option".split())

# Parts of a page that are never its main text, as elements and as class or id words.
BOILERPLATE = frozenset("nav header footer aside form menu button dialog figcaption".split())
BOILERPLATE_NAMES = frozenset("ad ads advert banner breadcrumb comment comments cookie footer header "
                              "menu nav notice promo related share sidebar social sponsor".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
                  re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A leaf block: its text, nearest block element, ancestors (tags and names) and characters inside links."""

    text: str
    parent: str
    tags: frozenset[str]
    names: frozenset[str]
    linked: int


class Ancestors:
    """The open elements, with what is asked about them kept up to date, however deep they lie."""

    def __init__(self):
        self.stack: list[tuple[str, frozenset[str]]] = []
        self.places: dict[str, list[int]] = {}      # where each open tag stands, outermost first
        self.outer: list[int] = []                  # where block elements stand
        self.names: Counter[str] = Counter()
        self.seen: tuple[str, frozenset[str], frozenset[str]] | None = None

    def open(self, tag: str, names: frozenset[str]) -> None:
        self.places.setdefault(tag, []).append(len(self.stack))
        if tag not in INLINE:
            self.outer.append(len(self.stack))
            self.seen = None
        if names:
            self.names.update(names)
            self.seen = None
        self.stack.append((tag, names))

    def close_from(self, depth: int) -> None:
        """Close the element at ``depth`` and all inside it."""
        while len(self.stack) > depth:
            tag, names = self.stack.pop()
            self.places[tag].pop()
            if not self.places[tag]:
                del self.places[tag]
            if tag not in INLINE:
                self.outer.pop()
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
        self.seen = None

    def close(self, tag: str) -> None:
        """Close the innermost ``tag``; an inline one only if no block element was opened inside it."""
        if tag in self.places:
            depth = self.places[tag][-1]
            if tag not in INLINE or not self.outer or self.outer[-1] < depth:
                self.close_from(depth)

    def close_sibling(self, tag: str) -> None:
        """Close the nearest block element if it is another ``tag``."""
        if self.outer and self.stack[self.outer[-1]][0] == tag:
            self.close_from(self.outer[-1])

    def described(self) -> tuple[str, frozenset[str], frozenset[str]]:
        """The nearest block element, all block elements' tags and all names."""
        if self.seen is None:
            self.seen = (self.stack[self.outer[-1]][0] if self.outer else "",
                         frozenset(t for t in self.places if t not in INLINE), frozenset(self.names))
        return self.seen


def leaf_blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in page order, without hidden elements."""
    blocks: list[Block] = []
    around = Ancestors()
    parts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, *around.described(), linked))
        parts.clear()
        linked = 0

    at = 0
    while m := _TAG.search(page, at):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if "a" in around.places:
                linked += m.start() - at
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            around.close(tag)
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag in CLOSED_BY_SIBLING:
                around.close_sibling(tag)
            around.open(tag, frozenset(w for found in _NAMES.findall(m[3]) for w in
                                       re.split(r"[^a-z]+", "".join(found).lower()) if w)
                        if m[3] else frozenset())
    parts.append(page[at:])
    close_block()
    return blocks


# Features that give away the element that marks an article.
MARKS = frozenset(f"{place} {tag}" for place in ("in", "parent") for tag in ("article", "main"))


def markup_labels(blocks: list[Block]) -> list[int] | None:
    """1 for blocks of the page's marked article, 0 for others; null where none is marked."""
    if not any("article" in b.tags or "main" in b.tags for b in blocks):
        return None
    return [int(("article" in b.tags or "main" in b.tags) and not BOILERPLATE & b.tags
                and not BOILERPLATE_NAMES & b.names) for b in blocks]


def features(block: Block) -> list[str]:
    """Ancestor and text features of a block."""
    words, n = block.text.count(" ") + 1, len(block.text)
    return ["bias", f"parent {block.parent}",
            *(f"in {t}" for t in block.tags), *(f"named {w}" for w in block.names),
            *(["boilerplate name"] if BOILERPLATE_NAMES & block.names else []),
            f"words {min(words.bit_length(), 8)}", f"links {4 * block.linked // max(n, 1)}",
            f"sentence {block.text[-1] in '.!?'}", f"copyright {'©' in block.text}"]


class BlockModel:
    """Weights of a two-label linear chain: per feature, and between neighbours."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((2, 2))

    def scores(self, rows: list[list[str]]) -> np.ndarray:
        """Score of each label for each block, from the block's features alone."""
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in row), none) for row in rows])

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], epochs: int = 8,
            rate: float = 0.3) -> BlockModel:
        """Raise the labelled sequences' likelihood by stochastic gradient steps."""
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for rows, labels in pages:
                s, n = self.scores(rows), len(rows)
                ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = s[0]
                for i in range(1, n):
                    ahead[i] = s[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.steps, axis=0)
                for i in range(n - 2, -1, -1):
                    back[i] = np.logaddexp.reduce(self.steps + (s[i + 1] + back[i + 1])[None, :],
                                                  axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                missing = np.eye(2)[labels] - np.exp(ahead + back - total)
                change = np.zeros((2, 2))
                for i in range(1, n):
                    change[labels[i - 1], labels[i]] += 1
                    change -= np.exp(ahead[i - 1][:, None] + self.steps + (s[i] + back[i])[None, :]
                                     - total)
                self.steps += step * change / n
                for row, gap in zip(rows, missing):
                    for f in row:
                        self.weights[f] = self.weights.get(f, 0) + step * gap
        return self

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The most likely label sequence (Viterbi)."""
        if not rows:
            return []
        (aa, ab), (ba, bb) = self.steps.tolist()
        scores, origins = self.scores(rows).tolist(), []
        a, b = scores[0]
        for x, y in scores[1:]:
            origins.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = x + max(a + aa, b + ba), y + max(a + ab, b + bb)
        path = [int(b > a)]
        for origin in reversed(origins):
            path.append(origin[path[-1]])
        return path[::-1]


def train(pages: DataFrame, max_pages: int = 500, max_chars: int = 100_000) -> BlockModel | None:
    """Fit the model to at most ``max_pages`` labelled pages of at most ``max_chars`` characters."""
    short = pages.where(F.length("html") <= max_chars)
    # at most max_pages ids; only their pages leave the scan
    chosen = short.groupBy("page_id").agg(F.xxhash64("page_id").alias("place")).orderBy("place", "page_id").limit(max_pages)
    sample = short.join(F.broadcast(chosen), "page_id").groupBy("place", "page_id").agg(F.min("html").alias("html"))
    labelled = []
    for row in sorted(sample.collect(), key=lambda r: (r["place"], r["page_id"])):
        blocks = leaf_blocks(row["html"])
        labels = markup_labels(blocks)
        if labels is not None:
            # every other page hides the mark, so that pages without it are judged well too
            hidden = MARKS if len(labelled) % 2 else set()
            labelled.append(([[f for f in features(b) if f not in hidden] for b in blocks], labels))
    return BlockModel().fit(labelled) if labelled else None


def extract(pages: DataFrame, model: BlockModel | None) -> DataFrame:
    """Main text of each page (page_id, url, html): its main blocks, parted by blank lines."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch["html"].to_pylist():
                blocks = leaf_blocks(page or "")
                labels = (model.decode([features(b) for b in blocks]) if model
                          else markup_labels(blocks) or [0] * len(blocks))
                texts.append("\n\n".join(b.text for b, main in zip(blocks, labels) if main))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        read, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the corpus."""
    pages = corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract(pages, train(pages))
