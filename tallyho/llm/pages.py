"""Main text of web pages, by a conditional random field over the blocks of a page.

A page is cut into leaf blocks: runs of text between tags that begin or end a
block. Each block is described by its ancestors' tags and names and by its text. A
linear-chain conditional random field labels the blocks as article or not, and
takes into account that article blocks follow each other. Viterbi decoding gives the
best labels of the whole page.

It is trained on pages that mark their article with ``<article>`` or ``<main>``. In half
of them that mark is hidden from the features, so the field also works without it.
"""

from __future__ import annotations

import html
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read

# Labelled pages that the field is trained on, and places for its features.
MOST_PAGES = 400
PLACES = 4_096
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[/!?a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>",
    re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)(.*)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
# Tags and parts of class names that sites give to what isn't the article.
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
ASIDE_NAMES = re.compile(r"\b(?:ads?|advert\w*|banner|breadcrumbs?|comments?\w*|cookies?|consent|footer|header|menu|nav\w*|newsletter|notices?|popup|promo\w*|"
                         r"related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)\b", re.I)


def blocks(page: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """The page's leaf blocks in order: text, ancestors as ``tag names``, and characters inside links."""
    found, stack, parts, linked = [], [], [], 0

    def end():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, tuple(stack_at), linked))
        parts.clear()
        linked = 0

    at, page = 0, page or ""
    stack_at: list[str] = []
    for token in [*_TOKEN.finditer(page), None]:
        text = page[at:token.start() if token else len(page)]
        if text:
            if not parts:
                stack_at = [s for _, s in stack]
            parts.append(text)
            if any(tag == "a" for tag, _ in stack):
                linked += len(text)
        if token is None:
            break
        at = token.end()
        tag = _TAG.match(token[0])
        if not tag or token[1]:
            continue
        closing, name, rest = tag[1], tag[2].lower(), tag[3]
        if name not in INLINE:
            end()
        if closing:
            places = [i for i, (open_tag, _) in enumerate(stack) if open_tag == name]
            if places:
                del stack[places[-1]:]
        elif name not in VOID:
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(rest)) if "=" in rest else ""
            outer = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
            if name not in INLINE and outer is not None and stack[outer][0] == "p":  # a new block ends an open paragraph
                del stack[outer:]
            stack.append((name, f"{name} {names}".strip()))
    end()
    return found


def _aside(ancestor: str) -> bool:
    tag, _, names = ancestor.partition(" ")
    return tag in ASIDE_TAGS or bool(names and ASIDE_NAMES.search(names.replace("_", "-")))


def features(page_blocks: list[tuple[str, tuple[str, ...], int]], hide_mark: bool = False) -> list[list[int]]:
    """The places of each block's features."""
    out = []
    for text, ancestors, linked in page_blocks:
        names = {f"in {a}" for a in ancestors if not (hide_mark and a.split(" ")[0] in ARTICLE)}
        names |= {f"size {len(text).bit_length()}", f"links {round(4 * linked / max(len(text), linked))}", "any",
                  f"ends {text[-1] in '.!?'}", f"leaf {ancestors[-1].split(' ')[0] if ancestors and not hide_mark else ''}"}
        if any(map(_aside, ancestors)):
            names.add("aside")
        out.append([zlib.crc32(name.encode()) % PLACES for name in sorted(names)])
    return out


class BlockField:
    """A linear-chain conditional random field with two labels; 1 is the article."""

    def __init__(self):
        self.weights = np.zeros((PLACES, 2))
        self.moves = np.zeros((2, 2))

    def _scores(self, rows: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[row].sum(axis=0) for row in rows])

    def fit(self, pages: list[tuple[list[list[int]], list[int]]], rounds: int = 8, rate: float = 0.2, shrink: float = 1e-4) -> "BlockField":
        """Climb the likelihood page by page, with forward and backward sums."""
        for turn in range(rounds):
            step = rate / (1 + turn)
            for rows, labels in pages:
                scores, n = self._scores(rows), len(rows)
                ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = scores[0]
                for i in range(1, n):
                    ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    behind[i] = np.logaddexp(*(self.moves + scores[i + 1] + behind[i + 1]).T)
                whole = np.logaddexp(*ahead[-1])
                wrong = np.eye(2)[labels] - np.exp(ahead + behind - whole)
                change = -shrink * self.moves
                for i in range(1, n):
                    change -= np.exp(ahead[i - 1][:, None] + self.moves + scores[i] + behind[i] - whole)
                    change[labels[i - 1], labels[i]] += 1
                self.moves += step * change / n
                for row, error in zip(rows, wrong):
                    self.weights[row] += step * (error - shrink * self.weights[row])
        return self

    def decode(self, rows: list[list[int]]) -> list[int]:
        """The likeliest labels of a page, by Viterbi."""
        if not rows:
            return []
        (a, b), ((aa, ab), (ba, bb)) = (scores := self._scores(rows).tolist())[0], self.moves.tolist()
        back = []
        for x, y in scores[1:]:
            back.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = x + max(a + aa, b + ba), y + max(a + ab, b + bb)
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def marked_labels(page_blocks: list[tuple[str, tuple[str, ...], int]]) -> list[int]:
    """Labels of a page that marks its article: what lies inside the mark, but in nothing that isn't part of the text."""
    return [int(any(a.split(" ")[0] in ARTICLE for a in ancestors) and not any(map(_aside, ancestors))) for _, ancestors, _ in page_blocks]


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The main text of every page: one row per input row with the id and ``text``.

    White space within a block becomes one space, and blocks are joined by one. A null
    or empty page, and one without article blocks, has the empty text. At most
    ``MOST_PAGES`` marked pages, chosen by a hash, train the field; without any, it takes
    every block for the article that isn't in a place named otherwise. Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    chosen = (rows.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("id").orderBy(F.xxhash64("id"), "id").limit(MOST_PAGES))

    def describe(batches):
        for batch in batches:
            found = [blocks(page) for page in batch["html"]]
            yield pd.DataFrame({"rows": [features(b, hide_mark=i % 2 == 1) for i, b in enumerate(found)], "labels": [marked_labels(b) for b in found]})

    examples = rows.join(F.broadcast(chosen), "id", "left_semi").mapInPandas(describe, "rows array<array<int>>, labels array<int>").collect()
    field = BlockField().fit([(row["rows"], row["labels"]) for row in examples if row["rows"]])
    trained = any(row["rows"] for row in examples)
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches):
        field = shared.value
        for batch in batches:
            texts = []
            for page in batch["html"]:
                found = blocks(page)
                labels = field.decode(features(found)) if trained else [not any(map(_aside, a)) for _, a, _ in found]
                texts.append(" ".join(text for (text, _, _), label in zip(found, labels) if label))
            yield pd.DataFrame({id_column: batch["id"], "text": texts})

    return rows.mapInPandas(extract, f"`{id_column}` long, text string")


def text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    pages = read(spark, base_dir, "pages", "page_id", "url", "html")
    text = extract_text(pages)
    return pages.select("page_id", "url").join(text, "page_id").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
