"""The main text of web pages, chosen by boosted trees over the nodes of the page.

Every node is described by its tag, the words in its attributes, the density of text, links
and elements below it, its depth and how it compares with its siblings. Trees trained on
made-up page layouts give each node the odds of holding main text. A node can only be kept
with its parent, so the choice is made for the whole tree at once: the kept nodes are the
connected part from the root with the greatest sum of log-odds.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.boosting import BoostedTrees, fit_trees
from iolens.llm.page_layouts import labelled_pages
from iolens.llm.page_tree import TEXT, Node, read_page

_TAGS = ("article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "p", "ul", "li", "table", "blockquote", "pre", "figure", TEXT)
_PAGES_AT_ONCE = 100
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def node_features(nodes: list[Node], odds: dict[str, float]) -> np.ndarray:
    """One row per node. odds gives known words in tags and attributes their log-odds of main text."""
    n = len(nodes)
    chars, links, elements, ends, blocks = (np.zeros(n) for _ in range(5))
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if node.tag == TEXT:
            chars[i], links[i], blocks[i] = len(node.text), node.link_chars, 1
            ends[i] = node.text.count(". ") + node.text.endswith((".", "!", "?"))
        elements[i] += 1
        if node.parent >= 0:
            for total in (chars, links, elements, ends, blocks):
                total[node.parent] += total[i]
    marked = any(node.tag in ("article", "main") for node in nodes)
    named = max((odds.get(word, 0.0) for node in nodes for word in node.words), default=0.0)
    rows = np.zeros((n, len(_TAGS) + 18))
    lowest, inherited = np.zeros(n), np.zeros(n)
    for i, node in enumerate(nodes):
        own = [odds.get(word, 0.0) for word in node.words] or [0.0]
        p = max(node.parent, 0)
        siblings = nodes[p].children if node.parent >= 0 else [0]
        lowest[i] = min(lowest[p], *own) if i else 0.0
        inherited[i] = own[0] if any(own) else inherited[p] if i else 0.0
        if node.tag in _TAGS:
            rows[i, _TAGS.index(node.tag)] = 1
        rows[i, len(_TAGS) :] = (
            node.tag in _HEADINGS,
            min(own),
            max(own),
            lowest[i],
            inherited[i],
            rows[p, 0] or rows[p, 1] or rows[p, -1],  # inside article or main
            math.log1p(chars[i]),
            links[i] / max(1.0, chars[i]),
            elements[i] / (1 + chars[i]),
            ends[i] / max(1.0, blocks[i]),
            node.depth,
            len(siblings),
            chars[i] / max(1.0, chars[p]),
            chars[i] / max(1.0, chars[0]),
            math.log1p(blocks[i]),
            marked,  # the page says where its article is
            named,
            0.0,
        )
        rows[i, -1] = rows[i, 0] or rows[i, 1] or (i and rows[p, -1])
    return rows


def kept_nodes(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the greatest total of log-odds where no node is kept without its parent."""
    best = log_odds.astype(float).copy()
    for i in range(len(nodes) - 1, 0, -1):
        best[nodes[i].parent] += max(0.0, best[i])
    kept = np.zeros(len(nodes), dtype=bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and best[i] > 0
    return kept


@dataclass
class PageModel:
    """The trees and the log-odds of attribute words."""

    trees: BoostedTrees
    odds: dict[str, float]

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of every page: its kept text blocks, two line ends apart."""
        trees = [read_page(html) for html in pages]
        if not trees:
            return []
        log_odds = self.trees.log_odds(np.vstack([node_features(nodes, self.odds) for nodes in trees]))
        texts, at = [], 0
        for nodes in trees:
            kept = kept_nodes(nodes, log_odds[at : at + len(nodes)])
            texts.append("\n\n".join(node.text for node, own in zip(nodes, kept) if own and node.tag == TEXT))
            at += len(nodes)
        return texts


@functools.cache
def train_page_model(pages: int = 800, seed: int = 7) -> PageModel:
    """Fit on made-up pages, whose main text is known; the same arguments give the same model."""
    read = [(read_page(html), main) for html, main in labelled_pages(pages, seed)]
    labels = []
    for nodes, main in read:
        own = np.array([node.tag == TEXT and node.text in main for node in nodes])
        for i in range(len(nodes) - 1, 0, -1):
            own[nodes[i].parent] |= own[i]
        labels.append(own)
    seen, main = Counter(), Counter()
    for (nodes, _), own in zip(read, labels):
        for node, label in zip(nodes, own):
            for word in set(node.words):
                seen[word] += 1
                main[word] += label
    odds = {w: math.log((main[w] + 0.5) / (n - main[w] + 0.5)) for w, n in seen.items() if n >= 5}
    x = np.vstack([node_features(nodes, odds) for nodes, _ in read])
    return PageModel(fit_trees(x, np.concatenate(labels).astype(float)), odds)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """pages (page_id, url, html) as page_id, url, text and n_chars, one row each.

    White space inside a block becomes one blank. A null or empty page, or one without main
    text, has an empty text. Other columns are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train_page_model())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages_at_once = range(0, len(batch), _PAGES_AT_ONCE)
            texts = [t for at in pages_at_once for t in shared.value.texts(batch["html"].iloc[at : at + _PAGES_AT_ONCE].tolist())]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return own.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
