"""Extract the main content of a web page using composite text density.

Articles have many characters per tag and little link text. The node with the largest sum of child
densities is the main content node, and the lowest density on its path to the body is the threshold
for including other parts of the page (Sun, Song and Liao, "DOM Based Content Extraction via Text
Density", 2011).

Density alone cannot distinguish an article from a long comment or notice, so semantic markup is
also used: elements marked as boilerplate are excluded, and density sums are weighted higher inside
elements marked as main content and under the headline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column

from forecourt.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Node,
    parse_html_nodes,
)
from forecourt.llm.per_text import map_texts

# Elements that can be part of an article but never its root.
ARTICLE_PART_TAGS = frozenset(
    "blockquote dd dl figure li ol section table tbody tfoot thead tr ul".split()
)
# Elements treated as menus or adverts when their link density is high.
MENU_CANDIDATE_TAGS = frozenset("div dl ol section table ul".split())
MENU_LINK_DENSITY = 0.8
# Density sum multipliers for nodes inside main content markup and nodes with a child heading.
ARTICLE_MARKUP_WEIGHT = 8
HEADING_WEIGHTS = {"h1": 4, "h2": 2}
# Fraction of the article root's density sum that a block with the same tag and classes needs to
# count as a continuation. If they share a class name, meeting the density threshold is enough.
MIN_SUM_FRACTION = 0.5


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregate statistics for a node and its descendants."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    heading_weight: int = 1

    def composite_density(self, page_link_density: float) -> float:
        """Return characters per tag, weighted to penalise link text and link tags."""
        if not (chars := self.chars):
            return 0.0
        non_link_chars = max(chars - self.link_chars, 1)
        link_chars = max(self.link_chars, 1)
        tags = max(self.tags, 1)
        links = max(self.links, 1)
        base = math.log(
            chars / non_link_chars * link_chars + page_link_density * chars + math.e
        )
        return chars / tags * math.log(chars / link_chars * tags / links, base)


def _hide_boilerplate(nodes: list[Node]) -> None:
    """Mark boilerplate nodes as hidden, unless they wrap the article."""
    char_counts = [len(node.text.strip()) for node in nodes]
    has_article = [False] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        node.has_headline |= node.tag == "h1"
        has_article[idx] |= node.is_main or node.tag == "article" and node.has_headline
        if not node.is_hidden:
            char_counts[node.parent] += char_counts[idx]
            nodes[node.parent].has_headline |= node.has_headline
            has_article[node.parent] |= has_article[idx]
    for idx, node in enumerate(nodes):
        if node.is_furniture and not has_article[idx]:
            may_wrap = not has_article[0] and (
                node.tag == "form" or node.tag not in BOILERPLATE_TAGS
            )
            node.is_hidden |= not (
                may_wrap and node.has_headline and 2 * char_counts[idx] > char_counts[0]
            )


class _ArticleExtractor:
    def __init__(self, html: str):
        self.nodes = nodes = parse_html_nodes(html)
        _hide_boilerplate(nodes)
        self.counts = node_stats = {idx: _SubtreeStats() for idx in self.walk(0)}
        bottom_up = [
            (nodes[idx], node_stats[idx]) for idx in reversed(node_stats) if idx
        ]
        for node, stats in bottom_up:
            if node.text:
                stats.chars = len(node.text.strip())
                stats.link_chars = stats.chars * node.in_link
            parent_stats = node_stats[node.parent]
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + bool(node.tag)
            parent_stats.links += stats.links + node.is_link
        page_link_density = node_stats[0].link_chars / max(node_stats[0].chars, 1)
        for stats in node_stats.values():
            stats.density = stats.composite_density(page_link_density)
        for node, stats in bottom_up:
            parent_stats = node_stats[node.parent]
            parent_stats.density_sum += stats.density
            if node.tag in HEADING_WEIGHTS and stats.chars > stats.link_chars:
                parent_stats.heading_weight = max(
                    parent_stats.heading_weight, HEADING_WEIGHTS[node.tag]
                )

    def walk(
        self, root: int, skip: Callable[[int], bool] | None = None
    ) -> Iterator[int]:
        """Yield a subtree's node indices in document order, pruning hidden and skipped branches."""
        idx, end = root, self.nodes[root].end
        while idx < end:
            if self.nodes[idx].is_hidden or skip and skip(idx):
                idx = self.nodes[idx].end
            else:
                yield idx
                idx += 1

    def path_from(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def heart(self) -> int:
        """Return the main content node: the first container with the largest weighted density sum.

        If an element marked as main content contains the headline, nodes outside it are excluded.
        """
        best = (False, 0.0, 0)
        content_end = 0
        has_headline = False
        for idx, stats in self.counts.items():
            node = self.nodes[idx]
            if node.tag not in CONTAINER_TAGS or stats.chars == stats.link_chars:
                continue
            if idx >= content_end and (node.is_main or node.tag == "article"):
                content_end = node.end
                has_headline = node.has_headline
            n_markup_signals = (idx < content_end) + (
                node.tag == "article" and node.has_headline
            )
            weight = stats.heading_weight * ARTICLE_MARKUP_WEIGHT**n_markup_signals
            best = max(
                best,
                (idx < content_end and has_headline, weight * stats.density_sum, -idx),
            )
        return -best[-1]

    def is_menu(self, idx: int) -> bool:
        stats = self.counts[idx]
        return (
            stats.link_chars > MENU_LINK_DENSITY * stats.chars
            and self.nodes[idx].tag in MENU_CANDIDATE_TAGS
        )

    def is_running_text(self, root: int) -> bool:
        """Return whether most text is outside child containers, unlike a comment or teaser list."""
        children = (idx for idx in self.walk(root) if self.nodes[idx].parent == root)
        container_chars = sum(
            self.counts[idx].chars
            for idx in children
            if self.nodes[idx].tag in CONTAINER_TAGS
        )
        return 2 * container_chars < self.counts[root].chars

    def article_parts(self) -> list[int]:
        """Return the root indices of the subtrees that make up the article, in document order."""
        nodes, node_stats = self.nodes, self.counts
        path = self.path_from(self.heart())
        threshold = min(node_stats[idx].density for idx in path)
        articles = (idx for idx in path if nodes[idx].tag == "article")
        article_root = next(articles, None) or next(
            idx for idx in path if nodes[idx].tag not in ARTICLE_PART_TAGS
        )
        style = nodes[article_root].tag, nodes[article_root].classes
        min_density_sum = (
            0
            if nodes[article_root].classes
            else MIN_SUM_FRACTION * node_stats[article_root].density_sum
        )

        def is_continuation(idx: int) -> bool:
            is_dense = (
                node_stats[idx].density >= threshold
                and node_stats[idx].density_sum >= min_density_sum
            )
            matches_style = (nodes[idx].tag, nodes[idx].classes) == style and nodes[
                idx
            ].tag != "article"
            return is_dense and matches_style and self.is_running_text(idx)

        ancestors = set(path[path.index(article_root) + 1 :])
        candidates = [
            idx
            for idx in node_stats
            if nodes[idx].parent in ancestors and idx not in ancestors
        ]
        candidates = [
            idx
            for idx in candidates
            if nodes[idx].tag in BLOCK_TAGS and node_stats[idx].chars
        ]
        parts = sorted({article_root, *filter(is_continuation, candidates)})
        headline = [idx for idx in candidates if idx < parts[0]][-1:]
        if nodes[parts[0]].has_headline or not all(
            nodes[idx].tag in HEADING_TAGS for idx in headline
        ):
            return parts
        return headline + parts


def extract_main_text(html: str) -> str:
    extractor = _ArticleExtractor(html)
    nodes = (
        extractor.nodes[idx]
        for root in extractor.article_parts()
        for idx in extractor.walk(root, extractor.is_menu)
    )
    blocks = groupby((node for node in nodes if node.text), key=lambda node: node.line)
    lines = (
        " ".join("".join(node.text for node in block).split()) for _, block in blocks
    )
    return "\n".join(line for line in lines if line)


def main_text(html: Column | str) -> Column:
    """Extract article text, removing markup, menus, adverts, notices, forms and reader comments.

    Character references are decoded. Each block becomes one trimmed line with whitespace collapsed
    to single spaces. Malformed or truncated HTML is parsed on a best-effort basis, at any nesting
    depth. A null page, or one without an article, returns an empty string. On a density tie, the
    first node is chosen as the main content node. Pages are processed without truncation and
    independently of other rows and columns.
    """
    return map_texts(lambda: extract_main_text, html, "string")
