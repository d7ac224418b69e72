"""Parse possibly malformed HTML into a list of nodes in document order."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _word_set(
    "address caption dt figcaption legend p pre summary"
)
CONTAINER_TAGS = _word_set(
    """article aside blockquote body center dd details dialog div dl fieldset figure footer form
    header hgroup li main menu nav ol section table tbody td tfoot th thead tr ul"""
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
LINE_BREAK_TAGS = _word_set("br hr")
VOID_TAGS = LINE_BREAK_TAGS | _word_set(
    "area base col embed img input link meta source track wbr"
)
DOCUMENT_TAGS = _word_set("body head html")
IGNORED_TAGS = _word_set(
    """audio button canvas iframe noframes noscript object script select style svg template textarea
    title video"""
)
BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": _word_set("a"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "li": _word_set("li"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = _word_set(
    """ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion
    foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget"""
)
ARTICLE_KEYWORDS = _word_set("article entry post story")

# Modifier classes such as "has-sidebar" or "tag-ads" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S*"
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element or text node. ``end`` is the exclusive end index of its subtree."""

    tag: str
    parent: int
    end: int
    text: str = ""
    line: int = 0
    in_link: bool = False
    is_link: bool = False
    classes: str = ""
    has_headline: bool = False
    is_hidden: bool = False
    is_furniture: bool = False
    is_main: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.path = [Node("body", -1, 1)], [0]
        self.n_open, self.line = Counter(), 0

    def _close_last(self) -> str:
        node = self.nodes[self.path.pop()]
        node.end = len(self.nodes)
        self.n_open[node.tag] -= 1
        self.line += node.tag in BLOCK_TAGS
        return node.tag

    def _close(self, tag: str) -> None:
        while self.n_open[tag] and self._close_last() != tag:
            pass

    def _describe(self, node: Node, attributes: dict[str, str | None]) -> None:
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = {
            word.lower()
            for word in _NAME_PART_PATTERN.findall(_MODIFIER_PATTERN.sub("", attr_text))
        }
        boilerplate_hints = (
            words & BOILERPLATE_KEYWORDS
            if node.tag in CONTAINER_TAGS or node.tag == "p"
            else set()
        )
        boilerplate_hints |= BOILERPLATE_TAGS & {node.tag}
        if self.n_open["article"] or self.n_open["main"] or words & ARTICLE_KEYWORDS:
            boilerplate_hints -= {"header"}
        node.classes, node.is_furniture = attributes.get("class") or "", bool(
            boilerplate_hints
        )
        node.is_main = "main" in (node.tag, attributes.get("role"))
        node.is_hidden |= "hidden" in attributes
        node.is_hidden |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_TAGS:
            return
        nodes = self.nodes
        if tag in BLOCK_TAGS:
            self._close("p")
        while nodes[self.path[-1]].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close_last()
        self.line += tag in BLOCK_TAGS or tag in LINE_BREAK_TAGS
        node = Node(tag, self.path[-1], len(nodes) + 1, is_hidden=tag in IGNORED_TAGS)
        node.is_link = tag == "a" and "href" in dict(attrs)
        node.in_link = node.is_link or nodes[node.parent].in_link
        if attrs and tag != "a" or tag in BOILERPLATE_TAGS or tag == "main":
            self._describe(node, dict(attrs))
        if tag not in VOID_TAGS:
            self.path.append(len(nodes))
            self.n_open[tag] += 1
        nodes.append(node)

    def handle_endtag(self, tag: str) -> None:
        self.line += tag in BLOCK_TAGS or tag in LINE_BREAK_TAGS
        self._close(tag)

    def handle_data(self, data: str) -> None:
        nodes, parent = self.nodes, self.path[-1]
        nodes.append(
            Node("", parent, len(nodes) + 1, data, self.line, nodes[parent].in_link)
        )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> list[Node]:
        # If the page is truncated inside a tag or comment, close() would emit that markup as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        while self.path:
            self._close_last()
        return self.nodes


def parse_html_nodes(html: str) -> list[Node]:
    """Parse HTML into a pre-order list of nodes. The first node represents the body."""
    builder = _TreeBuilder()
    # Character references with thousands of digits are invalid and exceed Python's int parsing limit.
    html = re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", html)
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    return builder.finish()
