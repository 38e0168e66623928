"""Lenient HTML parser that builds a DOM of a page's visible content, with the counts used for text density."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can contain a whole article.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
# Elements treated as part of the surrounding prose, regardless of length.
PROSE = HEADINGS | set("p pre blockquote ul ol dl table figure".split())
# Block-level elements, which separate their text from the surrounding text.
BLOCKS = (
    CONTAINERS
    | PROSE
    | set(
        "address aside br caption dd details dialog dt fieldset figcaption footer form header hgroup hr legend li menu "
        "nav summary tbody tfoot th thead tr".split()
    )
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Start tag -> (open tags it implicitly closes, tags that limit the search scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node:
    """A DOM element, or a text node if ``tag`` is None. Counts cover the node's entire subtree."""

    __slots__ = "tag kind parent children text is_furniture chars link_chars tags links density density_sum".split()

    def __init__(self, tag: str | None, parent: Node | None, text: str = ""):
        self.tag = tag
        self.parent = parent
        self.text = text
        self.kind = None
        self.children: list[Node] = []
        self.is_furniture = False
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = self.density_sum = 0.0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body. Accepts any string, even invalid HTML."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections; treat them as comments, as browsers do.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unseen_from = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if (
            tag in BLOCKS
            and tag != "br"
            and self._depth("p") >= max(self._unseen_from, 1)
        ):
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

        node = Node(tag, self._open[-1])
        attributes = {name: value or "" for name, value in attrs}
        should_skip = (
            tag in _NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        )
        if not (should_skip or self._unseen_from):
            node.kind = attributes.get("class")
            node.is_furniture = (
                tag in _BOILERPLATE_TAGS
                or bool(attributes)
                and _has_boilerplate_attributes(tag, attributes)
            )
            # Treat a nested article as a user comment on the outer one.
            node.is_furniture |= tag == "article" and bool(self._depths[tag])
            self._attach(node)
        if tag not in _VOID_TAGS:
            if should_skip and not self._unseen_from:
                self._unseen_from = len(self._open)
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_from(depth)
        elif tag in BLOCKS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            node = Node(None, self._open[-1], data)
            node.chars = len(data.strip())
            node.link_chars = node.chars if self._depths["a"] else 0
            self._attach(node)

    def _attach(self, node: Node) -> None:
        node.parent.children.append(node)
        self.nodes.append(node)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if none is open."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._unseen_from >= depth:
            self._unseen_from = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_attributes(tag: str, attributes: dict[str, str]) -> bool:
    # A heading's id is usually a slug of its text, so it says nothing about the layout.
    class_and_id = (
        ""
        if tag in HEADINGS
        else f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = map(str.lower, _NAME_WORD.findall(class_and_id))
    return attributes.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)
