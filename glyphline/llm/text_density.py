"""Main content extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, scaled down by its proportion of link text and link tags. Its density sum
is the total of its children's densities, and peaks at the element that contains the article's paragraphs. The minimum
density on the path from that element to the body is the threshold used to filter suspected boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from glyphline.llm.page_tree import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    PROSE,
    Node,
    parse_page,
)
from glyphline.llm.texts import pieces

# Boilerplate markers such as the class "has-sidebar" also appear on article wrappers, so they lower a
# candidate's score instead of excluding it.
_BOILERPLATE_WEIGHT = 0.02


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's main text, mapping ``page_id, url, html`` to ``page_id, url, text`` without a shuffle.

    Character references are decoded, and block boundaries and whitespace collapse to single spaces. Malformed markup
    is repaired roughly as a browser would, at any length or depth. Null, empty or boilerplate-only HTML produces an
    empty string. Null ids, null URLs and duplicate rows pass through; other columns are dropped.
    """
    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(
        _extract_text_batches, pages.withColumnRenamed("html", "text").schema
    )


def main_text(html: str | None) -> str:
    """Extract the main text from one HTML page."""
    nodes = parse_page(html or "")
    measure(nodes)
    densest = _densest_container(nodes)
    path = [densest, *_ancestors(densest)]
    if (
        densest.is_furniture
        and densest.tag not in ("article", "main")
        or _is_link_list(densest)
    ):
        return ""
    threshold = min(node.density for node in path)
    return " ".join(
        " ".join(
            _extract_node_text(part, threshold)
            for part in _article_parts(path, threshold)
        ).split()
    )


def measure(nodes: list[Node]) -> None:
    """Compute the subtree counts, composite density and density sum of every node in place."""
    body = nodes[0]
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag is not None)
        parent.links += node.links + (node.tag == "a")
    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in nodes:
        if node.chars:
            node.density = _composite_density(node, page_link_ratio)
            if node.parent and not node.is_furniture:
                node.parent.density_sum += node.density


def _composite_density(node: Node, page_link_ratio: float) -> float:
    chars = node.chars
    link_chars = node.link_chars
    tags = node.tags or 1
    base = math.log(
        chars / (chars - link_chars or 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / (node.links or 1), base)
    )


def _densest_container(nodes: list[Node]) -> Node:
    weights = {None: 1.0}
    for node in nodes:
        if node.tag:
            weights[node] = weights[node.parent] * (
                _BOILERPLATE_WEIGHT if node.is_furniture else 1
            )
    # Break ties between a wrapper and its only child in favour of the child.
    containers = (
        node
        for node in reversed(nodes)
        if node.tag in CONTAINERS and (node.chars or not node.parent)
    )
    return max(containers, key=lambda node: node.density_sum * weights[node])


def _ancestors(node: Node) -> Iterator[Node]:
    while node := node.parent:
        yield node


def _article_parts(path: list[Node], threshold: float) -> list[Node]:
    """Return the subtrees that make up the article, given the path from the densest container up to the body."""
    densest = path[0]
    if enclosing := [node for node in path if node.tag == "article"]:
        return enclosing[:1]
    if articles := [
        node
        for node in densest.children
        if node.tag in ("article", "main") and not node.is_furniture
    ]:
        if not any(
            node.tag == "p" and node.density >= threshold for node in densest.children
        ):
            return articles
    # An article may be split across similar sibling containers, so include those that meet the threshold.
    container = [
        node for node in path if node.chars == densest.chars and not node.is_furniture
    ][-1]
    if container.parent is None:
        return [densest]
    siblings = container.parent.children
    can_merge = container.kind or container.tag == "section"
    similar = (
        node
        for node in siblings
        if (node.tag, node.kind) == (container.tag, container.kind)
    )
    parts = [
        node
        for node in similar
        if node is container or can_merge and _meets_density_threshold(node, threshold)
    ]
    # The headline often precedes the paragraph container.
    headlines = [
        node
        for node in siblings[: siblings.index(parts[0])]
        if node.tag == "h1" and not node.link_chars
    ]
    has_headline = any(node.tag == "h1" for node in densest.children)
    return ([] if has_headline else headlines[-1:]) + [
        densest if node is container else node for node in parts
    ]


def _meets_density_threshold(node: Node, threshold: float) -> bool:
    return (
        not node.is_furniture
        and not _is_link_list(node)
        and max(node.density, node.density_sum) >= threshold
    )


def _is_link_list(node: Node) -> bool:
    return (
        2 * node.link_chars > node.chars
        and node.tag != "p"
        and node.tag not in HEADINGS
    )


def _extract_node_text(root: Node, threshold: float) -> str:
    """Extract a subtree's text, skipping boilerplate and any suspect blocks below the density threshold.

    A block is suspect if it is mostly links, or if it is a non-prose direct child of the body. Only the headings
    are kept from an article's own header.
    """
    texts, stack = [], root.children[::-1]
    while stack:
        node = stack.pop()
        if node is None:
            texts.append(" ")
        elif node.tag is None:
            texts.append(node.text)
        elif node.tag == "header" and node.parent.tag in ("article", "section"):
            stack += [
                None,
                *(child for child in reversed(node.children) if child.tag in HEADINGS),
            ]
        elif node.tag in BLOCKS:
            texts.append(" ")
            is_container = node.tag in CONTAINERS or node.links > 1
            is_suspect = (
                is_container
                and _is_link_list(node)
                or node.parent.parent is None
                and node.tag not in PROSE
            )
            if not node.is_furniture and not (is_suspect and node.density < threshold):
                stack += [None, *reversed(node.children)]
        elif not node.is_furniture:
            stack += reversed(node.children)
    return "".join(texts)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        texts = pa.array(map(main_text, batch["html"].to_pylist()), batch["html"].type)
        yield batch.drop_columns("html").append_column("text", texts)
