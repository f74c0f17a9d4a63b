"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

Each node's density is its characters per tag, scaled down by its proportion of links. The node with the highest sum of
child densities is the core of the article. The minimum density on the path from the core to the body is the threshold:
additional article parts must reach it, and link lists inside the article are dropped if they fall below it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from meterline.llm.html_tree import HEADING_TAGS, Node, parse

# Block tags that directly contain prose. None represents a text node directly inside a container.
PROSE_TAGS = HEADING_TAGS | {None, "p", "pre", "blockquote"}
# Weight for the container of the first paragraph after a headline, so long discussion threads don't outscore it.
LEAD_WEIGHT = 4
# Weight for an article element, applied when it is a core candidate with a title or the sibling of another article.
ARTICLE_WEIGHT = 2
# Minimum number of non-link characters for a line to count as a paragraph, regardless of its enclosing element.
PARAGRAPH_CHARS = 160
# An article nested in one of these tags is only a teaser for another page.
PERIPHERAL_TAGS = frozenset({"aside", "footer", "header", "nav"})

# Limit the search depth below each node on the core's path to keep the runtime linear in the page depth.
_MAX_SEARCH_DEPTH = 6


def extract_main_text(html: Column | str) -> Column:
    """Extract the article text from ``html``, one block per line in document order, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Returns an empty
    string if the page is null, empty or has no article. Pages are parsed in full regardless of size or depth, and ties
    between equally dense subtrees are broken by document order.
    """

    def extract_all(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py() or "") for page in pages], pa.string()
        )

    return arrow_udf(extract_all, "string")(make_valid_utf8(html))


def extract_article(page: str) -> str:
    nodes = parse(page)
    _mark_boilerplate(nodes)
    link_ratio = max(nodes[0].n_link_chars, 1) / max(nodes[0].n_chars, 1)
    density = {
        node: 0.0 if node.is_furniture else composite_density(node, link_ratio)
        for node in nodes
    }
    weights = _candidates(nodes)
    core = max(
        weights,
        key=lambda node: weights[node] * sum(density[child] for child in node.children),
    )
    path = list(_outwards(core))
    threshold = min(density[node] for node in path)
    content_nodes = set(_article_parts(path, density, threshold))
    title_path_nodes = set(_title_path(node for node in nodes if not node.is_furniture))
    for node in nodes[1:]:
        is_link_list = (
            node.tag not in PROSE_TAGS
            and 2 * node.n_link_chars > node.n_chars
            and density[node] < threshold
        )
        contains_title = node in title_path_nodes and node.tag != "article"
        if (
            node.parent in content_nodes
            and not node.is_furniture
            and (contains_title or not is_link_list)
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero denominators are treated as 1."""
    if not node.n_chars:
        return 0.0
    chars = node.n_chars
    link_chars = node.n_link_chars
    tags = max(node.n_tags, 1)
    base = math.log(
        chars * link_chars / max(chars - link_chars, 1)
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(node.n_links, 1))
        / math.log(base + 1)
    )


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, except from headline wrappers that exceed all unflagged text in size.

    If the flags would remove all text, an article's title is treated as the headline.
    """
    wrappers: set[Node] = set()
    unflagged_chars = Counter(
        {node: _count_non_link_chars(node) for node in nodes if node.text}
    )
    for node in nodes[:0:-1]:
        if node.tag in ("h1", "main") or node in wrappers:
            wrappers.update([node, node.parent])
        if not node.is_furniture:
            unflagged_chars[node.parent] += unflagged_chars[node]
    if not unflagged_chars[nodes[0]]:
        wrappers.update(_title_path(nodes))
    for node in nodes[1:]:
        is_wrapper = (
            node in wrappers
            and node.tag != "header"
            and _count_non_link_chars(node) > unflagged_chars[nodes[0]]
        )
        node.is_furniture = node.parent.is_furniture or (
            node.is_furniture and not is_wrapper
        )


def _title_path(nodes: Iterable[Node]) -> Iterator[Node]:
    """Return the first h1 or h2 in an article element outside ``PERIPHERAL_TAGS``, followed by its ancestors."""
    article_nodes, peripheral_nodes = set(), set()
    for node in nodes:
        if node.parent in article_nodes or (
            node.tag == "article" and node.parent not in peripheral_nodes
        ):
            article_nodes.add(node)
            if node.tag in ("h1", "h2"):
                return _outwards(node)
        elif node.tag in PERIPHERAL_TAGS or node.parent in peripheral_nodes:
            peripheral_nodes.add(node)
    return iter(())


def _candidates(nodes: list[Node]) -> dict[Node, int]:
    """Map each non-boilerplate container in the body to its weight as a core candidate."""
    content_nodes = [node for node in nodes[1:] if not node.is_furniture]
    article_by_node: dict[Node, Node | None] = {nodes[0]: None}
    for node in content_nodes:
        article_by_node[node] = (
            node if node.tag == "article" else article_by_node[node.parent]
        )
    titled_articles = {
        article_by_node[node] for node in content_nodes if node.tag in ("h1", "h2")
    } - {None}
    weights, awaiting_lead = {nodes[0]: 1}, False
    for node in content_nodes:
        if node.parent in weights and node.tag not in PROSE_TAGS:
            weights[node] = (
                ARTICLE_WEIGHT if article_by_node[node] in titled_articles else 1
            )
        if node.tag == "h1":
            awaiting_lead = True
        elif awaiting_lead and node.parent in weights and _is_paragraph(node):
            weights[node.parent], awaiting_lead = LEAD_WEIGHT, False
    return weights


def _is_paragraph(node: Node) -> bool:
    is_one_line = node.tag is None or (
        node.tag == "div" and len(node.children) == 1 and node.children[0].tag is None
    )
    return not node.is_furniture and (
        node.tag == "p"
        or (is_one_line and _count_non_link_chars(node) >= PARAGRAPH_CHARS)
    )


def _article_parts(
    path: list[Node], density: dict[Node, float], threshold: float
) -> Iterator[Node]:
    """Yield the core or its enclosing article, then sibling headings and continuation blocks along ``path``."""
    if article := next((node for node in path if node.tag == "article"), None):
        path = path[path.index(article) :]
    has_title = _opening_heading(article) is not None
    yield path[0]
    yield from _find_preceding_title(path[0])
    for node, parent in zip(path, path[1:]):
        if node.tag == "main":
            return
        is_preceding = True
        signature = _structure_signature(node)
        # Without a class, skip structural matching for a child of the body or a wrapper around headline and core.
        is_matchable = node.names or (
            parent.parent and (node is path[0] or not _opens_with_headline(node))
        )
        for sibling in parent.children:
            is_preceding &= sibling is not node
            if sibling is node or sibling.is_furniture:
                continue
            is_match = is_matchable and _structure_signature(sibling) == signature
            is_continuation = (
                is_match or (sibling.tag in PROSE_TAGS and parent.parent)
            ) and density[sibling] >= threshold
            if node.tag == sibling.tag == "article":
                # A sibling article with its own class or title may be a teaser, so compare it to this node's density.
                may_be_teaser = sibling.names != node.names or (
                    has_title and _opening_heading(sibling)
                )
                is_continuation = ARTICLE_WEIGHT * density[sibling] >= (
                    density[node] if may_be_teaser else threshold
                )
            if is_continuation or (
                is_preceding and not has_title and _is_headline(sibling)
            ):
                yield sibling


def _structure_signature(node: Node) -> list[str | None]:
    """Return a key for matching article parts: tag and class, plus the tag path to most of a classless div's text."""
    signature = [node.tag, node.names]
    is_classless_div = node.tag == "div" and not node.names
    while is_classless_div and node.children and len(signature) < _MAX_SEARCH_DEPTH:
        node = max(node.children, key=_count_non_link_chars)
        signature.append("p" if node.tag in PROSE_TAGS - {None} else node.tag)
    return signature


def _find_preceding_title(core: Node) -> Iterator[Node]:
    """If the core has no opening heading, yield the heading from its previous sibling, even if it is a link."""
    if core.parent and core.parent.parent and not _opening_heading(core):
        index = core.parent.children.index(core)
        if index and (heading := _opening_heading(core.parent.children[index - 1])):
            if heading.tag == "h1" or heading.parent is core.parent:
                yield heading


def _opening_heading(node: Node | None) -> Node | None:
    for _ in range(_MAX_SEARCH_DEPTH):
        if not node or node.is_furniture:
            break
        if node.tag in HEADING_TAGS:
            return node
        node = next(
            (
                child
                for child in node.children
                if child.n_chars and not child.is_furniture
            ),
            None,
        )
    return None


def _opens_with_headline(node: Node) -> bool:
    heading = _opening_heading(node)
    return heading is not None and heading.tag == "h1"


def _is_headline(node: Node) -> bool:
    is_heading = node.tag == "h1" or (
        node.tag in ("header", "hgroup", *HEADING_TAGS)
        and node.parent.parent is not None
    )
    return is_heading and not node.n_link_chars


def _count_non_link_chars(node: Node) -> int:
    return node.n_chars - node.n_link_chars


def _outwards(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
