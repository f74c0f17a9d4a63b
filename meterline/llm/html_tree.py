"""A lenient HTML parser that builds a tree of block elements in linear time, without recursion."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new line of text. All others are treated as inline formatting.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag, plus the document-level wrappers html, head and body.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo recommended related replies reply search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords that can also appear in a section title, such as "Related work" or "Side effects".
AMBIGUOUS_ID_WORDS = frozenset(
    "alert banner consent cookie cookies copyright dialog foot menu modal navigation recommended related search "
    "sharing side social widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier names such as has-sidebar describe an element's state or context, not its role.
_STATE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{32,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a line of text if ``tag`` is None. Counts are aggregated over the node's subtree."""

    tag: str | None
    parent: Node | None
    names: str = ""
    is_furniture: bool = False
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    n_tags: int = 0
    n_links: int = 0
    children: list[Node] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body. Unclosed and unmatched tags are repaired."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_line()
    for node in builder.nodes[:0:-1]:
        node.parent.n_chars += node.n_chars
        node.parent.n_link_chars += node.n_link_chars
        node.parent.n_links += node.n_links
        node.parent.n_tags += node.n_tags + (node.tag is not None)
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.block = Node("body", None)
        self.nodes = [self.block]
        self.in_link = self.is_muted = False
        # The tag of each open element, and the parser state to restore when it closes.
        self.stack: list[tuple[str, Node, bool, bool]] = []
        self.n_open: Counter[str] = Counter()
        self.line: list[str] = []
        self.n_link_chars = self.n_links = 0
        # Blocks flagged as boilerplate by id alone, with the id's words, pending a check of their first line of text.
        self.in_doubt: list[tuple[Node, list[str]]] = []

    def add_text(self, raw_text: str) -> None:
        if not self.is_muted:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.line.append(text)
            if self.in_link:
                self.n_link_chars += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            counts = (
                len(text),
                min(self.n_link_chars, len(text)),
                self.n_links,
                self.n_links,
            )
            self._append(Node(None, self.block, "", False, text, *counts))
            self._clear_anchors(text)
        self.line, self.n_link_chars, self.n_links = [], 0, 0

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in ("br", "hr"):
            self.end_line()
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        in_article = self.n_open["article"] + self.n_open["main"] > 0
        is_boilerplate = _is_boilerplate(tag, attributes, in_article)
        may_be_anchor = is_boilerplate and _may_be_anchor(tag, attributes, in_article)
        if tag in BLOCK_TAGS:
            self.end_line()
            while self.block.tag == "p" or self.block.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.block.tag)
        self.stack.append((tag, self.block, self.in_link, self.is_muted))
        self.n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self.block = self._append(
                Node(tag, self.block, attributes.get("class", ""), is_boilerplate)
            )
            if may_be_anchor:
                self.in_doubt.append((self.block, _split_identifier(attributes["id"])))
        elif is_boilerplate:
            # In a code block, a class such as "comment" is only used for syntax highlighting.
            is_content = (
                self.n_open["pre"]
                or self.n_open["code"]
                or (may_be_anchor and self.block.tag in HEADING_TAGS)
            )
            self.is_muted |= not is_content or _is_non_content(tag, attributes)
        elif tag == "a" and "href" in attributes:
            self.in_link = True
            self.n_links += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        elif (
            self.stack
            and self.stack[-1][1] is not self.block
            and tag != "a"
            and not self.is_muted
        ):
            return
        target_count = self.n_open[tag] - 1
        while self.n_open[tag] > target_count >= 0:
            closed_tag, block, self.in_link, self.is_muted = self.stack.pop()
            self.n_open[closed_tag] -= 1
            if block is not self.block:
                self.end_line()
                self.block = block

    def _clear_anchors(self, first_line: str) -> None:
        """Unflag pending blocks whose id matches their heading, since that id is a link anchor, not a layout hint."""
        if self.in_doubt and self.block.tag in HEADING_TAGS:
            heading_words = _split_identifier(first_line)
            for node, id_words in self.in_doubt:
                node.is_furniture = id_words != heading_words
        self.in_doubt.clear()

    def _append(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether an element is boilerplate. Headers count as boilerplate unless they belong to the article."""
    if not attributes:
        return tag in BOILERPLATE_TAGS or (tag == "header" and not in_article)
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = set(_split_identifier(_STATE_NAME.sub("", names)))
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_article
        and words.isdisjoint(ARTICLE_WORDS)
    )
    return (
        is_page_header
        or _is_non_content(tag, attributes)
        or not words.isdisjoint(BOILERPLATE_WORDS)
    )


def _is_non_content(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )


def _may_be_anchor(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the id is the element's only boilerplate signal and could also be a section anchor."""
    words = set(_split_identifier(attributes.get("id", "")))
    hints = words & BOILERPLATE_WORDS
    return (
        hints < words
        and hints <= AMBIGUOUS_ID_WORDS
        and not _is_boilerplate(tag, attributes | {"id": ""}, in_article)
    )


def _split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
