"""Parse a web page into an outline: the tree of block elements that contain visible text.

Elements that the markup identifies as boilerplate, such as menus, ads, forms and comments, are
removed. They often vary from page to page, so comparing pages would not detect them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s>])[^>]*>(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keep at most eight digits: that already exceeds the Unicode range, and int() rejects thousands.
DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Any number of adjacent siblings with these tags and the same label merge into one text leaf.
PROSE_TAGS = frozenset("#text p li dt dd pre blockquote".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = (
    HEADINGS
    | PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        """address article caption center details div dl fieldset figcaption figure hgroup main ol
    section summary table tbody td tfoot th thead tr ul""".split()
    )
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | COMMENT_WORDS
    | frozenset(
        """aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog
    foot footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    related share side sidebar social subscribe widget""".split()
    )
)

# Elements nested deeper than this only separate blocks, as in browsers. Their text is preserved.
MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element with `children`, or a leaf with text `blocks`. `label` starts with the tag."""

    label: str
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)
    furniture: bool = False

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def leaves(self) -> list[Node]:
        return [node for node in self.walk() if node.blocks]

    def prose_chars(self) -> int:
        """Count the characters in this subtree, excluding link text."""
        return sum(
            max(sum(map(len, leaf.blocks)) - leaf.link_chars, 0)
            for leaf in self.leaves()
        )

    def adopt(self, child: Node) -> None:
        last = self.children[-1] if self.children else None
        is_prose_leaf = child.blocks and child.tag in PROSE_TAGS
        if is_prose_leaf and last and last.blocks and last.label == child.label:
            last.blocks += child.blocks
            last.link_chars += child.link_chars
        else:
            self.children.append(child)

    def to_lists(self) -> list:
        return [
            self.label,
            self.blocks,
            self.link_chars,
            [c.to_lists() for c in self.children],
        ]

    @classmethod
    def from_lists(cls, serialized: list) -> Node:
        return cls(*serialized[:3], [cls.from_lists(child) for child in serialized[3]])


def parse_outline(markup: str) -> tuple[str, Node]:
    """Return a page's title and outline. Accepts any string, including malformed HTML."""
    builder, offset = _OutlineBuilder(), 0
    for token in MARKUP_PATTERN.finditer(markup):
        builder.text(markup[offset : token.start()])
        offset = token.end()
        if token["raw"] and token["raw"].lower() == "title":
            builder.title = builder.title or token["content"]
        elif token["end"]:
            builder.end(token["tag"].lower())
        elif token["tag"]:
            builder.start(token["tag"].lower(), token["rest"])
    builder.text(markup[offset:])
    root = builder.finish()
    return builder.title, _remove_boilerplate(root, root.prose_chars())


class _OutlineBuilder:
    def __init__(self) -> None:
        self.title = ""
        # Stack of open elements as (tag, node). The node is None for hidden or ignored elements.
        self._open: list[tuple[str, Node | None]] = [("", Node("body"))]
        self._too_deep: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def text(self, raw: str) -> None:
        if raw and self._open[-1][1]:
            decoded = (
                html.unescape(DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(decoded)
            self._link_chars += self._in_link and len(decoded.strip())
            self._after_break &= decoded.isspace()

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        is_self_closing = tag in IGNORED_TAGS and raw_attrs.endswith("/")
        if tag in VOID_TAGS or is_self_closing or tag in ("html", "body"):
            return
        self._in_link |= tag == "a"
        attr_tokens, is_hidden = _parse_attributes(raw_attrs)
        if tag in BLOCK_TAGS:
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            self._end_block()
            self._push(tag, None if is_hidden else _build_element(tag, attr_tokens))
        elif (
            is_hidden
            or tag in IGNORED_TAGS
            or attr_tokens & ADVERT_WORDS
            or not self._open[-1][1]
        ):
            self._push(tag, None)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._too_deep[tag]:
            self._too_deep[tag] -= 1
        elif any(tag == open_tag for open_tag, _ in self._open):
            while self._close() != tag:
                pass
        if tag in BLOCK_TAGS:
            self._in_link = False
            self._end_block()

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        return self._open[0][1]

    def _push(self, tag: str, node: Node | None) -> None:
        parent = self._open[-1][1]
        if len(self._open) < MAX_DEPTH or (parent and not node):
            self._open.append((tag, parent and node))
        else:
            self._too_deep[tag] += 1

    def _end_block(self) -> None:
        if parent := self._open[-1][1]:
            if block := " ".join("".join(self._pieces).split()):
                parent.adopt(Node("#text", [block], self._link_chars))
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close(self) -> str:
        self._end_block()
        tag, node = self._open.pop()
        if node and node.children:
            first = node.children[0]
            is_text_only = (
                len(node.children) == 1
                and first.tag == "#text"
                and node.tag != "article"
            )
            if is_text_only and (tag in PROSE_TAGS or len(first.blocks) == 1):
                node.blocks, node.link_chars, node.children = (
                    first.blocks,
                    first.link_chars,
                    [],
                )
            self._open[-1][1].adopt(node)
        return tag


def _parse_attributes(raw_attrs: str) -> tuple[set[str], bool]:
    """Return the identifying words and numbers in a tag's attributes, and whether it is hidden."""
    if not raw_attrs:
        return set(), False
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return {
        *re.findall("[a-z]+", identifiers),
        *re.findall("[0-9]+", attrs.get("class", "")),
    }, is_hidden


def _build_element(tag: str, attr_tokens: set[str]) -> Node:
    effective_tag = "article" if "articlebody" in attr_tokens else tag
    # Classes often describe topics on <article> and layout on <main>, so fewer keywords apply.
    keywords_by_tag = {
        "h1": set(),
        "main": set(),
        "article": ADVERT_WORDS | COMMENT_WORDS,
    }
    is_boilerplate = tag in BOILERPLATE_TAGS or bool(
        attr_tokens & keywords_by_tag.get(effective_tag, BOILERPLATE_WORDS)
    )
    return Node(
        " ".join([effective_tag, *sorted(attr_tokens)]), furniture=is_boilerplate
    )


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Detect a mislabeled or unclosed element wrapping the article, such as a page-wide form."""
    subtree_tags = {descendant.tag for descendant in node.walk()}
    is_secondary = node.tag == "aside" or COMMENT_WORDS.intersection(node.label.split())
    is_likely_article = ("h1" in subtree_tags and node.tag != "header") or (
        "article" in subtree_tags and not is_secondary
    )
    return "main" in subtree_tags or (
        is_likely_article and 2 * node.prose_chars() > page_chars
    )


def _remove_boilerplate(node: Node, page_chars: int, in_article: bool = False) -> Node:
    pruned = Node(node.label, node.blocks, node.link_chars)
    in_article |= node.tag in ("article", "main")
    for child in node.children:
        if not child.furniture or _wraps_article(child, page_chars):
            subtrees = [_remove_boilerplate(child, page_chars, in_article)]
        elif "header" in child.label.split() and (in_article or node.tag != "body"):
            subtrees = [leaf for leaf in child.leaves() if leaf.tag in HEADINGS]
        else:
            subtrees = []
        for subtree in subtrees:
            if subtree.blocks or subtree.children:
                pruned.adopt(subtree)
    return pruned
