"""Wrapper induction: infer a site's template by aligning the outlines of its pages.

Pages are merged incrementally into a tree of slots using simple tree matching (Yang, "Identifying
Syntactic Differences Between Two Programs", 1991). A slot with the same text on most of the site's
pages is boilerplate. The element whose slots contain most of the variable prose is the main content.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from math import sqrt
from operator import itemgetter
from statistics import fmean
from typing import NamedTuple

from feedweir.llm.page_outline import HEADINGS, PROSE_TAGS, Node

# Exhaustive matching costs the product of the two tree sizes. Above this threshold, children are
# first paired in chunks of PIECE_SIBLINGS, and each pair is then matched down to its leaves.
EXHAUSTIVE_PAIRS, PIECE_SIBLINGS = 300 * 300, 32

# Minimum number of pages sharing a layout needed to detect its boilerplate on a multi-layout site.
MIN_REPEAT_PAGES = 4

# Score multipliers for elements within <article> or <main>, and for elements with a headline.
MARKED_FACTOR, HEADLINE_FACTOR = 4, 3

# Elements that can be part of an article but are never its container.
ARTICLE_CONTENT_TAGS = frozenset("blockquote dl figure li ol table tbody tr ul".split())

# A list or container is treated as a menu if more than this fraction of its characters is link text.
MENU_LINK_DENSITY = 0.7

Path = tuple[Node, ...]


@dataclass(eq=False)
class TemplateSlot:
    """A template node, with counts of its observed texts and its shares of the pages' variable prose."""

    tag: str
    label: str
    children: list[TemplateSlot] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    shares: list[float] = field(default_factory=list)


AlignedPair = tuple[Node, TemplateSlot]
Matching = tuple[int, tuple[AlignedPair, ...]]


class RepeatStats(NamedTuple):
    """The number of `pages`, out of `site_pages`, that have a given text at the same position.

    A text is `unrivalled` if it mostly occurs at positions where several pages have it and no page
    has a different text.
    """

    pages: int = 0
    site_pages: int = 0
    unrivalled: bool = False


def extract_main_texts(
    pages: list[tuple[str, Node]], repeats: Mapping[Node, RepeatStats] | None = None
) -> list[str]:
    """Extract the main text of each (title, outline) page using the pages' shared template.

    If the pages are a subset of their site, `repeats` provides site-wide counts for their leaves.
    """
    roots = [root for _, root in pages]
    template = SiteTemplate(repeats or {})
    seen_contents = []
    for (title, _), root in zip(pages, roots):
        content = PageContent.of(title, root)
        is_new = not any(content.is_version_of(other) for other in seen_contents)
        template.align(root, counts=is_new)
        seen_contents.append(content)
    for root in roots:
        template.weigh(root)
    return ["\n\n".join(template.content(root)) for root in roots]


class SiteTemplate:
    """A template inferred from pages. Call `align` on all of them, then `weigh`, then `content`."""

    def __init__(self, repeats: Mapping[Node, RepeatStats]) -> None:
        self._repeats = repeats
        self._root = TemplateSlot("body", "body")
        self._slots: dict[Node, TemplateSlot] = {}
        self._shares: dict[Node, float] = {}
        self._pages = 0

    def align(self, root: Node, counts: bool) -> None:
        """Assign every node a slot. The page adds to boilerplate counts only if `counts` is true."""
        self._slots.update(_pairs(self._root, root))
        self._pages += counts
        for node in root.walk():
            slot, position = self._slots[node], 0
            slot.texts[tuple(node.blocks)] += counts
            for child in node.children:
                if child not in self._slots:
                    self._slots[child] = TemplateSlot(child.tag, child.label)
                    slot.children.insert(position, self._slots[child])
                position = slot.children.index(self._slots[child], position) + 1

    def weigh(self, root: Node) -> None:
        """Record each variable leaf's share of the page's prose, weighted by inverse page frequency."""
        variable_leaves = filter(self._varies, root.leaves())
        prose = {
            leaf: leaf.prose_chars() / max(self._seen(leaf), 1)
            for leaf in variable_leaves
        }
        total = sum(prose.values()) or 1
        for leaf, chars in prose.items():
            self._shares[leaf] = chars / total
            self._slots[leaf].shares.append(chars / total)

    def content(self, root: Node) -> list[str]:
        """Return the content element's variable blocks, prepending its headline if that is outside it."""
        parts = self._article(max(_iter_paths((root,)), key=self._content_score))
        content_leaves = [leaf for part in parts for leaf in part.leaves()]
        retained = [
            leaf for leaf in content_leaves if self._varies(leaf) and not _is_menu(leaf)
        ]
        if retained and not any(leaf.tag == "h1" for leaf in retained):
            leaves = root.leaves()
            preceding = list(
                filter(self._varies, leaves[: leaves.index(content_leaves[0])])
            )
            adjacent_headings = [
                leaf for leaf in preceding[-1:] if leaf.tag in HEADINGS
            ]
            retained += [leaf for leaf in preceding if leaf.tag == "h1"][
                -1:
            ] + adjacent_headings
        # Keep an <article> element's headline even if it is repeated on all the other pages.
        articles = [node for node in root.walk() if node.tag == "article"]
        headlines = {
            leaf for node in articles for leaf in node.children if leaf.tag == "h1"
        }
        selected = {*retained, *headlines.intersection(content_leaves)}
        return [
            block for leaf in root.leaves() if leaf in selected for block in leaf.blocks
        ]

    def _seen(self, leaf: Node) -> int:
        slot_count = self._slots[leaf].texts[tuple(leaf.blocks)]
        return max(slot_count, self._repeats.get(leaf, RepeatStats()).pages)

    def _varies(self, leaf: Node) -> bool:
        """Return False for boilerplate: most pages have this text here, or several do and none differs."""
        page_count = self._seen(leaf)
        texts = self._slots[leaf].texts
        slot_count = texts[tuple(leaf.blocks)]
        stats = self._repeats.get(leaf, RepeatStats())
        on_most_pages = page_count > max(self._pages / 2, stats.site_pages / 2, 1)
        is_constant = MIN_REPEAT_PAGES <= slot_count == texts.total() - texts[()]
        # A slot is representative of the site only if it covers most pages that have the text.
        return not (
            on_most_pages
            or stats.unrivalled
            or (is_constant and 2 * slot_count > page_count)
        )

    def _content_score(self, path: Path) -> float:
        leaves = [
            leaf for leaf in path[-1].children if leaf.blocks and self._varies(leaf)
        ]
        # Score each leaf by the geometric mean of its share of this page and its slot's mean share.
        score = sum(
            sqrt(self._shares[leaf] * fmean(self._slots[leaf].shares))
            for leaf in leaves
        )
        if any(node.tag in ("article", "main") for node in path):
            score *= MARKED_FACTOR
        return score * (
            HEADLINE_FACTOR if any(leaf.tag == "h1" for leaf in leaves[:-1]) else 1
        )

    def _article(self, path: Path) -> list[Node]:
        """Return the child nodes of the article at or enclosing the last node of `path`."""
        if articles := [node for node in path if node.tag == "article"]:
            return articles[0].children
        while len(path) > 1 and (
            path[-1].tag in ARTICLE_CONTENT_TAGS or self._is_section(*path[-2:])
        ):
            path = path[:-1]
        # Without <article>, stop at the last prose element, unless the paragraphs are generic containers.
        parts = path[-1].children
        end = max(
            (
                position
                for position, part in enumerate(parts, 1)
                if _is_prose_content(part)
            ),
            default=0,
        )
        trailing_leaves = [part for part in parts[end:] if part.blocks]
        return (
            parts
            if self._prose(*trailing_leaves) >= self._prose(*parts[:end])
            else parts[:end]
        )

    def _prose(self, *nodes: Node) -> float:
        return sum(
            self._shares.get(leaf, 0) for node in nodes for leaf in node.leaves()
        )

    def _is_section(self, parent: Node, node: Node) -> bool:
        """Return True if `node` has no headline and the prose is split between it and similar siblings."""
        if node.tag == "td" or any(leaf.tag == "h1" for leaf in node.leaves()):
            return False
        similar = [
            other for other in parent.children if other.label in (node.label, "p")
        ]
        sibling_share = self._prose(
            *(
                other
                for other in similar
                if other is not node and _is_prose_content(other)
            )
        )
        has_heading = any(child.tag in HEADINGS for child in parent.children)
        return sibling_share > (0 if has_heading else self._prose(node) / 2)


@dataclass(frozen=True)
class PageContent:
    """Page text used to deduplicate article versions, which would otherwise look like boilerplate."""

    names: tuple[str, ...]
    blocks: frozenset[str]

    @classmethod
    def of(cls, title: str, root: Node) -> PageContent:
        blocks = [
            (leaf.tag == "h1", block) for leaf in root.leaves() for block in leaf.blocks
        ]
        titles = (title, *(block for is_headline, block in blocks if is_headline))
        return cls(
            titles, frozenset(block for is_headline, block in blocks if not is_headline)
        )

    def is_version_of(self, other: PageContent) -> bool:
        if (
            self.blocks == other.blocks
            or self.names != other.names
            or not any(self.names)
        ):
            return self.blocks == other.blocks
        return 2 * sum(map(len, self.blocks & other.blocks)) > sum(
            map(len, self.blocks)
        )


def _pairs(template: TemplateSlot, root: Node) -> Iterator[AlignedPair]:
    """Yield the (node, slot) pairs that align a page of any size with the template."""
    sizes = _subtree_sizes(template) | _subtree_sizes(root)
    stack = [(root, template)]
    while stack:
        node, slot = stack.pop()
        if sizes[slot] * sizes[node] <= EXHAUSTIVE_PAIRS:
            yield from _match_trees(slot, node)[1]
        else:
            yield node, slot
            stack += _pair_siblings(slot.children, node.children)


def _match_trees(slot: TemplateSlot, node: Node) -> Matching:
    """Simple tree matching: find the maximum matching that preserves tags, parents and sibling order.

    Returns the score and the matched pairs. A pair scores higher if its labels also match, and if
    the node's text has already been observed in the slot.
    """
    score, pairs = _align_sequences(slot.children, node.children, _match_trees)
    is_known_text = bool(node.blocks) and tuple(node.blocks) in slot.texts
    return score + 1 + 2 * (slot.label == node.label) + is_known_text, (
        *pairs,
        (node, slot),
    )


def _align_sequences(
    slots: list[TemplateSlot],
    nodes: list[Node],
    match: Callable[[TemplateSlot, Node], Matching],
) -> Matching:
    """Return the highest-scoring alignment of two sibling lists that preserves tags and order."""
    row = [(0, ())] * (len(nodes) + 1)
    tags = [node.tag for node in nodes]
    for slot in slots:
        prev_row, row = row, row[:1]
        for i, node in enumerate(nodes):
            best = max(prev_row[i + 1], row[i], key=itemgetter(0))
            if slot.tag == tags[i]:
                (score, pairs), (prev_score, prev_pairs) = (
                    match(slot, node),
                    prev_row[i],
                )
                if prev_score + score > best[0]:
                    best = prev_score + score, prev_pairs + pairs
            row.append(best)
    return row[-1]


def _pair_siblings(
    slots: list[TemplateSlot], nodes: list[Node]
) -> Iterator[AlignedPair]:
    """Pair subtrees by feature overlap. Long lists are aligned in chunks between anchors."""
    features = {tree: _hash_subtree_features(tree) for tree in (*slots, *nodes)}

    def score_pair(slot: TemplateSlot, node: Node) -> Matching:
        return len(features[slot] & features[node]) + 2 * (slot.label == node.label), (
            (node, slot),
        )

    is_long = max(len(slots), len(nodes)) > PIECE_SIBLINGS
    anchors = (
        _find_anchors([features[s] for s in slots], [features[n] for n in nodes])
        if is_long
        else []
    )
    slot_start = node_start = 0
    for slot_end, node_end in (*anchors, (len(slots), len(nodes))):
        while slot_start < slot_end and node_start < node_end:
            slot_chunk = slots[slot_start : min(slot_start + PIECE_SIBLINGS, slot_end)]
            node_chunk = nodes[node_start : min(node_start + PIECE_SIBLINGS, node_end)]
            if pairs := _align_sequences(slot_chunk, node_chunk, score_pair)[1]:
                yield from pairs
                node_start += node_chunk.index(pairs[-1][0]) + 1
                slot_start += slot_chunk.index(pairs[-1][1]) + 1
            elif slot_end - slot_start > node_end - node_start:
                slot_start += len(slot_chunk)
            else:
                node_start += len(node_chunk)
        if slot_end < len(slots):
            yield nodes[node_end], slots[slot_end]
        slot_start = slot_end + 1
        node_start = node_end + 1


def _find_anchors(left: list[set[int]], right: list[set[int]]) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of index pairs sharing a feature unique on each side."""

    def index_unique_features(siblings: list[set[int]]) -> dict[int, int]:
        counts = Counter(feature for features in siblings for feature in features)
        return {
            f: i
            for i, features in enumerate(siblings)
            for f in features
            if counts[f] == 1
        }

    left_index = index_unique_features(left)
    right_index = index_unique_features(right)
    candidates = {
        (left_index[feature], right_index[feature])
        for feature in left_index.keys() & right_index.keys()
    }
    tails, predecessors = [], {}
    for pair in sorted(candidates, key=lambda pair: (pair[0], -pair[1])):
        length = bisect_left(tails, pair[1], key=itemgetter(1))
        predecessors[pair] = tails[length - 1] if length else None
        tails[length : length + 1] = [pair]
    anchors = tails[-1:]
    while anchors and predecessors[anchors[-1]]:
        anchors.append(predecessors[anchors[-1]])
    return anchors[::-1]


def _hash_subtree_features(tree: TemplateSlot | Node) -> set[int]:
    """Hash each tag path in a subtree, both alone and with the label and texts of its last node."""
    features, stack = set(), [(0, tree)]
    while stack:
        parent_hash, subtree = stack.pop()
        path_hash = hash((parent_hash, subtree.tag))
        texts = (
            subtree.texts
            if isinstance(subtree, TemplateSlot)
            else [tuple(subtree.blocks)]
        )
        features.update(
            (path_hash, hash((path_hash, subtree.label))),
            (hash((path_hash, text)) for text in texts),
        )
        stack += ((path_hash, child) for child in subtree.children)
    return features


def _subtree_sizes(tree: TemplateSlot | Node) -> dict[TemplateSlot | Node, int]:
    subtrees, sizes = [tree], {}
    for subtree in subtrees:
        subtrees += subtree.children
    for subtree in reversed(subtrees):
        sizes[subtree] = 1 + sum(sizes[child] for child in subtree.children)
    return sizes


def _iter_paths(path: Path) -> Iterator[Path]:
    """Yield `path` and the paths to all non-leaf descendants of its last node."""
    yield path
    for child in path[-1].children:
        if child.children:
            yield from _iter_paths((*path, child))


def _is_prose_content(node: Node) -> bool:
    """Return True for a prose element, its direct parent, or article content such as a list."""
    has_prose_child = any(child.tag in PROSE_TAGS for child in node.children)
    return has_prose_child or node.tag in PROSE_TAGS | ARTICLE_CONTENT_TAGS


def _is_menu(leaf: Node) -> bool:
    mostly_links = leaf.link_chars > MENU_LINK_DENSITY * sum(map(len, leaf.blocks))
    return mostly_links and leaf.tag != "p" and leaf.tag not in HEADINGS
