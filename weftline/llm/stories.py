"""Main content and boilerplate detection for a single parsed page.

*Prose* means non-link text. Every heuristic here weighs the amount of prose, so that neither a markup hint nor
a template can remove most of a page based on a name alone.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

import xxhash

from weftline.llm.markup import HEADING_TAGS, Node, ParsedPage

# Elements that can contain the entire main content, as opposed to a paragraph or list within it.
_CONTAINER_TAGS = set("article body center div form main section td".split())
# Blocks with fewer characters than this are treated as labels or counters rather than sentences.
_SENTENCE_CHARS = 40


class MainContent:
    """Identifies a page's main content using signals from that page alone."""

    def __init__(self, page: ParsedPage):
        self._page = page
        self._blocks = [node for node in page.nodes if node.text]
        self._uncluttered = self._without_clutter()
        self._main = self.main_blocks()
        self._title = _with_ancestors(_title(self._main))
        self._told = self._core()
        self._holders = _with_ancestors(self._told)

    def main_blocks(self, excluded: Collection[Node] = ()) -> list[Node]:
        """Return the main text blocks, restricted to a landmark if it has half the prose, or a tenth and the title."""
        blocks, has_landmark = [
            block for block in self._uncluttered if block not in excluded
        ], False
        for landmark in ("main", "article"):
            in_landmark = [block for block in blocks if landmark in block.within]
            has_title = {
                landmark in block.within for block in blocks if "h1" in block.within
            } == {True}
            if in_landmark and _count_non_link_chars(in_landmark) * (
                10 if has_title else 2
            ) >= _count_non_link_chars(blocks):
                blocks, has_landmark = in_landmark, True
        return (
            blocks
            if has_landmark
            else [
                block
                for block in blocks
                if not block.is_mostly_links or "h1" in block.within
            ]
        )

    def digest(self) -> bytes:
        """Hash the title and longest sentences if those cover most of the main text; otherwise hash all of it."""
        longest_blocks = []
        remaining_chars = _count_non_link_chars(self._main) * 2 / 3
        for block in sorted(self._main, key=lambda block: -block.n_chars):
            if remaining_chars > 0 and block.n_chars >= _SENTENCE_CHARS:
                longest_blocks.append(block)
                remaining_chars -= _count_non_link_chars([block])
        blocks_to_hash = (
            self._main
            if remaining_chars > 0
            else [*_title(self._main), *longest_blocks]
        )
        return xxhash.xxh3_128_digest(
            "\n".join(block.text for block in blocks_to_hash).encode()
        )

    def marks(self) -> dict[int, bool]:
        """Return the fingerprints to count across the host's pages, mapped to whether each is in the main content."""
        fingerprints = dict.fromkeys((node.subtree for node in self._page.nodes), False)
        fingerprints |= dict.fromkeys(
            (node.subtree for node in self._holders if node.parent), True
        )
        for shape, nodes in self._shapes().items():
            is_outside_content = self._holders.isdisjoint(nodes)
            if _are_mostly_links(nodes):
                fingerprints[~shape] = not is_outside_content
            elif is_outside_content and 4 * _count_non_link_chars(
                nodes
            ) < _count_non_link_chars([self._page.root]):
                fingerprints[shape] = False
        return fingerprints

    def template_blocks(self, template: set[int]) -> set[Node]:
        """Return the blocks in subtrees that match the template by text or by structure.

        A structural match counts only if it is outside the main content or is a minor part of the page. If the main
        content itself matches the template, the page is a near-duplicate of other pages and that content is kept.
        """
        if not template:
            return set()
        repeated = self._blocks_below(
            node for node in self._page.nodes if node.subtree in template
        )
        max_removed_chars = (
            0.9 * _count_non_link_chars(self._main)
            if self._title.isdisjoint(repeated)
            else 0.5 * _count_non_link_chars(self._told)
        )
        if _count_non_link_chars(repeated.intersection(self._told)) > max_removed_chars:
            repeated -= set(self._told)
        boilerplate = []
        for shape, nodes in self._shapes().items():
            is_minor = 2 * sum(node.n_chars for node in nodes) < self._page.root.n_chars
            in_template = shape in template or (
                ~shape in template and _are_mostly_links(nodes)
            )
            if in_template and (is_minor or self._holders.isdisjoint(nodes)):
                boilerplate += nodes
        return repeated | self._blocks_below(boilerplate)

    def _without_clutter(self) -> list[Node]:
        """Return the blocks outside elements that are hidden or have boilerplate hints.

        A hinted element that contains a title and most of the page is treated as a wrapper and kept.
        """
        hinted = {node for node in self._page.nodes if node.is_hinted or node.is_hidden}
        boilerplate = self._blocks_below(hinted)
        unhinted = [block for block in self._blocks if block not in boilerplate]
        if 2 * _count_non_link_chars(unhinted) >= _count_non_link_chars(
            self._blocks
        ) or any(block.within & {"h1", "article", "main"} for block in unhinted):
            return unhinted
        candidates = _with_ancestors(
            block for block in boilerplate if block.within & {"h1", "main"}
        )
        if not _title(unhinted) and 5 * _count_non_link_chars(
            unhinted
        ) < _count_non_link_chars(self._blocks):
            semantic_nodes = _with_ancestors(
                block for block in boilerplate if block.within
            )
            candidates |= {
                node
                for node in hinted
                if node.tag == "form"
                or (node.tag in _CONTAINER_TAGS and node in semantic_nodes)
            }
        wrappers = {
            node
            for node in candidates
            if not node.is_hidden
            and 2 * _count_non_link_chars([node])
            > _count_non_link_chars([self._page.root])
        }
        boilerplate = self._blocks_below(hinted - wrappers)
        return [block for block in self._blocks if block not in boilerplate]

    def _core(self) -> list[Node]:
        """Return the blocks in the smallest container with the title and most prose, plus those with similar markup."""
        prose_chars = Counter(
            {block: _count_non_link_chars([block]) for block in self._main}
        )
        for node in reversed(self._page.nodes):
            prose_chars[node.parent] += prose_chars[node]
        candidates = [
            node
            for node in self._page.nodes
            if 2 * prose_chars[node] > prose_chars[self._page.root]
        ]
        containers = [
            node
            for node in candidates
            if node.tag in _CONTAINER_TAGS and (node in self._title or not self._title)
        ]
        if not containers:
            return self._main
        paths = {block.path for block in self._blocks_below(containers[-1:])}
        article = containers[-1].within & {"article"}
        return [
            block
            for block in self._main
            if block.path in paths or block.within & article
        ]

    def _shapes(self) -> dict[int, list[Node]]:
        """Group nodes by structural hash, excluding those that contain the title."""
        nodes_by_shape = defaultdict(list)
        for node in self._page.nodes:
            if node not in self._title:
                nodes_by_shape[node.shape].append(node)
        return nodes_by_shape

    def _blocks_below(self, roots: Iterable[Node]) -> set[Node]:
        subtree_nodes = set(roots)
        for node in self._page.nodes if subtree_nodes else ():
            if node.parent in subtree_nodes:
                subtree_nodes.add(node)
        return {node for node in subtree_nodes if node.text}


def _count_non_link_chars(nodes: Iterable[Node]) -> int:
    return sum(node.n_chars - node.n_link_chars for node in nodes)


def _are_mostly_links(nodes: list[Node]) -> bool:
    return 2 * _count_non_link_chars(nodes) < sum(node.n_chars for node in nodes)


def _title(blocks: list[Node]) -> list[Node]:
    """Return a list containing the first highest-level heading, or an empty list if there is none."""
    headings = [block for block in blocks if block.within & HEADING_TAGS]
    return sorted(headings, key=lambda block: min(block.within & HEADING_TAGS))[:1]


def _with_ancestors(blocks: Iterable[Node]) -> set[Node]:
    """Return the given blocks and all of their ancestors."""
    visited = set()
    for node in blocks:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited
