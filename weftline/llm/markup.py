"""Parse an HTML page into text blocks, and hash the subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements whose content is not markup and is never rendered as text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LANDMARK_TAGS = HEADING_TAGS | {"article", "main", "pre"}
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and ARIA roles that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Class and id keywords that indicate boilerplate, followed by neutral keywords that only describe layout.
_AD_KEYWORDS = set(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog footer masthead menu menubar "
    "modal nav navbar navigation newsletter notice pagination popup related replies reply search share sharing "
    "sidebar social subscribe toolbar widget".split()
)
_LAYOUT_KEYWORDS = set(
    "area articles bar block body bottom box button buttons container content form global icons inline inner item "
    "items left links list main page panel posts primary reader right secondary section side signup site slot text "
    "top unit user wrap wrapper".split()
)

_TAG_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(_RAW_TEXT_TAGS.split())})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Node:
    """A block-level element, or a text block if ``tag`` is empty.

    ``path`` is a hash of the tags and classes from the root to this node. ``subtree`` hashes the path with all
    descendant text. ``shape`` hashes the path with the kinds of descendant elements, ignoring their text and how
    often they repeat.
    """

    tag: str
    parent: "Node | None" = None
    path: int = 0
    within: frozenset[str] = frozenset()
    is_hinted: bool = False
    is_hidden: bool = False
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    subtree: int = 0
    shape: int = 0
    children: list[tuple[int, int]] = field(default_factory=list)

    @property
    def is_mostly_links(self) -> bool:
        """Whether more than half of the node's text is link text."""
        return 2 * self.n_link_chars > self.n_chars


class ParsedPage:
    """A parsed HTML page. Malformed markup is handled as a browser would handle it.

    ``nodes`` lists the nodes that contain text, parents first. A node's ``is_hinted`` is true if its own markup
    indicates boilerplate, such as a menu or an advert. Its ``within`` holds the landmark tags (``article``, ``main``,
    ``pre`` and headings) of the node and its ancestors.
    """

    def __init__(self, html: str):
        self.root = Node("body")
        self.nodes = []
        self._open, self._n_open = [self.root], Counter()
        self._pending = []
        self._n_link_chars = 0
        self._in_link = False

        parts = _TAG_PATTERN.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self.nodes = [node for node in self.nodes if node.n_chars]

    def _add_text(self, text: str) -> None:
        # Inline elements are only tracked when they are boilerplate or nested in it, so their text is skipped.
        if self._open[-1].tag in _BLOCK_TAGS:
            self._pending.append(unescape(text))
            self._n_link_chars += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (attributes.endswith("/") and tag not in _BLOCK_TAGS)
        ):
            return

        parent = self._open[-1]
        attr_values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        is_hidden = (
            "hidden" in attr_values
            or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
        )
        is_hinted = _has_boilerplate_hint(tag, attr_values, parent.within)
        if tag in _BLOCK_TAGS or is_hinted or is_hidden or self._n_open[tag]:
            signature = " ".join(
                [tag, *_NAME_PART_PATTERN.findall(attr_values.get("class", ""))]
            )
            landmarks = (
                parent.within | {tag} if tag in _LANDMARK_TAGS else parent.within
            )
            node = Node(
                tag,
                parent,
                xxhash.xxh3_64_intdigest(signature.encode(), parent.path),
                landmarks,
                is_hinted,
                is_hidden,
            )
            self.nodes.append(node)
            self._open.append(node)
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._close()

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            parent = next(
                node for node in reversed(self._open) if node.tag in _BLOCK_TAGS
            )
            block = Node(
                "", parent, parent.path, parent.within, text=text, n_chars=len(text)
            )
            block.n_link_chars = min(self._n_link_chars, len(text))
            self.nodes.append(block)
            _finalize_node(block, text, "")
        self._pending, self._n_link_chars = [], 0

    def _close(self) -> None:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        if node.n_chars:
            subtree_hashes, shape_hashes = zip(*node.children)
            _finalize_node(node, str(subtree_hashes), str(sorted(set(shape_hashes))))


def _finalize_node(node: Node, content: str, structure: str) -> None:
    """Hash a completed node and add it to its parent. A single-child element reuses its child's subtree hash."""
    has_single_child = len(node.children) == 1
    node.subtree = (
        node.children[0][0]
        if has_single_child
        else xxhash.xxh3_64_intdigest(content.encode(), node.path) >> 1
    )
    node.shape = xxhash.xxh3_64_intdigest(structure.encode(), node.path) >> 1
    node.parent.children.append((node.subtree, node.shape))
    node.parent.n_chars += node.n_chars
    node.parent.n_link_chars += node.n_link_chars


def _has_boilerplate_hint(
    tag: str, attributes: dict[str, str], landmarks: frozenset[str]
) -> bool:
    """Return whether the tag, the role, or an entire class name or id indicates boilerplate.

    For example, ``top-ad`` matches but ``has-ad`` does not.
    """
    is_outside_content = landmarks.isdisjoint(("article", "main"))
    if (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and is_outside_content)
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    # Heading ids derive from the heading text, and classes in code blocks come from a syntax highlighter.
    if not attributes or tag in _LANDMARK_TAGS - {"article"} or "pre" in landmarks:
        return False
    keywords = (
        (
            _BOILERPLATE_KEYWORDS | {"header"}
            if is_outside_content
            else _BOILERPLATE_KEYWORDS
        )
        if tag in _BLOCK_TAGS
        else _AD_KEYWORDS
    )
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {
            part.lower() for part in _NAME_PART_PATTERN.findall(name)
        } - _LAYOUT_KEYWORDS
        if words and words <= keywords:
            return True
    return False
