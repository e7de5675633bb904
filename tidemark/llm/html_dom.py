"""Lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Prose elements. Siblings with the same label share a node because their count varies by page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre caption figcaption summary".split()
)

# Semantic elements that indicate boilerplate, followed by the other elements that end a text block.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog search button label".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | (_BOILERPLATE_TAGS - {"button", "label"})
    | frozenset(
        "div section article main ul ol dl table thead tbody tfoot tr td th blockquote figure "
        "details address center fieldset hgroup".split()
    )
)
_BREAK_TAGS = frozenset({"br", "hr"})

# Void elements, and elements whose tags do not affect the visible page.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg select object canvas "
    "video audio".split()
}

# Open elements that a start tag implicitly closes, if only inline markup or a paragraph intervenes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "caption"},
}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)

# Modifiers that make a boilerplate keyword describe the layout instead, as in "has-sidebar".
_LAYOUT_WORDS = frozenset({"has", "with", "without", "no"})

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A DOM element. Its ``path`` hash is the same in all pages that have it at the same position.

    ``label`` combines its tag, classes, id and role. ``marks`` are the boilerplate indicators found
    in its own markup.
    """

    tag: str
    label: str
    parent: int
    marks: frozenset[str]
    path: int = 0
    children: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_size: int = 0


class Page(NamedTuple):
    """A parsed page: nodes with parents first, and (node index, text) blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[int, str]]


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def parse(html: str) -> Page:
    """Parse any page, inferring missing end tags and ignoring unmatched ones."""
    builder, position = _DomBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    builder.add_text(html[position:])
    builder.end_block()
    _assign_paths(builder.page.nodes)
    return builder.page


def _assign_paths(nodes: list[Node]) -> None:
    """Assign path hashes, distinguishing siblings with the same label by their index.

    An optional banner would shift the index of every bare ``div`` after it, so the number of bare
    ``div`` siblings is included in their hashes. Each layout variant then gets its own paths.
    """
    for node in nodes:
        if node.children:
            children, label_counts = [nodes[i] for i in node.children], Counter()
            label_counts["div"] = sum(child.label == "div" for child in children) << 32
            for child in children:
                child.path = stable_hash(
                    child.label, node.path + label_counts[child.label]
                )
                label_counts[child.label] += 1


@lru_cache(maxsize=4096)
def _get_label_and_marks(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and marks. The label omits digits because they vary by page."""
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role")
    ).split()
    marks = {tag} & _BOILERPLATE_TAGS
    for name in names:
        words = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                re.sub(r"[^\W_]*\d[^\W_]*", "", name)
            )
        }
        if words.isdisjoint(_LAYOUT_WORDS):
            marks |= words & _BOILERPLATE_WORDS
    if "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    ):
        marks.add("hidden")
    return ".".join(
        [tag, *sorted({re.sub(r"\d+", "", name) for name in names})]
    ), frozenset(marks)


class _DomBuilder:
    def __init__(self):
        self.page = Page([Node("body", "body", -1, frozenset())], [])
        self._stack: list[tuple[str, int]] = [("body", 0)]
        self._blocks_open: list[str] = ["body"]
        self._open: Counter[str] = Counter()
        self._last_sibling: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        self._muted_from: int | None = None

    def add_text(self, raw_text: str) -> None:
        if self._muted_from is None:
            self._parts.append(text := unescape(raw_text))
            if self._open["a"]:
                self.page.nodes[self._stack[-1][1]].link_size += len(text.strip())

    def end_block(self) -> None:
        if self._parts and self._muted_from is None:
            if text := " ".join("".join(self._parts).split()):
                self.page.blocks.append((node_idx := self._stack[-1][1], text))
                self.page.nodes[node_idx].texts.append(text)
            self._parts.clear()

    def open(self, tag: str, attributes: str) -> None:
        label, marks = _get_label_and_marks(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                innermost_tag := self._blocks_open[-1]
            ) == "p" or innermost_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(innermost_tag)
            self._stack.append((tag, self._node(tag, label, marks)))
            self._blocks_open.append(tag)
        else:
            # Don't suppress text in code, where syntax highlighters use classes such as "comment".
            if (
                marks
                and self._muted_from is None
                and not (self._open["pre"] or self._open["code"])
            ):
                self._muted_from = len(self._stack)
            self._stack.append((tag, self._stack[-1][1]))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._stack[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
                self._blocks_open.pop()
            self._stack.pop()
            self._open[closed_tag] -= 1
            if self._muted_from == len(self._stack):
                self._muted_from = None

    def _node(self, tag: str, label: str, marks: frozenset[str]) -> int:
        nodes = self.page.nodes
        parent = self._stack[-1][1]
        last_sibling = self._last_sibling.get((parent, label))
        if last_sibling and tag in PROSE_TAGS and nodes[last_sibling].marks == marks:
            return last_sibling
        self._last_sibling[parent, label] = len(nodes)
        nodes[parent].children.append(len(nodes))
        nodes.append(Node(tag, label, parent, marks))
        return len(nodes) - 1
