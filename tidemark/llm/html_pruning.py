"""Main-text extraction for HTML pages, based on node importance in the site style tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import dropwhile
from typing import NamedTuple

from tidemark.llm.html_dom import HEADING_TAGS, PROSE_TAGS, Node, Page

# Share of a node's importance that comes from its children and own text, applied once per style.
_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.7
_CONTAINER_TAGS = ("div", "section")


class Importance(NamedTuple):
    """Scores from 0 to 1 for how much a node's layout and own text vary across a site."""

    styles: int = 1
    presentation: float = 1.0
    content: float = 1.0


def extract_page_text(
    page: Page, style_tree: Mapping[int, Importance], threshold: float
) -> str:
    """Return the text of the page's article, excluding noise and boilerplate subtrees."""
    nodes = page.nodes
    importance = [style_tree.get(node.path) or Importance() for node in nodes]
    text_sizes = [max(sum(map(len, node.texts)) - node.link_size, 0) for node in nodes]
    noise = [
        score < threshold for score in _compute_branch_importance(nodes, importance)
    ]
    boilerplate = _flag_boilerplate(nodes, text_sizes)
    boilerplate = _subtree_mask(
        nodes,
        [
            *_mask_to_indices(boilerplate),
            *_find_comment_threads(page, boilerplate, noise),
        ],
    )
    weights = [
        0 if skip else size * (0.05 + score.content)
        for skip, size, score in zip(boilerplate, text_sizes, importance)
    ]
    root, body = _find_article_nodes(nodes, weights, boilerplate, noise)
    if root is None:
        return ""

    in_article = _subtree_mask(nodes, [root])
    in_body = _subtree_mask(nodes, [body])
    max_weight_node = max(
        range(len(nodes)), key=lambda n: in_body[n] * (weights[n] + 1)
    )
    titles = [n for n, node in enumerate(nodes) if node.tag == "h1" and in_body[n]]
    protected = _totals(nodes, _indices_to_mask(nodes, [max_weight_node, *titles]))
    plain_chars = _totals(nodes, text_sizes)
    link_chars = _totals(nodes, [node.link_size for node in nodes])

    def should_prune(n: int) -> bool:
        # Keep headings and table rows in the article body, even if they appear on every page.
        if (
            protected[n]
            or in_body[n]
            and nodes[n].label == nodes[n].tag not in _CONTAINER_TAGS
        ):
            return False
        is_menu = link_chars[n] > _MAX_LINK_DENSITY * (link_chars[n] + plain_chars[n])
        return noise[n] or is_menu and nodes[n].tag not in PROSE_TAGS

    pruned = _subtree_mask(
        nodes, [n for n in range(len(nodes)) if in_article[n] and should_prune(n)]
    )
    return "\n".join(
        text
        for n, text in page.blocks
        if in_article[n]
        and not (boilerplate[n] or pruned[n])
        and (in_body[n] or importance[n].content >= threshold)
    )


def _compute_branch_importance(
    nodes: list[Node], importance: list[Importance]
) -> list[float]:
    """Return the maximum composite importance in each node's subtree.

    Composite importance is a weighted average of the node's presentation importance and the mean
    importance of its children and own text.
    """
    composite = [0.0] * len(nodes)
    subtree_max = [0.0] * len(nodes)
    for n in reversed(range(len(nodes))):
        text_scores = [importance[n].content] if nodes[n].texts else []
        if scores := text_scores + [composite[child] for child in nodes[n].children]:
            weight = _ATTENUATION ** importance[n].styles
            composite[n] = (1 - weight) * importance[n].presentation + weight * sum(
                scores
            ) / len(scores)
            subtree_max[n] = max(
                composite[n],
                *text_scores,
                *(subtree_max[child] for child in nodes[n].children),
            )
    return subtree_max


def _flag_boilerplate(nodes: list[Node], text_sizes: list[int]) -> list[bool]:
    """Return a mask of the nodes in subtrees whose markup identifies them as boilerplate.

    Forms and layout classes that wrap the article are exempt, as is the article's own header.
    An article nested in the main article is treated as a reader comment.
    """
    subtree_sizes = _totals(nodes, text_sizes)
    title_counts = _totals(nodes, [node.tag == "h1" for node in nodes])
    landmark_counts = _totals(
        nodes, [node.tag in ("main", "article") for node in nodes]
    )
    in_landmark = _subtree_mask(nodes, _find_nodes_by_tag(nodes, "main", "article"))

    def is_boilerplate(n: int, node: Node) -> bool:
        if "hidden" in node.marks:
            return True
        has_main_content = (
            title_counts[n]
            if title_counts[0]
            else 0 < landmark_counts[n] == landmark_counts[0]
        )
        wraps_article = has_main_content and (
            2 * subtree_sizes[n] > subtree_sizes[0]
            or title_counts[n]
            and landmark_counts[n]
        )
        if (
            wraps_article
            and node.marks.isdisjoint(("comment", "comments"))
            and node.tag != "header"
        ):
            return False
        return not (node.marks == {"header"} and in_landmark[n])

    flagged = [
        n for n, node in enumerate(nodes) if node.marks and is_boilerplate(n, node)
    ]
    articles = _find_nodes_by_tag(nodes, "article")
    in_titled_article = _subtree_mask(nodes, [n for n in articles if title_counts[n]])
    comments = [n for n in articles if in_titled_article[n] and not title_counts[n]]
    return _subtree_mask(nodes, flagged + comments)


def _find_comment_threads(
    page: Page, boilerplate: list[bool], noise: list[bool]
) -> Iterator[int]:
    """Yield the indices of comment or teaser lists that the markup does not identify as such.

    Their text varies across pages like article text, so they are detected by structure: they start
    after the title and first paragraph, contain only records (such as an author and a comment), and
    include a form or a heading from the site template.
    """
    nodes = page.nodes
    content_nodes = [n for n, _ in page.blocks if not (boilerplate[n] or noise[n])]
    from_title = dropwhile(lambda n: nodes[n].tag != "h1", content_nodes)
    first_paragraph = next((n for n in from_title if nodes[n].label == "p"), len(nodes))

    def is_form_or_template_heading(n: int) -> bool:
        return nodes[n].tag == "form" or nodes[n].tag in HEADING_TAGS and noise[n]

    def is_thread_item(n: int) -> bool:
        is_record = (
            nodes[n].tag in _CONTAINER_TAGS
            and bool(nodes[n].texts) + len(nodes[n].children) > 1
        )
        return is_record or nodes[n].tag in HEADING_TAGS or boilerplate[n] or noise[n]

    for n in range(first_paragraph + 1, len(nodes)):
        children = nodes[n].children
        is_list = (
            nodes[n].tag in _CONTAINER_TAGS
            and not nodes[n].texts
            and all(map(is_thread_item, children))
        )
        if is_list and any(map(is_form_or_template_heading, children)):
            yield n


def _find_article_nodes(
    nodes: list[Node], weights: list[float], boilerplate: list[bool], noise: list[bool]
) -> tuple[int | None, int]:
    """Return the indices of the article root and body.

    The root also covers the title, if there is one. It is None if no article is found.
    """
    direct_weights = [0.0] * len(nodes)
    for n, node in enumerate(nodes):
        direct_weights[node.parent if node.tag in PROSE_TAGS else n] += weights[n]
    subtree_weights = _totals(nodes, weights)
    articles, mains, titles = (
        [n for n in _find_nodes_by_tag(nodes, tag) if not boilerplate[n]]
        for tag in ("article", "main", "h1")
    )
    has_title = _totals(nodes, _indices_to_mask(nodes, titles))
    if titled_articles := [n for n in articles if has_title[n]]:
        return (body := max(titled_articles, key=subtree_weights.__getitem__)), body

    is_candidate = _subtree_mask(nodes, mains or [0])
    body = max(
        range(len(nodes)), key=lambda n: is_candidate[n] * (direct_weights[n] + 1)
    )
    if (
        articles
        and 5 * max(subtree_weights[n] for n in articles) >= direct_weights[body]
    ):
        body = max(articles, key=subtree_weights.__getitem__)
    elif noise[body] and not (mains or has_title[body]):
        return None, body
    else:
        content_weights = [
            0 if is_noise else weight
            for is_noise, weight in zip(noise, subtree_weights)
        ]
        while body and _is_article_fragment(
            nodes, body, direct_weights, content_weights
        ):
            body = nodes[body].parent
    has_title = _totals(
        nodes,
        _indices_to_mask(
            nodes, [n for n in titles if is_candidate[n] and not noise[n]]
        ),
    )
    root = body
    while has_title[0] and not has_title[root]:
        root = nodes[root].parent
    return root, body


def _is_article_fragment(
    nodes: list[Node], n: int, direct_weights: list[float], subtree_weights: list[float]
) -> bool:
    """Return whether the node's text continues in its parent or in siblings with the same label."""
    node = nodes[n]
    if node.tag == "main":
        return False
    similar_siblings = [
        c
        for c in nodes[node.parent].children
        if nodes[c].label == node.label and c != n
    ]
    surrounding_weight = direct_weights[node.parent] + sum(
        subtree_weights[sibling] for sibling in similar_siblings
    )
    if node.label in ("div", "td"):
        return 4 * surrounding_weight > subtree_weights[n]
    return (
        node.tag not in ("div", "td", "section")
        or 20 * surrounding_weight > subtree_weights[n]
    )


def _find_nodes_by_tag(nodes: list[Node], *tags: str) -> list[int]:
    return [n for n, node in enumerate(nodes) if node.tag in tags]


def _mask_to_indices(mask: list[bool]) -> list[int]:
    return [n for n, flag in enumerate(mask) if flag]


def _indices_to_mask(nodes: list[Node], indices: Iterable[int]) -> list[bool]:
    mask = [False] * len(nodes)
    for n in indices:
        mask[n] = True
    return mask


def _subtree_mask(nodes: list[Node], roots: Iterable[int]) -> list[bool]:
    """Return a mask of ``roots`` and all their descendants."""
    mask = _indices_to_mask(nodes, roots)
    for n in range(1, len(nodes)):
        mask[n] |= mask[nodes[n].parent]
    return mask


def _totals(nodes: list[Node], values: list) -> list:
    """Sum ``values`` over each node's subtree."""
    totals = list(values)
    for n in range(len(nodes) - 1, 0, -1):
        totals[nodes[n].parent] += totals[n]
    return totals
