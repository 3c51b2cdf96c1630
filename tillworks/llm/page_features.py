"""DOM node features for the main-content extraction model."""

import re
from collections import Counter

import numpy as np

from tillworks.llm.dom import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    HEADINGS,
    TEXT,
    UNMARKED,
    Node,
)

# Each node has one value per feature group. The numbers are prior log odds that a text node is main
# content, used to initialise and regularise training. Element priors are half these values.
FEATURE_GROUPS = {
    "region": {
        FURNITURE: -10,
        "beside article": -5,
        UNMARKED: 0,
        CONTENT: 1,
        ARTICLE: 4,
    },
    "holder": {
        "title": 2.5,
        "heading": 0.5,
        "paragraph": 0.5,
        "item": 0,
        "other": -0.3,
    },
    "links": {"few": 0, "many": -1.5, "all": -3.5, "menu": -8},
    "length": {"label": -0.7, "phrase": -0.3, "sentence": 0.3, "passage": 1.2},
    "wording": {"notice": -2, "unfinished": -0.3, "none": 0, "finished": 0.3},
    "density": {"fringe": -1.5, "core": 1.5},
}
_FEATURE_VALUES = [
    (group, value) for group, values in FEATURE_GROUPS.items() for value in values
]
_REGION, _HOLDER, _LINKS, _LENGTH, _WORDING, _DENSITY = (
    {value: _FEATURE_VALUES.index((group, value)) for value in FEATURE_GROUPS[group]}
    for group in FEATURE_GROUPS
)

_CONTAINER_TYPES = (
    dict.fromkeys(HEADINGS, "heading")
    | dict.fromkeys(("p", "pre", "blockquote"), "paragraph")
    | dict.fromkeys(("li", "dd", "dt", "ul", "ol", "dl"), "item")
    | {"h1": "title"}
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookies|rights reserved|subscribe|sign in|log in|privacy policy"
)
_SENTENCE_ENDS = tuple('.!?:…。！？"”»)')
_LABEL_CHARS = 20
_PHRASE_CHARS = 60
_SENTENCE_CHARS = 180


def prior_weights() -> np.ndarray:
    """Return the prior feature weights for text nodes, followed by those for elements."""
    weights = np.array(
        [FEATURE_GROUPS[group][value] for group, value in _FEATURE_VALUES], float
    )
    return np.concatenate([weights, weights / 2])


def extract_node_features(nodes: list[Node], regions: list[str]) -> np.ndarray:
    """Return a matrix of feature indices with one row per node and one column per feature group."""
    core_mask = _subtree_mask(nodes, _find_densest_element(nodes, regions))
    rows = []
    for node, region, is_core in zip(nodes, regions, core_mask):
        container_type = _CONTAINER_TYPES.get(
            nodes[node.parent].tag if node.tag == TEXT else node.tag, "other"
        )
        rows.append(
            (
                _REGION[region],
                _HOLDER[container_type],
                _LINKS[_classify_link_density(node, container_type)],
                _LENGTH[_classify_length(node.chars)],
                _WORDING[_classify_text(node.text)],
                _DENSITY["core" if is_core else "fringe"],
            )
        )
    is_element = np.array([node.tag != TEXT for node in nodes])
    return (np.array(rows) + is_element[:, None] * len(_FEATURE_VALUES)).astype(
        np.uint8
    )


def label_regions_from_markup(nodes: list[Node]) -> list[str]:
    """Label each node with the page region implied by the markup."""

    def is_page_wrapper(node: Node) -> bool:
        has_main_content = (
            node.has_main or node.has_title and 2 * node.chars > nodes[0].chars
        )
        return has_main_content and node.tag != "header"

    regions = [UNMARKED]
    for node in nodes[1:]:
        region = regions[node.parent]
        if node.mark == FURNITURE:
            region = region if is_page_wrapper(node) else FURNITURE
        elif node.mark != UNMARKED and region != FURNITURE:
            region = CONTENT
        regions.append(region)

    article_index = _find_main_article(nodes, regions)
    if article_index is None:
        return regions
    for index, (node, in_article) in enumerate(
        zip(nodes, _subtree_mask(nodes, article_index))
    ):
        if regions[index] != FURNITURE:
            regions[index] = ARTICLE if in_article else "beside article"
        elif in_article and "h1" in (node.tag, nodes[node.parent].tag):
            regions[index] = ARTICLE
    return regions


def _find_main_article(nodes: list[Node], regions: list[str]) -> int | None:
    """Return the index of the main article, or None if the page has no articles or only teasers."""
    articles = [
        i
        for i, node in enumerate(nodes)
        if node.mark == ARTICLE and regions[i] == CONTENT
    ]
    if not articles:
        return None
    best = max(
        articles, key=lambda i: (nodes[i].has_title, _count_non_link_chars(nodes[i]))
    )
    text_nodes = (
        node
        for node, region in zip(nodes, regions)
        if node.text and region != FURNITURE
    )
    has_enough_text = 4 * _count_non_link_chars(nodes[best]) >= sum(
        map(_count_non_link_chars, text_nodes)
    )
    return best if has_enough_text or nodes[best].has_title else None


def _find_densest_element(nodes: list[Node], regions: list[str]) -> int:
    """Return the index of the closest container of the most non-link, non-boilerplate text."""
    containers = [0]
    for index, node in enumerate(nodes[1:], 1):
        is_container = node.tag != TEXT and node.tag not in _CONTAINER_TYPES
        containers.append(index if is_container else containers[node.parent])
    scores: Counter = Counter({0: 0})
    for node, region, container in zip(nodes, regions, containers):
        if node.text and region != FURNITURE:
            # Treat an element containing only this text node as a paragraph, regardless of its tag.
            if (
                container
                and nodes[container].chars == node.chars
                and container == node.parent
            ):
                container = containers[nodes[container].parent]
            scores[container] += _count_non_link_chars(node)
            if container:
                scores[containers[nodes[container].parent]] += (
                    _count_non_link_chars(node) / 2
                )
    return max(scores, key=scores.get)


def _subtree_mask(nodes: list[Node], root: int) -> list[bool]:
    """Return a boolean mask selecting `root` and its descendants."""
    mask = [root == 0]
    for index, node in enumerate(nodes[1:], 1):
        mask.append(index == root or mask[node.parent])
    return mask


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _classify_link_density(node: Node, container_type: str) -> str:
    if node.link_chars <= 0.3 * node.chars:
        return "few"
    if node.link_chars <= 0.7 * node.chars:
        return "many"
    return "menu" if container_type == "item" else "all"


def _classify_length(n_chars: int) -> str:
    if n_chars <= _PHRASE_CHARS:
        return "label" if n_chars <= _LABEL_CHARS else "phrase"
    return "sentence" if n_chars <= _SENTENCE_CHARS else "passage"


def _classify_text(text: str) -> str:
    if not text:
        return "none"
    if len(text) <= _SENTENCE_CHARS and _BOILERPLATE_PATTERN.search(text.lower()):
        return "notice"
    return "finished" if text.endswith(_SENTENCE_ENDS) else "unfinished"
