"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node is classified as content or boilerplate. Unary potentials come from node features, and
pairwise parent-child potentials propagate context: a short line surrounded by content is kept, and
a long line surrounded by boilerplate is dropped. A text node is kept if its marginal probability
of being content exceeds 0.5.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillworks.llm.corpus import in_sample
from tillworks.llm.dom import ARTICLE, UNMARKED, Node, parse_blocks
from tillworks.llm.page_features import (
    FEATURE_GROUPS,
    label_regions_from_markup,
    extract_node_features,
    prior_weights,
)
from tillworks.llm.sum_product import Marginals, compute_marginals
from tillworks.llm.tasks import Batches, columns_of, flat_map_rows, map_slices

# Much larger than any learned potential, so it clamps a node to its observed label.
_EVIDENCE_LOG_ODDS = 100.0
_STEP_SIZE = 0.05
_SLICE_BYTES = 1024 * 1024


def _prior_couplings() -> np.ndarray:
    return np.array([np.eye(2), 1.5 * np.eye(2)])


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters: feature weights and parent-child potentials for element and text nodes.

    The defaults give the untrained model used to initialise training.
    """

    weights: np.ndarray = field(default_factory=prior_weights)
    couplings: np.ndarray = field(default_factory=_prior_couplings)


class _Forest(NamedTuple):
    """The nodes of one or more pages as arrays."""

    parents: np.ndarray
    depths: np.ndarray
    is_text: np.ndarray
    features: np.ndarray


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_chars` and `confidence` per page, without a shuffle.

    `text` holds the content blocks of the full `html` in document order, one per line, with
    character references decoded and whitespace collapsed. It is empty if `html` is null or has no
    content. `confidence` is the mean probability of the predicted block labels, or 1 if the page
    has no text blocks.
    """

    def extract_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            results = []
            for blocks in content_marginals(batch["html"].to_pylist(), model):
                text = "\n".join(block for block, prob in blocks if prob > 0.5)
                confidences = [max(prob, 1 - prob) for _, prob in blocks] or [1.0]
                results.append((text, len(text), sum(confidences) / len(confidences)))
            yield [batch["page_id"], batch["url"], *columns_of(results)]

    schema = "page_id long, url string, text string, n_chars long, confidence double"
    return map_slices(
        pages_df.select("page_id", "url", "html"), extract_batches, schema, _SLICE_BYTES
    )


def content_marginals(
    html_pages: Sequence[str | None], model: ContentModel
) -> list[list[tuple[str, float]]]:
    """Return each page's text blocks, paired with their probability of being main content."""
    page_blocks, trees = [], []
    for html in html_pages:
        nodes = parse_blocks(html)
        page_blocks.append([node.text for node in nodes if node.text])
        trees.append(_build_forest(nodes, label_regions_from_markup(nodes)))
    forest = _concat_forests(trees)
    probs = iter(_infer_marginals(forest, model).nodes[forest.is_text].tolist())
    return [list(zip(blocks, probs)) for blocks in page_blocks]


def sample_pages(pages_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample approximately `sample_size` pages, keyed on `page_id`."""
    return pages_df.filter(in_sample("page_id", sample_size, pages_df.count()))


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Return `page_id`, `html` and `main_text` for pages with explicit article markup.

    This provides weak labels for training without manual annotation.
    """

    def label_page(page_id: int | None, html: str | None) -> Iterator[tuple]:
        nodes = parse_blocks(html)
        article_nodes = (
            node
            for node, region in zip(nodes, label_regions_from_markup(nodes))
            if region == ARTICLE
        )
        if blocks := [
            node.text
            for node in article_nodes
            if node.link_chars < node.chars and node.text
        ]:
            yield page_id, html, "\n".join(blocks)

    schema = "page_id long, html string, main_text string"
    return flat_map_rows(pages_df.select("page_id", "html"), label_page, schema)


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 500,
    max_nodes: int = 2000,
    steps: int = 60,
    regularisation: float = 0.1,
) -> ContentModel:
    """Fit the CRF by maximising the likelihood that `main_text` lists the content blocks of `html`.

    Element labels are marginalised out. Each page is included twice, with and without its markup
    regions, so the model generalises to pages that lack semantic markup. Training uses up to
    `max_pages` pages with at most `max_nodes` nodes each, lowest `page_id` first; only their
    features are collected to the driver. Rows with nulls are dropped, and the untrained model is
    returned if no rows remain.
    """

    def featurise_page(page_id: int, html: str, main_text: str) -> Iterator[tuple]:
        nodes = parse_blocks(html)
        if len(nodes) <= max_nodes:
            content_lines = set(main_text.split("\n"))
            labels = [node.text in content_lines for node in nodes]
            region_variants = label_regions_from_markup(nodes), [UNMARKED] * len(nodes)
            forest = _concat_forests(
                [_build_forest(nodes, regions) for regions in region_variants]
            )
            yield page_id, np.column_stack([*forest, labels * 2]).astype(
                np.int32
            ).tobytes()

    valid_df = labelled_df.select("page_id", "html", "main_text").dropna()
    examples_df = flat_map_rows(
        valid_df, featurise_page, "page_id long, nodes binary"
    ).orderBy("page_id", "nodes")
    matrices = [
        np.frombuffer(row.nodes, np.int32).reshape(-1, len(FEATURE_GROUPS) + 4)
        for row in examples_df.limit(max_pages).collect()
    ]
    if not matrices:
        return ContentModel()
    forest = _concat_forests(
        [_Forest(m[:, 0], m[:, 1], m[:, 2] > 0, m[:, 3:-1]) for m in matrices]
    )
    is_content = np.concatenate([matrix[:, -1] for matrix in matrices])
    evidence = (
        np.where(is_content, _EVIDENCE_LOG_ODDS, -_EVIDENCE_LOG_ODDS) * forest.is_text
    )
    return _gradient_ascent(forest, evidence, steps, regularisation * len(matrices))


def _gradient_ascent(
    forest: _Forest, evidence: np.ndarray, steps: int, l2_weight: float
) -> ContentModel:
    """Run gradient ascent with adaptive step sizes and a Gaussian prior around the initial model."""
    model = ContentModel()
    n_weights = len(model.weights)
    initial_params = np.concatenate([model.weights, model.couplings.ravel()])
    params = initial_params.copy()
    grad_sq_sum = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = _expected_counts(forest, model, evidence) - _expected_counts(
            forest, model, 0
        )
        gradient -= l2_weight * (params - initial_params)
        grad_sq_sum += gradient**2
        params = params + _STEP_SIZE * gradient / (
            np.sqrt(grad_sq_sum / step) + l2_weight / 10
        )
        model = ContentModel(params[:n_weights], params[n_weights:].reshape(2, 2, 2))
    return model


def _expected_counts(forest: _Forest, model: ContentModel, evidence) -> np.ndarray:
    """Return the expected feature count for each parameter over all label assignments."""
    marginals = _infer_marginals(forest, model, evidence)
    feature_probs = np.repeat(marginals.nodes, len(FEATURE_GROUPS))
    unary_counts = np.bincount(
        forest.features.ravel(), feature_probs, len(model.weights)
    )
    pairwise_counts = [
        marginals.pairs[mask].sum(axis=0).ravel()
        for mask in (~forest.is_text, forest.is_text)
    ]
    return np.concatenate([unary_counts, *pairwise_counts])


def _infer_marginals(forest: _Forest, model: ContentModel, evidence=0) -> Marginals:
    log_odds = model.weights[forest.features].sum(axis=1) + evidence
    couplings = model.couplings[forest.is_text.astype(int)]
    return compute_marginals(forest.parents, forest.depths, log_odds, couplings)


def _build_forest(nodes: list[Node], regions: list[str]) -> _Forest:
    parents, depths, is_text = zip(
        *((node.parent, node.depth, bool(node.text)) for node in nodes)
    )
    return _Forest(
        *map(np.array, (parents, depths, is_text)),
        extract_node_features(nodes, regions),
    )


def _concat_forests(forests: Sequence[_Forest]) -> _Forest:
    sizes = [len(forest.parents) for forest in forests]
    combined = _Forest(*map(np.concatenate, zip(*forests)))
    return combined._replace(
        parents=combined.parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
