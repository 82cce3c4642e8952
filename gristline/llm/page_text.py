"""Main-text extraction from web pages using a tree-structured conditional random field (CRF).

Each node has a binary content label and a unary potential computed from its features. A pairwise potential rewards a
parent and child for having the same label, so a two-word paragraph inside an article is kept while a long one in a
sidebar is dropped. On a tree, one upward and one downward sum-product pass give each node's exact marginal.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from gristline.llm.batches import map_column, to_python_list
from gristline.llm.frames import bounded_sample, stage
from gristline.llm.page_tree import MarkupHint, Forest
from gristline.reporting import log

# Mean of the Gaussian prior on the weights. Weights stay at these values where the training data gives no evidence.
PRIOR_WEIGHTS = {
    "element": -1.0,
    "text": -2.0,
    "prose_tag": 1.0,
    "run_length": 3.0,
    "link_share": -4.0,
    "page_share": 1.0,
    "in_main": 8.0,
    "beside_main": -8.0,
    "in_furniture": -16.0,
}
# Pairwise weights for matching the parent's label, for element nodes and text nodes respectively.
PRIOR_COUPLINGS = (1.5, 2.0)
PRIOR_STRENGTH = 0.05
MAX_TRAINING_PAGE_CHARS = 200_000

_MAX_STEPS, _TOLERANCE = 500, 1e-3
# Augment the training data by masking markup hints, so the model generalizes to pages that have none.
_CUE_MASKS = ((), (MarkupHint.MAIN,), (MarkupHint.MAIN, MarkupHint.FURNITURE))


class PageModel(NamedTuple):
    """CRF parameters: the feature weights, in `PRIOR_WEIGHTS` order, and the two pairwise couplings."""

    weights: np.ndarray
    couplings: np.ndarray


class Beliefs(NamedTuple):
    """Per-node marginals of being content and of matching the parent's label, plus the log partition function."""

    content: np.ndarray
    agreement: np.ndarray
    log_partition: float


def sum_product(
    forest: Forest, potentials: np.ndarray, couplings: np.ndarray
) -> Beliefs:
    """Compute exact marginals with sum-product belief propagation.

    A labelling scores `potentials` for content nodes and `couplings` for nodes that match their parent's label.
    Messages are log odds. The computation is vectorized across all pages, one tree level at a time.
    """
    subtree_logits = potentials.copy()
    up_messages = np.zeros(len(potentials))
    log_partition = 0.0
    for level in reversed(forest.levels):
        log_normalizer = np.logaddexp(couplings[level], subtree_logits[level])
        up_messages[level] = (
            np.logaddexp(0, subtree_logits[level] + couplings[level]) - log_normalizer
        )
        np.add.at(subtree_logits, forest.parent[level], up_messages[level])
        log_partition += log_normalizer.sum()
    log_partition += np.logaddexp(0, subtree_logits[forest.parent < 0]).sum()

    logits = subtree_logits.copy()
    agreement = np.zeros(len(potentials))
    for level in forest.levels:
        outside = logits[forest.parent[level]] - up_messages[level]
        inside = subtree_logits[level]
        coupling = couplings[level]
        logits[level] += np.logaddexp(0, outside + coupling) - np.logaddexp(
            coupling, outside
        )
        agreement[level] = _sigmoid(
            coupling + np.logaddexp(0, outside + inside) - np.logaddexp(outside, inside)
        )
    return Beliefs(_sigmoid(logits), agreement, log_partition)


def sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample up to `max_pages` pages by hash, then drop those longer than `MAX_TRAINING_PAGE_CHARS`."""
    sample = bounded_sample(
        pages,
        max_pages,
        *(name for name in ("page_id", "html") if name in pages.columns),
    )
    return stage(
        sample.filter(length("html") <= MAX_TRAINING_PAGE_CHARS), "sampled-pages"
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return `html` and main `text` for pages with main-content markup, as weak labels in place of manual ones."""

    def extract_marked_text(html: pa.Array) -> list:
        forest = Forest(to_python_list(html))
        return [html, forest.page_texts(forest.zone == MarkupHint.MAIN)]

    return map_column(
        pages.select("html"), "html", "html string, text string", extract_marked_text
    ).filter(col("text") != "")


def fit_page_model(labelled: DataFrame, max_pages: int = 200) -> PageModel:
    """Fit the maximum a posteriori (MAP) model on the `html` and main `text` of up to `max_pages` sampled pages.

    Return the prior if there are no labelled pages.
    """
    sample = (
        sample_pages(labelled.select("html", "text").dropna(), max_pages)
        .toArrow()
        .sort_by("html")
    )
    prior = np.array([*PRIOR_WEIGHTS.values(), *PRIOR_COUPLINGS])
    if not sample.num_rows:
        return _to_page_model(prior)
    forest = Forest(sample["html"].to_pylist())
    labels = _label_nodes(forest, sample["text"].to_pylist())
    edge_types = (
        np.stack([~forest.is_text, forest.is_text], axis=1)
        & (forest.parent >= 0)[:, None]
    )
    agreement_counts = (labels == labels[forest.parent]).astype(float) @ edge_types
    feature_matrices = [
        _build_feature_matrix(forest, masked_hints) for masked_hints in _CUE_MASKS
    ]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = _to_page_model(parameters)
        n_examples = len(feature_matrices) * forest.n_pages
        loss = PRIOR_STRENGTH / 2 * np.sum((parameters - prior) ** 2)
        gradient = PRIOR_STRENGTH * (parameters - prior)
        for features in feature_matrices:
            beliefs = _compute_beliefs(forest, features, model)
            observed = np.append(labels @ features, agreement_counts)
            loss += (beliefs.log_partition - observed @ parameters) / n_examples
            gradient += (
                np.append(beliefs.content @ features, beliefs.agreement @ edge_types)
                - observed
            ) / n_examples
        return loss, gradient

    return _to_page_model(_minimise(loss_and_gradient, prior))


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Return `page_id`, `url`, `text` and `confidence` for every row of `pages`; other columns are ignored.

    `text` contains the text nodes with a content probability above 0.5, one block per line, with character references
    decoded and whitespace collapsed. `confidence` is the character-weighted mean probability of the predicted labels.
    Null, empty and textless pages return an empty string with confidence 1. Malformed HTML is parsed on a best-effort
    basis, with no limit on length or depth. Duplicate rows are preserved, and empty input produces empty output.
    """

    def extract_batch(html: pa.Array) -> list:
        forest = Forest(to_python_list(html))
        probs = _compute_beliefs(forest, _build_feature_matrix(forest), model).content
        expected_errors = np.bincount(
            forest.page, forest.chars * np.minimum(probs, 1 - probs)
        )
        return [
            forest.page_texts(probs > 0.5),
            1 - expected_errors / np.maximum(np.bincount(forest.page, forest.chars), 1),
        ]

    return map_column(
        pages.select("page_id", "url", "html"),
        "html",
        "text string, confidence double",
        extract_batch,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _to_page_model(parameters: np.ndarray) -> PageModel:
    return PageModel(*np.split(parameters, [len(PRIOR_WEIGHTS)]))


def _build_feature_matrix(
    forest: Forest, masked_hints: tuple[MarkupHint, ...] = ()
) -> np.ndarray:
    features = forest.features(masked_hints)
    return np.stack([features[name] for name in PRIOR_WEIGHTS], axis=1, dtype=float)


def _compute_beliefs(forest: Forest, features: np.ndarray, model: PageModel) -> Beliefs:
    return sum_product(
        forest, features @ model.weights, model.couplings[forest.is_text.astype(int)]
    )


def _label_nodes(forest: Forest, texts: list[str]) -> np.ndarray:
    """Label as content the text nodes of blocks found in `texts`, and elements up to their lowest common ancestor."""
    lines = [set(text.split("\n")) for text in texts]
    matched = np.zeros(len(forest.parent), bool)
    for mask in (forest.is_text, forest.zone != MarkupHint.FURNITURE):
        for page, nodes, text in forest.blocks(mask):
            matched[nodes] |= text in lines[page]
    n_matched = forest.subtree_sums(matched)
    is_common_ancestor = (
        (n_matched == n_matched[forest.parent < 0][forest.page])
        & ~forest.is_text
        & (forest.parent >= 0)
    )
    labels = n_matched > 0
    labels[forest.parent[is_common_ancestor]] = False
    return labels


def _minimise(loss_and_gradient, x0: np.ndarray) -> np.ndarray:
    """Minimize a smooth, strictly convex loss using BFGS with a backtracking line search."""
    x, (loss, gradient), inv_hessian = x0, loss_and_gradient(x0), np.eye(len(x0))
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < _TOLERANCE:
            return x
        step = -inv_hessian @ gradient
        while (trial := loss_and_gradient(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = np.eye(len(x0)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        x, (loss, gradient) = x + step, trial
    log.warning("The page model did not settle in %d steps.", _MAX_STEPS)
    return x
