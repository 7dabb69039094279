"""Extract the main text of web pages with a conditional random field over their DOM trees.

Each node is boilerplate, a frame (an ancestor of the article), or article content. Each parent-child
edge has a potential, log-linear in the child's features, that scores the compatibility of their states.
An upward and a downward pass of sum-product message passing give every node's exact marginal. A text
block is kept if it is more likely content than not, given that its page has an article.

The model is fitted to a bounded sample of labelled pages. Extraction is one pass, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from galewire.llm.batches import split_batches
from galewire.llm.fitting import minimize
from galewire.llm.frames import prepare_text_for_udf
from galewire.llm.page_features import Forest, node_features

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
# Use a low threshold to favor recall: dropping a whole article is worse than keeping a boilerplate block.
_MIN_ARTICLE_THRESHOLD = 0.1


def sum_product(
    forest: Forest, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the node marginals, the parent-child edge marginals and the log partition function.

    ``scores[node, parent state, node state]`` are log potentials. A root's parent is treated as a frame.
    """
    max_scores = scores.max(axis=(1, 2))
    potentials = np.exp((scores - max_scores[:, None, None]).clip(-200))
    log_evidence = np.zeros(scores.shape[:2])
    conditionals = np.empty(scores.shape)
    for level in reversed(forest.levels):
        max_log_evidence = log_evidence[level].max(axis=1, keepdims=True)
        joint = (
            potentials[level] * np.exp(log_evidence[level] - max_log_evidence)[:, None]
        )
        normalizers = joint @ np.ones(len(STATES))
        conditionals[level] = joint / normalizers[:, :, None]
        messages = np.log(normalizers) + max_log_evidence + max_scores[level, None]
        np.add.at(log_evidence, forest.parent[level], messages)

    marginals = np.zeros(log_evidence.shape)
    edge_marginals = np.empty(scores.shape)
    marginals[:, FRAME] = 1
    for level in forest.levels:
        edge_marginals[level] = (
            marginals[forest.parent[level], :, None] * conditionals[level]
        )
        marginals[level] = np.ones(len(STATES)) @ edge_marginals[level]
    return marginals, edge_marginals, messages[:, FRAME].sum()


def _label_states(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Label nodes by matching each main text's blocks to its page. Content starts at their lowest common ancestor."""
    is_target = np.zeros(len(forest.texts), bool)
    for (start, end), text in zip(pairwise(forest.offsets), main_texts):
        page_blocks = set(forest.texts[start:end]) - {""}
        target_blocks = [
            block
            for part in text.split("\n\n")
            if (block := " ".join(part.split())) in page_blocks
        ]
        for node in reversed(range(start, end)):
            if target_blocks and forest.texts[node] == target_blocks[-1]:
                is_target[node] = bool(target_blocks.pop())
    target_counts = forest.summed_up(is_target)
    is_common_ancestor = (
        target_counts == target_counts[forest.offsets[forest.page]]
    ) & ~is_target
    return np.select(
        [target_counts == 0, is_common_ancestor & ~forest.lowest(is_common_ancestor)],
        [BOILERPLATE, FRAME],
        CONTENT,
    )


def _log_potentials(
    features: np.ndarray, vote_weights: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted log potentials and the gradient of the discount term with respect to the raw scores.

    A node's influence on its parent's state is scaled by its vote weight. Otherwise weak evidence
    from a large number of paragraphs or comments would dominate on a long page.
    """
    scores = (
        (features @ weights.astype(np.float32))
        .astype(float)
        .reshape(-1, len(STATES), len(STATES))
    )
    potentials = np.exp(scores.clip(-200, 200))
    discount = 1 - vote_weights[:, None, None]
    normalizers = (potentials @ np.ones(len(STATES)))[:, :, None]
    return scores - discount * np.log(normalizers), potentials * (
        discount / normalizers
    )


def fit_extractor(
    labelled_pages: DataFrame, sample_size: int = 2000, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit the CRF weights to pages' ``html`` and main ``text`` by maximum likelihood.

    At most ``sample_size`` pages are sampled, by content hash. Rows with a null in either column
    are ignored, and ``ValueError`` is raised if no rows remain.
    """
    pages = labelled_pages.select("html", "text").dropna()
    sample = (
        pages.orderBy(xxhash64("html", "text")).limit(sample_size).toArrow().to_pydict()
    )
    if not sample["html"]:
        raise ValueError("There are no labelled pages to learn from.")
    forest = Forest(sample["html"])
    features = node_features(forest).astype(np.float32)
    states = _label_states(forest, sample["text"])
    parent_states = states[forest.parent]
    parent_states[forest.levels[0]] = FRAME
    observed = np.eye(len(STATES) ** 2)[parent_states * len(STATES) + states]

    # Whiten the features so that the optimizer converges in far fewer iterations.
    eigenvalues, eigenvectors = np.linalg.eigh((features.T @ features).astype(float))
    whitening = eigenvectors / np.sqrt(eigenvalues + len(sample["html"]) / 10)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = whitening @ params.reshape(len(whitening), -1)
        scores, discount_grad = _log_potentials(features, forest.votes, weights)
        _, edge_marginals, log_partition = sum_product(forest, scores)
        residuals = edge_marginals - observed.reshape(edge_marginals.shape)
        score_grad = (
            residuals - discount_grad * (residuals @ np.ones(len(STATES)))[:, :, None]
        )
        weight_grad = (
            features.T @ score_grad.reshape(observed.shape).astype(np.float32)
            + l2_penalty * weights
        )
        loss = (
            log_partition
            - scores.ravel() @ observed.ravel()
            + l2_penalty * (weights**2).sum() / 2
        )
        return loss, (whitening.T @ weight_grad).ravel()

    best_params = minimize(
        compute_loss_and_gradient,
        np.zeros(len(whitening) * observed.shape[1]),
        tolerance=1e-3,
    )
    return whitening @ best_params.reshape(len(whitening), -1)


def _extract_main_texts(pages: list[str], weights: np.ndarray) -> list[str]:
    forest = Forest(pages)
    scores, _ = _log_potentials(
        node_features(forest).astype(np.float32), forest.votes, weights
    )
    marginals, _, _ = sum_product(forest, scores)
    # The highest block probability estimates the probability that the page has an article.
    content_probs = marginals[:, CONTENT] * np.array(
        [bool(text) for text in forest.texts]
    )
    is_content = (
        content_probs
        > np.maximum.reduceat(content_probs, forest.offsets[:-1]).clip(
            _MIN_ARTICLE_THRESHOLD
        )[forest.page]
        / 2
    ).tolist()
    blocks = (
        compress(forest.texts[start:end], is_content[start:end])
        for start, end in pairwise(forest.offsets)
    )
    return ["\n\n".join(filter(None, texts)) for texts in blocks]


def with_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text`` with the article blocks of each full ``html`` page, in page order and separated by blank lines.

    Character references are decoded, and whitespace and line breaks within a block collapse to one space.
    Rows are processed independently, including duplicates. A null or empty page, or one without an article,
    yields an empty string. An existing ``text`` column is replaced, and other columns are preserved.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(batches):
            yield pa.array(_extract_main_texts(chunk.to_pylist(), weights), pa.string())

    return pages.withColumn("text", extract(prepare_text_for_udf("html")))
