"""Extract node features from a batch of page trees, as arrays for the model in :mod:`galewire.llm.main_text`."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise
from operator import attrgetter

import numpy as np

from galewire.llm.batches import sizes_to_offsets
from galewire.llm.page_tree import HINTS, KINDS, PageTree

# Common boilerplate phrases. Only short blocks are matched against this pattern.
_BOILERPLATE_PATTERN = re.compile(
    r"©|rights reserved|cookie|privacy policy|advertisement|sponsored|subscribe|newsletter|sign (?:in|up)|log in"
    r"|share this|read more|related |comments?\b|reply\b|says:|wrote:|\bago\b|^by |^posted "
)
_SHORT_BLOCK = 160
_PROSE_CHARS = 60
_BRAND_CHARS = 20
_KIND_INDEX = {name: index for index, name in enumerate(KINDS)}


class Forest:
    """The nodes of a batch of pages in document order, with ``parent`` indices and ``levels`` grouping them by depth.

    Siblings with the same tag and class share a group id in ``likes`` and split their parent's weight (``votes``).
    """

    def __init__(self, pages: Iterable[str]):
        trees = [PageTree(html) for html in pages]
        nodes = [node for tree in trees for node in tree.nodes]
        self.offsets = sizes_to_offsets(np.array([len(tree.nodes) for tree in trees]))
        self.page = np.repeat(np.arange(len(trees)), np.diff(self.offsets))
        self.titles = [tree.title for tree in trees]
        self.texts = [node.text for node in nodes]
        get_numeric_fields = attrgetter(
            "parent", "depth", "kind", "hints", "style", "linked_chars", "controls"
        )
        table = np.array([get_numeric_fields(node) for node in nodes])
        parent, depth, self.kind, self.hints, self.style, self.linked, self.controls = (
            table.T
        )
        self.parent = parent + self.offsets[self.page]
        by_depth = np.argsort(depth, stable=True)
        self.levels = [
            by_depth[start:end]
            for start, end in pairwise(sizes_to_offsets(np.bincount(depth)))
        ]
        self.likes = np.unique(
            self.parent * (self.style.max() + 1) + self.style, return_inverse=True
        )[1]
        self.votes = 1 / np.bincount(self.likes)[self.likes]
        for level in self.levels[1:]:
            self.votes[level] *= self.votes[self.parent[level]]

    def summed_up(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        totals = values.astype(float)
        for level in reversed(self.levels[1:]):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def passed_down(self, flags: np.ndarray) -> np.ndarray:
        """Propagate each node's flags to all of its descendants."""
        flags = flags.copy()
        for level in self.levels[1:]:
            flags[level] |= flags[self.parent[level]]
        return flags

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each page, if its score is positive."""
        best_nodes = np.lexsort((-scores.astype(float), self.page))[self.offsets[:-1]]
        return (
            np.bincount(best_nodes[scores[best_nodes] > 0], minlength=len(scores)) > 0
        )

    def from_there_on(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes at or after the first flagged node of their page."""
        prefix_counts = sizes_to_offsets(flags)
        return prefix_counts[1:] > prefix_counts[self.offsets[self.page]]

    def lowest(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the flagged nodes that have no flagged child."""
        children = flags & (self.kind != _KIND_INDEX["page"])
        return flags & (np.bincount(self.parent[children], minlength=len(flags)) == 0)


def _kind_mask(kinds: np.ndarray, *names: str) -> np.ndarray:
    return np.isin(kinds, [_KIND_INDEX[name] for name in names])


def _text_features(text: str, title: str) -> tuple[int, bool, bool, bool]:
    if not text:
        return 0, False, False, False
    is_boilerplate = len(text) < _SHORT_BLOCK and bool(
        _BOILERPLATE_PATTERN.search(text.lower())
    )
    return (
        len(text),
        text[-1] in '.!?"”。',
        is_boilerplate,
        len(title) < 3 * len(text) and text in title,
    )


def _landmark_features(
    forest: Forest, own_unlinked: np.ndarray, unlinked: np.ndarray, in_title: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the likely headline, the lead, and the container with the most prose."""
    kind = forest.kind
    parent = forest.parent
    num_nodes = len(forest.kind)
    is_title = kind == _KIND_INDEX["title"]
    is_page = kind == _KIND_INDEX["page"]
    is_wrapper = (forest.summed_up(is_title) > 0) | (
        unlinked == unlinked[is_page][forest.page]
    )
    is_boilerplate = (
        _kind_mask(kind, "menu", "footer", "aside") | (forest.hints > 1) & ~is_wrapper
    )
    flags = [
        is_title,
        kind == _KIND_INDEX["heading"],
        _kind_mask(kind, "article", "main"),
        is_boilerplate,
    ]
    in_h1, in_heading, in_article, in_boilerplate = forest.passed_down(
        np.column_stack(flags)
    ).T
    headline_score = (
        (own_unlinked > 0)
        * (3 * in_h1 + in_title * (1 + in_heading))
        * (2 + 2 * in_article - in_boilerplate)
    )
    headline = forest.best_of_page(headline_score * (1 + (own_unlinked > _BRAND_CHARS)))
    has_headline = np.bincount(forest.page, headline)[forest.page] > 0
    after_headline = forest.from_there_on(headline) | ~has_headline
    prose_chars = own_unlinked * ~in_boilerplate
    lead = forest.best_of_page(
        np.minimum(prose_chars, _PROSE_CHARS) * (after_headline & ~headline)
    )
    is_wrapped = _kind_mask(kind[parent], "paragraph", "quotation") | (
        unlinked[parent] == own_unlinked
    )
    container = np.where(is_wrapped, parent[parent], parent)
    top_container = forest.best_of_page(np.bincount(container, prose_chars, num_nodes))
    has_landmark = (
        forest.summed_up(
            np.column_stack(
                [headline, lead, top_container, kind == _KIND_INDEX["article"]]
            )
        )
        > 0
    )
    content_root = forest.lowest(has_landmark[:, 0] & has_landmark[:, 1])
    regions = np.column_stack(
        [
            top_container,
            content_root,
            np.bincount(container[lead], minlength=num_nodes) > 0,
        ]
    )
    position_flags = [
        after_headline,
        forest.from_there_on(lead),
        in_article,
        in_boilerplate,
    ]
    return [
        has_landmark,
        regions,
        regions[parent],
        forest.passed_down(regions),
        *position_flags,
    ]


def node_features(forest: Forest) -> np.ndarray:
    """Return a row of binary features per node, covering markup, text length and type, siblings and position."""
    parent = forest.parent
    is_text = forest.kind == _KIND_INDEX["text"]
    titles = map(forest.titles.__getitem__, forest.page.tolist())
    own_chars, ends_sentence, boilerplate, in_title = np.array(
        [*map(_text_features, forest.texts, titles)]
    ).T
    own_counts = np.column_stack(
        [own_chars, forest.linked, is_text, ends_sentence, boilerplate, forest.controls]
    )
    chars, linked, blocks, sentences, boilerplate, controls = forest.summed_up(
        own_counts
    ).T
    unlinked = chars - linked
    is_repeated = (np.bincount(forest.likes)[forest.likes] > 1) & (blocks > 1)
    page_style_ids = np.unique(
        forest.page * (forest.style.max() + 1) + forest.style, return_inverse=True
    )[1]
    among_paragraphs = (
        np.bincount(parent, unlinked * _kind_mask(forest.kind, "paragraph"))[parent]
        > unlinked
    )

    def binarize(
        values: np.ndarray, *thresholds: float, per: np.ndarray | int = 1
    ) -> np.ndarray:
        return (values / np.maximum(per, 1))[:, None] >= thresholds

    return np.column_stack(
        [
            forest.kind[:, None] == np.arange(len(KINDS)),
            forest.kind[parent, None] == np.arange(len(KINDS)),
            forest.hints[:, None] >> np.arange(len(HINTS)) & 1 > 0,
            forest.hints > 1,
            forest.hints[parent] == 1,
            binarize(unlinked, 0, 1, 20, 60, 200, 600),
            binarize(blocks, 1, 2, 4),
            binarize(unlinked, 30, 100, per=blocks),
            binarize(linked, 0.01, 0.25, 0.5, 0.9, per=chars),
            binarize(sentences, 0.3, 0.6, per=blocks),
            binarize(boilerplate, 0.2, 0.5, per=blocks),
            binarize(controls, 0.3, per=blocks),
            binarize(
                unlinked, 0.1, 0.3, 0.6, 0.9, per=unlinked[forest.offsets[forest.page]]
            ),
            binarize(unlinked, 0.1, 0.5, 0.999, per=unlinked[parent]),
            binarize(
                np.bincount(forest.likes, unlinked)[forest.likes],
                0.1,
                0.3,
                0.5,
                per=unlinked[parent],
            ),
            is_repeated,
            among_paragraphs & _kind_mask(forest.kind, "division"),
            np.bincount(page_style_ids)[page_style_ids]
            > np.bincount(forest.likes)[forest.likes],
            binarize(
                np.bincount(parent, unlinked * is_repeated, len(unlinked)),
                0.6,
                per=unlinked,
            ),
            *_landmark_features(forest, own_chars - forest.linked, unlinked, in_title),
        ]
    )
