"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and N-best A* search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from galewire.llm.batches import list_array_from_offsets, sizes_to_offsets, utf8_buffers

# This byte never occurs in valid UTF-8, so it is safe to use as a separator.
_WORD_SEPARATOR = 0xFF
_NO_PIECE = -1
_UNREACHABLE_SCORE = -1e12
_BYTE_PENALTY = 10.0
# Scores are quantized to this step so that sums are exact and rounding errors cannot affect ties.
_SCORE_STEP = 2.0**-16


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the bytes and log probability of each id, plus the ordinary, byte and unknown ids."""

    spellings: list[bytes]
    scores: np.ndarray
    ordinary_ids: list[int]
    byte_ids: list[int]
    unknown_id: int

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a model with byte fallback. BPE models store only ranks, so their scores are derived from Zipf's law."""
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError(f"The model {path} has no byte fallback.")
        pieces = (
            "" if processor.is_control(id_) else processor.id_to_piece(id_)
            for id_ in ids
        )
        piece_bytes = [piece.replace("▁", " ").encode() for piece in pieces]
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, id_ in enumerate(byte_ids):
            piece_bytes[id_] = bytes([byte])
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ordinary_ids = [
            id_
            for id_ in ids
            if not any(is_reserved(id_) for is_reserved in reserved_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ordinary_ids) + 1)
            scores[ordinary_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_ids] = scores[ordinary_ids].min() - _BYTE_PENALTY
        return PieceModel(
            piece_bytes,
            (scores / _SCORE_STEP).round() * _SCORE_STEP,
            ordinary_ids,
            byte_ids,
            processor.unk_id(),
        )


class PieceTrie:
    """A byte-level trie of a model's pieces, stored as a transition table for vectorized traversal."""

    def __init__(self, model: PieceModel):
        pieces = [model.spellings[id_] for id_ in model.ordinary_ids]
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.steps = np.zeros((len(state_by_prefix), 256), np.int32)
        self.joinable = np.zeros((256, 256), bool)
        for prefix in prefixes[1:]:
            self.steps[state_by_prefix[prefix[:-1]], prefix[-1]] = state_by_prefix[
                prefix
            ]
            if len(prefix) > 1:
                self.joinable[prefix[-2], prefix[-1]] = True
        self.joinable[:, 0x80:0xC0] = True
        self.pieces = np.full(len(state_by_prefix), _NO_PIECE, np.int32)
        self.pieces[[state_by_prefix[piece] for piece in pieces]] = model.ordinary_ids
        self.longest = max(4, *map(len, pieces))
        self.scores = np.append(model.scores, _UNREACHABLE_SCORE)
        self.byte_ids = np.array(model.byte_ids)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts: boundaries that no piece or character spans, so every path visits them."""
        return np.append(
            True, ~self.joinable.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )[: len(data)]


class Lattice:
    """A lattice over concatenated words, with a node after each byte and an edge for each piece that ends there."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = utf8_buffers(words)
        self._trie = trie
        self._data = np.insert(data, offsets, _WORD_SEPARATOR)
        self._starts = offsets[:-1] + np.arange(len(words))
        self._ends = offsets[1:] + np.arange(len(words))
        self._edges = self._find_edges()
        self._forward, self._step, self._lead = self._viterbi()

    def _find_edges(self) -> np.ndarray:
        """Build the edge table: ``edges[size - 1, node]`` is the id of the ``size``-byte piece ending at ``node``."""
        data, trie = self._data, self._trie
        edges = np.full((trie.longest, len(data)), _NO_PIECE, np.int32)
        nodes = np.flatnonzero(data != _WORD_SEPARATOR) - 1
        states = 0
        for edge_row in edges:
            states = trie.steps[states, data[nodes + 1]]
            nodes = nodes[states > 0] + 1
            states = states[states > 0]
            edge_row[nodes] = trie.pieces[states]
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        sizes = np.diff(char_starts, append=len(data))
        is_oov = np.repeat(
            edges[sizes - 1, char_starts + sizes - 1] == _NO_PIECE, sizes
        ) & (data != _WORD_SEPARATOR)
        edges[0, is_oov] = trie.byte_ids[data[is_oov]]
        return edges[
            : 1 + np.flatnonzero((edges != _NO_PIECE).any(axis=1)).max(initial=0)
        ]

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score within its word, best incoming edge size, and margin over the next best."""
        forward = np.zeros(len(self._data))
        step_sizes = np.zeros(len(self._data), int)
        margins = np.zeros(len(self._data))
        nodes = self._starts
        for position in count(1):
            if not len(nodes := nodes[self._data[nodes + 1] != _WORD_SEPARATOR] + 1):
                return forward, step_sizes, margins
            sizes = np.arange(min(position, len(self._edges)), 0, -1)
            scores = (
                forward[nodes[:, None] - sizes]
                + self._trie.scores[self._edges[sizes - 1, nodes[:, None]]]
            )
            best_idx = np.arange(len(nodes)), scores.argmax(axis=1)
            forward[nodes], step_sizes[nodes] = scores[best_idx], sizes[best_idx[1]]
            scores[best_idx] = _UNREACHABLE_SCORE
            margins[nodes] = forward[nodes] - scores[best_idx[0], scores.argmax(axis=1)]

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best pieces, score, and margin over the second-best path. Ties prefer longer pieces."""
        on_path = np.zeros(len(self._data), bool)
        nodes = self._ends
        while len(nodes := nodes[self._step[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._step[nodes]
        nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        pieces = list_array_from_offsets(
            offsets, self._edges[self._step[nodes] - 1, nodes]
        )
        return (
            pieces,
            self._forward[self._ends],
            np.minimum.reduceat(self._lead[nodes], offsets[:-1]),
        )

    @cached_property
    def _ahead(self) -> list[float]:
        """The best cumulative score from the start of the first word to each node, used as the A* heuristic."""
        prefix_scores = np.cumsum(
            np.bincount(self._ends + 1, self._forward[self._ends], len(self._data))
        )
        return (self._forward + prefix_scores).tolist()

    def _arrivals(self, node: int) -> list[tuple[int, int, float]]:
        """Return a node's incoming edges as (source node, piece, score). A word start links to the previous word."""
        pieces = enumerate(self._edges[:, node].tolist(), 1)
        get_score = self._trie.scores.item
        edges = [
            (node - size, piece, get_score(piece))
            for size, piece in pieces
            if piece != _NO_PIECE
        ]
        return edges or [(node - 1, _NO_PIECE, 0.0)]

    def ranked_paths(self, words: range) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a range of consecutive words as (score, pieces per word), best first.

        A* searches backward from the end. A node's Viterbi score is an exact heuristic for the rest
        of a partial path, so no path is expanded unnecessarily (Nagata, 1994).
        """
        heuristic = self._ahead
        start = int(self._starts[words[0]])
        end = int(self._ends[words[-1]])
        tiebreaker = count()
        queue = [(-heuristic[end], end, next(tiebreaker), 0.0, ())]
        while queue:
            _, node, _, score, path = heappop(queue)
            if node == start:
                pieces = [[]]
                while path:
                    piece, path = path
                    if piece == _NO_PIECE:
                        pieces.append([])
                    else:
                        pieces[-1].append(piece)
                yield score, pieces
                continue
            for source, piece, edge_score in self._arrivals(node):
                if heuristic[source] > _UNREACHABLE_SCORE / 2:
                    heappush(
                        queue,
                        (
                            -score - edge_score - heuristic[source],
                            source,
                            next(tiebreaker),
                            score + edge_score,
                            (piece, path),
                        ),
                    )
