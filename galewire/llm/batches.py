"""Array helpers for the work that tasks do on Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20
_ROW_BYTES = 64
_TERM_BITS = 48


def slices_by_size(sizes: np.ndarray, budget: int = _SLICE_BYTES) -> Iterator[slice]:
    """Divide rows into stretches of about ``budget`` bytes, so that working arrays stay small. No row is cut."""
    filled = sizes_to_offsets(sizes + _ROW_BYTES)[:-1] // budget
    edges = [*np.flatnonzero(np.diff(filled, prepend=-1)).tolist(), len(sizes)]
    return (slice(*ends) for ends in pairwise(edges))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def split_batches(
    batches: Iterable[pa.Array], budget: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        texts[rows]
        for texts in batches
        for rows in slices_by_size(byte_lengths(texts), budget)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 within each of some consecutive runs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def list_array_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some non-null texts, end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes between consecutive offsets, without a copy of them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(
    data: np.ndarray, offsets: np.ndarray, opens: np.ndarray
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Cut texts before each byte that ``opens`` a word, so that work on a word is done once however often it occurs.

    Returns the distinct words, which of them each occurrence is, and the texts' offsets in the occurrences.
    """
    is_edge = np.append(opens, True)
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    words = cut(data, edges).dictionary_encode()
    return words.dictionary, words.indices, np.searchsorted(edges, offsets)


def gather_word_lists(
    per_word: pa.ListArray, occurrences: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Undo :func:`distinct_words` for lists: give each text those of its words, end to end."""
    taken = per_word.take(occurrences)
    return list_array_from_offsets(taken.offsets.to_numpy()[offsets], taken.values)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit values, the same on every machine. The constants are those of SplitMix64."""
    mixed = (numbers.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


class Terms:
    """The runs of letters and digits in a slice of texts, in lower case: their ``rows``, and how many ``per_text``."""

    def __init__(self, texts: pa.Array):
        lowered = pc.utf8_lower(texts)
        codes = np.frombuffer(
            " ".join([*lowered.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        inside = np.strings.isalnum(codes.view("<U1"))
        starts, ends = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T
        sizes = ends - starts
        weights = mix64(np.arange(sizes.max(initial=0)))[positions_within_runs(sizes)]
        self._offsets = sizes_to_offsets(sizes)
        self._sums = sizes_to_offsets((weights * codes[inside]).view(np.int64))
        self.per_text = np.diff(
            np.searchsorted(
                starts, sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
            )
        )
        self.rows = np.repeat(np.arange(len(texts)), self.per_text)

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """The hash of each term, or of at most its first ``letters`` letters."""
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        return mix64(
            self._sums[np.minimum(ends, starts + letters) if letters else ends]
            - self._sums[starts]
        )


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, hash and count of each distinct one of the :class:`Terms` of each text, sorted by row and hash."""
    terms = Terms(texts)
    keys = (
        terms.rows.astype(np.uint64) << _TERM_BITS | terms.hashes() >> 64 - _TERM_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    return (
        (keys >> _TERM_BITS).astype(np.int64),
        (keys % 2**_TERM_BITS).astype(np.int64),
        counts,
    )
