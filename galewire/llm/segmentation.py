"""Encode texts into their N-best SentencePiece segmentations, and decode ids back to text.

Multiple segmentations of a text are used for subword regularization (Kudo, 2018). A text's lattice splits
at boundaries that no piece can span, so the forward Viterbi pass runs once per distinct word. The N-best
paths can differ from the best path only in the N - 1 words with the smallest score margins, and the
backward A* search runs over those. The result is exact for whole texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    octet_length,
    reverse,
    size,
    when,
)

from galewire.llm.batches import (
    cut,
    dictionary_encode_words,
    split_batches,
    sizes_to_offsets,
    gather_word_lists,
    slices_by_size,
    utf8_buffers,
)
from galewire.llm.frames import (
    wrap_row,
    read_table,
    prepare_text_for_udf,
    unwrap_row,
    vocabulary_path,
)
from galewire.llm.piece_lattice import Lattice, PieceModel, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

_SEGMENT_BATCH_BYTES = 5 * 2**20
_EDIT_TYPE = pa.struct(
    [("at", pa.int32()), ("replaces", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_SEGMENTATION_SCHEMA = """ids array<int>, score double, decoded binary,
    alternatives array<struct<score: double, edits: array<struct<at: int, replaces: int, ids: array<int>>>>>"""


def _nbest_alternatives(
    lattice: Lattice, words: range, positions: list[int], text_score: float, n: int
) -> list[tuple]:
    if not words:
        return []
    (best_score, best_path), *alternatives = islice(lattice.ranked_paths(words), n)

    def compute_edits(path: list[list[int]]) -> list[tuple]:
        return [
            (position, len(old), new)
            for position, old, new in zip(positions, best_path, path)
            if new != old
        ]

    return [
        (text_score + path_score - best_score, compute_edits(path))
        for path_score, path in alternatives
    ]


def _decode_ids(ids: pa.ListArray, piece_bytes: pa.Array, unknown_id: int) -> pa.Array:
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = utf8_buffers(
        piece_bytes.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unknown_id
            )
        )
    )
    texts = cut(
        data,
        offsets[sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _segment(
    trie: PieceTrie, texts: pa.Array, n: int
) -> tuple[pa.ListArray, pa.Array, pa.ListArray]:
    data, offsets = utf8_buffers(texts)
    words, occurrences, offsets = dictionary_encode_words(
        data, offsets, trie.word_starts(data)
    )
    batch_results = (
        Lattice(trie, batch).best_paths()
        for batch in [*split_batches([words])] or [words]
    )
    pieces, word_scores, margins = zip(*batch_results)
    pieces = pa.concat_arrays(pieces)
    word_ids = occurrences.to_numpy()
    scores = np.diff(
        np.append(0, np.cumsum(np.concatenate(word_scores)[word_ids]))[offsets]
    )
    margins, positions = np.concatenate(margins)[word_ids], sizes_to_offsets(
        pc.list_value_length(pieces).to_numpy()[word_ids]
    )

    candidates = [
        start + np.sort(margins[start:end].argsort(stable=True)[: n - 1])
        for start, end in pairwise(offsets)
    ]
    lattice = Lattice(trie, words.take(word_ids[np.concatenate(candidates)]))
    spans = pairwise(
        sizes_to_offsets(np.array([len(indices) for indices in candidates]))
    )
    alternatives = [
        _nbest_alternatives(
            lattice,
            range(*span),
            (positions[indices] - positions[start]).tolist(),
            score,
            n,
        )
        for span, indices, start, score in zip(spans, candidates, offsets, scores)
    ]
    return (
        gather_word_lists(pieces, occurrences, offsets),
        pa.array(scores),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
    )


def with_segmentations(
    docs: DataFrame, model: PieceModel, n: int = 4, decode: bool = False
) -> DataFrame:
    """Add the best ``ids`` of each ``text``, their log probability ``score``, and up to ``n - 1`` ``alternatives``.

    Alternatives are sorted by descending ``score``, with deterministic tie-breaking. They differ in only
    a few pieces, so they are stored as ``edits``, which :func:`alternative_ids` applies. A space is
    prepended, as in SentencePiece, and no normalization is applied, so every text round-trips exactly.
    If ``decode`` is set, the best ids are also decoded into a ``decoded`` column within the same task.

    Rows are encoded independently. Null or empty text has no ids, no alternatives, and a score of 0.
    Existing columns with the output names are overwritten, and other columns are preserved.
    """
    if n < 1:
        raise ValueError("At least one segmentation must be asked for.")

    @arrow_udf(_SEGMENTATION_SCHEMA)
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PieceTrie(model)
        piece_bytes = pa.array(model.spellings, pa.binary())
        for texts in split_batches(batches, _SEGMENT_BATCH_BYTES):
            ids, scores, alternatives = _segment(trie, texts, n)
            decoded_texts = (
                _decode_ids(ids, piece_bytes, model.unknown_id)
                if decode
                else pa.nulls(len(ids), pa.binary())
            )
            fields = {
                "ids": ids,
                "score": scores,
                "decoded": decoded_texts,
                "alternatives": alternatives,
            }
            yield pa.record_batch(fields).to_struct_array()

    prefixed_text = concat(
        when(octet_length("text") > 0, " ").otherwise(""), prepare_text_for_udf("text")
    )
    segmented = wrap_row(docs, segment(prefixed_text).alias("found"))
    output_cols = {
        name: col("found")[name] for name in ("ids", "score", "alternatives")
    }
    if decode:
        output_cols["decoded"] = col("found.decoded").cast("string")
    return unwrap_row(segmented, **output_cols)


def alternative_ids(ids: Column | str, alternative: Column) -> Column:
    """Reconstruct an alternative's full id sequence by applying its edits to the best ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit.at + edit.replaces + 1, size(acc))
        return concat(F.slice(acc, 1, edit.at), edit.ids, suffix)

    return aggregate(reverse(alternative.edits), ids, apply_edit)


def decoded(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text, removing the leading space added during encoding.

    Null arrays and control ids decode to the empty string, null or out-of-range ids map to the unknown
    piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_bytes = pa.array(model.spellings, pa.binary())
        for batch in batches:
            for row_slice in slices_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            ):
                yield _decode_ids(batch[row_slice], piece_bytes, model.unknown_id)

    return make_valid_utf8(decode_batches(ids).cast("string"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips to the original text."""
    model = PieceModel.load(vocabulary_path(DEFAULT_MODEL))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = {
        "n_pieces": size("ids"),
        "round_trip": col("decoded") == prepare_text_for_udf("text"),
    }
    return (
        with_segmentations(docs, model, decode=True)
        .withColumns(metrics)
        .drop("text", "decoded")
    )
