"""Deduplicate passages across documents using content-defined chunking, keeping the earliest document's copy.

A rolling gear hash (Xia et al., 2014) is computed over each text. A chunk ends before each word where that
hash is lower than at the two words on either side (Bjørner, Blass and Gurevich, 2010), so chunks have at
least three words and five on average. A boundary depends only on the surrounding text, so an insertion
doesn't shift boundaries elsewhere. Chunks are deduplicated by digest, and long runs of duplicates are removed.

Chunks are compared by digest only, and texts are shuffled once, for trimming. The first and last
few words of a passage share their chunks with other text, so they are not removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    when,
)

from galewire.llm.batches import (
    byte_lengths,
    cut,
    sizes_to_offsets,
    mix64,
    slices_by_size,
    utf8_buffers,
)
from galewire.llm.frames import wrap_row, read_table, prepare_text_for_udf, unwrap_row
from galewire.operators.sizing import checkpoint
from galewire.operators.skew import salted_join

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_BOUNDARY_WINDOW_WORDS = 2
# UTF-8 lead bytes from this value up encode the scripts that don't put spaces between words.
_FIRST_IDEOGRAPH_BYTE = 0xE3

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TRIM_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", _SPANS_TYPE)])


class Chunks(NamedTuple):
    """The ordered chunks of a batch of texts: source ``row``, ``size`` in bytes, count of ``words`` and ``digest``."""

    row: np.ndarray
    size: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte. The 16-bit hash depends only on the last 16 bytes."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def _word_hashes(
    data: np.ndarray, word_starts: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the gear hash at each word's first byte, excluding any carryover from preceding texts."""
    hashes = gear_hashes(data)
    carryover = np.where(text_starts > 0, hashes[text_starts - 1], 0) << np.minimum(
        word_starts - text_starts + 1, 16
    )
    return hashes[word_starts] - carryover.astype(np.uint16)


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split each text into chunks that cover it fully. ASCII whitespace delimits words; each ideograph is also a word."""
    data, offsets = utf8_buffers(texts)
    after_whitespace = np.append(True, data <= ord(" "))
    after_whitespace[offsets] = True
    word_starts = np.flatnonzero(
        after_whitespace[:-1] & (data > ord(" ")) | (data >= _FIRST_IDEOGRAPH_BYTE)
    )
    text_starts = np.repeat(
        offsets[:-1], np.diff(np.searchsorted(word_starts, offsets))
    )
    hashes = _word_hashes(data, word_starts, text_starts)
    is_local_min = np.ones(len(word_starts), bool)
    for lag in range(1, _BOUNDARY_WINDOW_WORDS + 1):
        same_text = text_starts[lag:] == text_starts[:-lag]
        is_local_min[lag:] &= same_text & (hashes[lag:] < hashes[:-lag])
        is_local_min[:-lag] &= same_text & (hashes[:-lag] < hashes[lag:])
        is_local_min[:lag] = is_local_min[-lag:] = False
    boundaries = np.sort(np.concatenate([offsets, word_starts[is_local_min]]))
    boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
    digests = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            cut(data, boundaries).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Chunks(
        rows,
        np.diff(boundaries),
        np.diff(np.searchsorted(word_starts, boundaries)),
        digests.view(np.int64),
    )


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk. ``settled`` flags chunks that also occur under a smaller ``doc_id`` in the same batch."""
    for batch in batches:
        parts = [
            (row_slice.start, chunk_texts(batch["text"][row_slice]))
            for row_slice in slices_by_size(byte_lengths(batch["text"]))
        ]
        doc_ids = batch["doc_id"].to_numpy()[
            np.concatenate([start + part.row for start, part in parts])
        ]
        digests = np.concatenate([part.digest for _, part in parts])
        digest_codes = pa.array(digests).dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(digest_codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, digest_codes, doc_ids)
        word_counts = np.concatenate([part.words for _, part in parts]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "digest": digests,
                "words": word_counts,
                "settled": doc_ids > min_doc_ids[digest_codes],
            }
        )


def duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``digest`` and ``words`` of each chunk that also occurs in a document with a smaller id.

    For each digest, only one document per batch is compared across batches. The rest are already known
    duplicates and are also partitioned by document, so even a passage found in every text causes no skew.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        prepare_text_for_udf("text").alias("text"),
    ).dropna()
    chunks = texts.mapInArrow(
        _digest_rows, "doc_id long, digest long, words int, settled boolean"
    )
    digest_window = Window.partitionBy("digest", when(col("settled"), col("doc_id")))
    with_earliest = chunks.withColumn("earliest", F.min("doc_id").over(digest_window))
    return with_earliest.filter("settled OR doc_id > earliest").select(
        "doc_id", "digest", "words"
    )


def _remove_duplicate_spans(
    text: bytes, chunks: Chunks, duplicates: np.ndarray, min_words: int
) -> dict | None:
    is_duplicate = (
        duplicates.take(np.searchsorted(duplicates, chunks.digest), mode="clip")
        == chunks.digest
    )
    runs = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False)).reshape(
        -1, 2
    )
    runs = runs[np.diff(sizes_to_offsets(chunks.words)[runs]).ravel() >= min_words]
    if not len(runs):
        return None
    boundaries = [0, *sizes_to_offsets(chunks.size)[runs].ravel().tolist(), len(text)]
    parts = [text[start:end].decode() for start, end in zip(boundaries, boundaries[1:])]
    spans = np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2)
    return {"text": "".join(parts[::2]), "spans": list(map(tuple, spans.tolist()))}


def remove_repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Remove runs of :func:`duplicate_chunks` with at least ``min_words`` words from each ``text``.

    The default removes passages of over 50 words and keeps common sentences. ``removed_spans`` lists the removed
    ranges, as ``start`` and ``end`` in code points of the original, and overwrites any column of that name.
    All rows and other columns are preserved. The smallest ``doc_id`` keeps a passage, and a later exact duplicate
    becomes empty. Passages aren't deduplicated within a text or between rows with the same id. Null or
    empty texts are unchanged, and rows with a null id are excluded from deduplication.
    """

    @arrow_udf("text string, spans array<struct<start: long, end: long>>")
    def trim(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_texts, batch_duplicates in batches:
            for row_slice in slices_by_size(byte_lengths(batch_texts)):
                texts = batch_texts[row_slice]
                duplicates = batch_duplicates[row_slice]
                chunks, trimmed = chunk_texts(texts), [None] * len(texts)
                offsets = np.searchsorted(chunks.row, np.arange(len(texts) + 1))
                for row in np.flatnonzero(np.diff(offsets)):
                    row_chunks = Chunks(
                        *(column[offsets[row] : offsets[row + 1]] for column in chunks)
                    )
                    trimmed[row] = _remove_duplicate_spans(
                        texts[row].as_py(),
                        row_chunks,
                        duplicates[row].values.to_numpy(),
                        min_words,
                    )
                yield pa.array(trimmed, _TRIM_RESULT_TYPE)

    # The size of each collected digest set is bounded by the document's length.
    per_document = duplicate_chunks(docs).groupBy("doc_id")
    doc_duplicates = per_document.agg(
        sort_array(collect_set("digest")).alias("duplicates"),
        F.sum("words").alias("words"),
    )
    candidates = checkpoint(
        doc_duplicates.filter(col("words") >= min_words).drop("words")
    )
    joined = salted_join(wrap_row(docs, "doc_id"), candidates, "doc_id", "left")
    candidate_text = (
        when(col("duplicates").isNull(), "")
        .otherwise(prepare_text_for_udf("row.text"))
        .cast("binary")
    )
    return unwrap_row(
        joined.withColumn("trimmed", trim(candidate_text, "duplicates")),
        text=coalesce("trimmed.text", "row.text"),
        removed_spans=coalesce("trimmed.spans", array()),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text after passage deduplication, with the removed spans and character count."""
    trimmed = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return trimmed.withColumn(
        "removed_chars",
        expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)"),
    )
