"""I-Match document fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kołcz et al., 2004).

Very common and very rare terms carry little information, so the lexicon is limited to a range of
inverse document frequency (IDF). A signature is the hash of a text's sorted distinct terms in one
subset of that lexicon, and is unaffected by edits to terms outside the subset.

The first subset is the whole lexicon. The others are random samples of decreasing size, down to
1/2,000 of it, so that texts of any length have signatures that are robust even to large edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    zip_with,
)

from galewire.llm.batches import (
    cut,
    split_batches,
    list_array_from_offsets,
    mix64,
    term_counts,
)
from galewire.llm.frames import wrap_row, prepare_text_for_udf, unwrap_row
from galewire.operators.sizing import MeasuredFrame, checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join

SUBSET_FRACTIONS = np.geomspace(1, 1 / 2000, 64)
_SUBSET_KEYS = mix64(np.arange(len(SUBSET_FRACTIONS))) | 1
_COMPARED_SUBSETS = 16
_COUNT_BUFFER_SIZE = 2**22


@dataclass(frozen=True)
class Lexicon:
    """The hashes of the terms within the IDF range, stored in the column ``term``."""

    terms: MeasuredFrame

    @cached_property
    def shared(self) -> Broadcast:
        """Broadcast the sorted term hashes plus a max-value sentinel. The lexicon must be small enough to broadcast."""
        terms = np.sort(self.terms.frame.toArrow()["term"].to_numpy())
        return self.terms.frame.sparkSession.sparkContext.broadcast(
            np.append(terms, np.iinfo(np.int64).max)
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["term", "documents"],
        )

    buffer = []
    for texts in split_batches(batch["text"] for batch in batches):
        buffer.append(term_counts(texts)[1])
        if sum(map(len, buffer)) >= _COUNT_BUFFER_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 10.0
) -> Lexicon:
    """Build a lexicon of the terms in ``text`` with ``min_idf <= ln(total rows / rows with the term) <= max_idf``.

    Terms are lowercase alphanumeric runs. Null texts and duplicate rows count as rows. Regardless of corpus
    size, the lexicon holds at most ``exp(max_idf)`` times the average number of distinct terms per text.
    """
    texts = docs.select(prepare_text_for_udf("text").alias("text"))
    counts = texts.mapInArrow(
        _count_document_frequencies, "term long, documents long"
    ).groupBy("term")
    num_docs = texts.count()
    in_idf_range = F.sum("documents").between(
        num_docs * math.exp(-max_idf), num_docs * math.exp(-min_idf)
    )
    return Lexicon(
        measure(
            counts.agg(in_idf_range.alias("in_band")).filter("in_band").select("term")
        )
    )


def in_subset(terms: np.ndarray, subset: int) -> np.ndarray:
    """Return a mask of the term hashes that belong to the given random subset of the lexicon."""
    return terms.view(np.uint64) * _SUBSET_KEYS[subset] <= np.uint64(
        int(SUBSET_FRACTIONS[subset] * 2.0**64) - 1
    )


def _compute_signatures(
    num_texts: int, rows: np.ndarray, terms: np.ndarray, in_lexicon: np.ndarray
) -> pa.ListArray:
    """Compute each text's signatures from its distinct terms, presorted by row and hash. Empty subsets yield 0."""
    term_mask = (
        in_lexicon | (np.bincount(rows[in_lexicon], minlength=num_texts) == 0)[rows]
    )
    rows, terms = rows[term_mask], terms[term_mask]
    signatures = np.zeros((num_texts, len(SUBSET_FRACTIONS)), np.uint64)
    for subset in range(len(SUBSET_FRACTIONS)):
        indices = np.flatnonzero(in_subset(terms, subset))
        row_starts = np.flatnonzero(np.diff(rows[indices], prepend=-1))
        sorted_terms = cut(
            terms[indices].astype("<i8").view(np.uint8),
            np.append(row_starts, len(indices)) * 8,
        )
        digests = map(
            xxhash.xxh3_64_intdigest, sorted_terms.to_numpy(zero_copy_only=False)
        )
        signatures[rows[indices[row_starts]], subset] = np.fromiter(digests, np.uint64)
    return list_array_from_offsets(
        np.arange(num_texts + 1) * len(SUBSET_FRACTIONS),
        signatures.view(np.int64).ravel(),
    )


def _signatures_via_broadcast(text: Column, lexicon: Broadcast) -> Column:
    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        rows, terms, _ = term_counts(texts)
        order = np.argsort(terms)
        in_lexicon = np.empty(len(terms), bool)
        in_lexicon[order] = (
            lexicon.value[np.searchsorted(lexicon.value, terms[order])] == terms[order]
        )
        return _compute_signatures(len(texts), rows, terms, in_lexicon)

    @arrow_udf("array<long>")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [fingerprint_chunk(chunk) for chunk in split_batches([texts])]
        )

    return fingerprint_batch(text)


def _signatures_via_join(
    docs: DataFrame, text: Column, lexicon: MeasuredFrame
) -> DataFrame:
    @arrow_udf("array<long>")
    def get_distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            rows, terms, _ = term_counts(texts)
            yield list_array_from_offsets(
                np.searchsorted(rows, np.arange(len(texts) + 1)), terms
            )

    @arrow_udf("array<long>")
    def fingerprint_batch(term_lists: pa.Array) -> pa.Array:
        terms, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in term_lists.flatten().flatten()
        )
        return _compute_signatures(
            len(term_lists),
            pc.list_parent_indices(term_lists).to_numpy(),
            terms,
            in_lexicon,
        )

    keyed_docs = docs.withColumn("content", unhex(sha2(text, 256)))
    terms = checkpoint(
        keyed_docs.select(
            "content", get_distinct_terms(text).alias("terms")
        ).dropDuplicates(["content"])
    )
    lexicon_lookup = lexicon.viewed_as(lexicon.frame.withColumn("known", lit(True)))
    exploded_terms = terms.selectExpr(
        "content", "xxhash64(content) AS salt", "explode(terms) AS term"
    )
    flagged_terms = broadcast_or_salted_join(
        exploded_terms, lexicon_lookup, "term", "left"
    )
    sorted_terms = sort_array(collect_list(struct("term", col("known").isNotNull())))
    signatures = (
        flagged_terms.groupBy("content")
        .agg(sorted_terms.alias("terms"))
        .select("content", fingerprint_batch("terms").alias("signed"))
    )
    zero_signatures = array_repeat(lit(0).cast("long"), len(SUBSET_FRACTIONS))
    return broadcast_or_salted_join(
        keyed_docs, signatures, "content", "left"
    ).withColumn("signatures", coalesce("signed", zero_signatures))


def with_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add ``output_col`` with the signatures of ``text_col``, one for each of :data:`SUBSET_FRACTIONS`.

    Identical texts get identical signatures, regardless of their ids. A text with no lexicon terms falls
    back to all of its terms, so that such texts don't all match. A null text or one without terms gets
    all zeros. An existing ``output_col`` is replaced, and other columns are preserved.

    If its measured size allows, the lexicon is broadcast to avoid shuffling the texts. Otherwise it
    is joined to the texts' terms, with the same result.
    """
    if lexicon.terms.fits_broadcast:
        return docs.withColumn(
            output_col,
            _signatures_via_broadcast(prepare_text_for_udf(text_col), lexicon.shared),
        )
    fingerprinted_docs = _signatures_via_join(
        wrap_row(docs), prepare_text_for_udf(f"row.{text_col}"), lexicon.terms
    )
    return unwrap_row(fingerprinted_docs, **{output_col: col("signatures")})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Identical fingerprints score 1.

    The score is the fraction of matching signatures among the smallest subsets in which either text has a term.
    Those hold only a term or two of each text, so it approximates the Jaccard similarity of their terms.
    """
    matches = array_compact(
        zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    compared = F.slice(reverse(matches), 1, _COMPARED_SUBSETS)
    return coalesce(
        try_divide(size(array_remove(compared, False)), size(compared)), lit(1.0)
    )
