"""Test I-Match fingerprints against a reference implementation and check near-duplicate detection."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from galewire.llm.batches import term_counts
from galewire.llm.imatch import (
    SUBSET_FRACTIONS,
    build_lexicon,
    in_subset,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
    table,
)


def reference_fingerprints(
    texts: list[str | None], min_idf: float, max_idf: float
) -> list[list[int]]:
    term_sets = [set(re.findall(r"[^\W_]+", (text or "").lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    term_hashes = dict(zip(doc_freqs, term_counts(pa.array(list(doc_freqs)))[1]))
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if min_idf <= math.log(len(texts) / count) <= max_idf
    }

    def compute_signature(hashes: np.ndarray) -> int:
        return (
            int.from_bytes(xxhash.xxh3_64_digest(hashes.tobytes()), signed=True)
            if len(hashes)
            else 0
        )

    hashes_per_doc = (
        np.array(sorted(term_hashes[term] for term in terms & lexicon or terms), "<i8")
        for terms in term_sets
    )
    return [
        [
            compute_signature(hashes[in_subset(hashes, subset)])
            for subset in range(len(SUBSET_FRACTIONS))
        ]
        for hashes in hashes_per_doc
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_fingerprints_match_reference(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(60)] + [
        (60, generate_text(0, 100).upper()),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "fingerprint")
    result_df = with_fingerprint(
        docs_df, build_lexicon(docs_df, min_idf=1.0, max_idf=3.3)
    )
    assert_conflicting_columns_preserved(result_df)
    expected = reference_fingerprints([text for _, text in rows], 1.0, 3.3)
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint"),
        [(row[0], fingerprint) for row, fingerprint in zip(rows, expected)],
    )
    assert expected[0] == expected[60] != expected[1]


def test_similarity_decreases_with_edit_size(spark):
    rows = [
        (
            shared_words,
            generate_text(seed, 300),
            f"{generate_text(seed, shared_words)} {generate_text(seed + 5000, 300 - shared_words)}",
        )
        for shared_words in (300, 290, 200, 0)
        for seed in range(shared_words * 10, shared_words * 10 + 50)
    ]
    docs_df = spark.createDataFrame(
        [*rows, (-1, None, ""), (-2, None, "word")],
        "kept int, text string, edited string",
    )
    lexicon = build_lexicon(docs_df)
    fingerprinted_df = with_fingerprint(
        with_fingerprint(docs_df, lexicon), lexicon, "edited", "other"
    )
    similarity = dict(
        fingerprinted_df.select(
            "kept", fingerprint_similarity("fingerprint", "other").alias("x")
        )
        .groupBy("kept")
        .avg("x")
        .collect()
    )
    assert (
        similarity[-1]
        == similarity[300]
        == 1
        > similarity[290]
        > 0.85
        > similarity[200]
        > 0.35
        > 0.1
        > similarity[0]
        >= similarity[-2]
        == 0
    )


def test_empty_input(spark):
    assert (
        with_fingerprint(table(spark, []), build_lexicon(table(spark, []))).collect()
        == []
    )
