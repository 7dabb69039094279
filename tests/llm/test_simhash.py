"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from galewire.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_rows_equal
from tests.expected import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
    table,
)

ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id % 7, 900)} {generate_text(doc_id, doc_id % 5)}",
        )
        for doc_id in range(40)
    ),
    (40, "A b\tC\x0bÉ e"),
    (41, "a B c É\r\ne "),
    (42, "a b c é e"),
    (9007, generate_text(9008, 80).upper().replace("É", "é").replace("Ö", "ö")),
    (None, generate_text(1, 900)),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_bits: int = 4) -> list:
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
    ]
    return list(find_connected_components(range(len(fingerprints)), similar_pairs))


def signed(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def test_grouping_and_deduplication_match_brute_force(spark):
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    expected_groups = []
    expected_docs = []
    for group in reference_groups(fingerprints):
        canonical_index = min(
            group,
            key=lambda i: (
                ROWS[i][0] is None,
                ROWS[i][0],
                signed(fingerprints[i]),
                ROWS[i][1] or "",
            ),
        )
        expected_groups += [
            (ROWS[i][0], signed(fingerprints[i]), ROWS[canonical_index][0])
            for i in group
        ]
        expected_docs.append(ROWS[canonical_index])
    assert len(expected_docs) < len(set(fingerprints))
    docs_df = with_conflicting_columns(table(spark, ROWS), "fingerprint")
    assert_rows_equal(near_duplicate_groups(docs_df), expected_groups)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected_docs)


@pytest.mark.parametrize(("max_bits", "huge_corpus"), [(4, False), (3, True)])
def test_transitive_matches_and_skewed_bucket_tiling(
    spark, request, monkeypatch, max_bits, huge_corpus
):
    if huge_corpus:
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("settings")(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}
        )
        monkeypatch.setattr("galewire.llm.simhash._USUAL_BUCKET", 1e-3)
        monkeypatch.setattr("galewire.llm.simhash._SEARCHED_AT_ONCE", 1000)
    rng = random.Random(2)

    def flip_random_bits(number: int, num_bits: int) -> int:
        return number ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [flip_random_bits(2**64 - 1, rng.randint(0, 7)) for _ in range(400)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], max_bits + (rng.random() < 0.1))
        )
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    expected = {
        signed(fingerprints[i]): min(group)
        for group in reference_groups(fingerprints, max_bits)
        for i in group
    }
    assert_rows_equal(
        group_fingerprints(fingerprints_df, max_bits, tile_size=30).select(
            "fingerprint", "first.doc_id"
        ),
        expected.items(),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
