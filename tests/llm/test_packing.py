"""Test that packed sequences contain every token exactly once and column generation outperforms greedy packing."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from galewire.llm.byte_pairs import DEFAULT_VOCABULARY, BytePairEncoder
from galewire.llm.cutting_stock import padded_length, plan_patterns
from galewire.llm.frames import vocabulary_path
from galewire.llm.packing import assemble_sequences, pack, token_pieces
from tests.compare import assert_rows_equal
from tests.expected import group_by
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
    table,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    "　",
    "the",
    "é",
    "'s",
    "'",
    "12",
    "!",
    "😀",
    "<",
    "<|endoftext|>",
    "x" * 300,
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def encoder() -> BytePairEncoder:
    return BytePairEncoder(
        Path(vocabulary_path(DEFAULT_VOCABULARY)).read_text("utf-8"), special=True
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11)))
def test_patterns_match_histogram_and_fit_capacity(histogram):
    packed_counts = Counter()
    patterns = plan_patterns(histogram, 64)
    for pattern, count in patterns.items():
        packed_counts.update(
            {length: count * copies for length, copies in Counter(pattern).items()}
        )
    assert packed_counts == histogram and all(
        sum(pattern) <= 64 for pattern in patterns
    )


def test_packs_first_fit_worst_case_without_waste():
    histogram = {520: 6000, 272: 6000, 264: 6000, 240: 12_000}
    assert plan_patterns(histogram, 1024) == {
        (520, 264, 240): 6000,
        (272, 272, 240, 240): 3000,
    }


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        (doc_id, generate_text(doc_id, doc_id) if doc_id % 3 else "one of many copies")
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    packed_df = pack(
        with_conflicting_columns(
            token_pieces(with_conflicting_columns(table(spark, rows), "length"), 256),
            "offset",
        ),
        256,
    )
    assert_conflicting_columns_preserved(packed_df, before=5)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 256, pad_id=7).collect()
    }
    assert sequences.keys() == set(range(len(sequences)))

    unpacked = []
    for sequence_id, pieces in group_by(
        packed_df.orderBy("offset").collect(), lambda piece: piece.sequence_id
    ).items():
        ids, lengths = (
            np.frombuffer(sequences[sequence_id].ids, "<u4").tolist(),
            sequences[sequence_id].piece_lengths,
        )
        assert [piece.offset for piece in pieces] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist() and sum(lengths) <= 256
        assert ids[sum(lengths) :] == [7] * (
            padded_length(sum(lengths), 256) - sum(lengths)
        )
        unpacked += [
            (p.doc_id, p.start, p.doc_tokens, ids[p.offset : p.offset + p.length])
            for p in pieces
        ]
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert_rows_equal(
        unpacked,
        [
            (doc_id, start, len(ids), ids[start : start + 256])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 256)
        ],
    )
    assert (
        sum(len(row.ids) // 4 for row in sequences.values())
        - sum(len(ids) for _, ids in tokenized_docs)
        < 3 * 256
    )


def test_empty_input_and_invalid_piece_lengths(spark):
    assert pack(token_pieces(table(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            spark.createDataFrame(
                [(1, 0, None), (2, 0, 2000)], "doc_id long, start long, length long"
            )
        )
