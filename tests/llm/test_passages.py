"""Test removal of duplicate passages from later documents against a sequential reference implementation."""

from __future__ import annotations

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from galewire.llm.passages import (
    chunk_texts,
    duplicate_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
    table,
)

GEAR_TABLE = [int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)]
WORD_START = re.compile(rb"(?<![^\x00-\x20])[^\x00-\x20]|[\xe3-\xff]")


def reference_chunks(text: str) -> list[bytes]:
    data, rolling_hashes = text.encode(), [0]
    for byte in data:
        rolling_hashes.append((2 * rolling_hashes[-1] + GEAR_TABLE[byte]) % 2**16)
    word_starts = [match.start() for match in WORD_START.finditer(data)]
    start_hashes = [rolling_hashes[start + 1] for start in word_starts]
    boundaries = [
        word_starts[i]
        for i in range(2, len(start_hashes) - 2)
        if start_hashes[i] < min(*start_hashes[i - 2 : i], *start_hashes[i + 1 : i + 3])
    ]
    return [
        data[start:end] for start, end in pairwise([0, *boundaries, len(data)]) if data
    ]


def reference_trim(rows: list[tuple]) -> list[tuple]:
    chunks, first_doc_ids = {text: reference_chunks(text or "") for _, text in rows}, {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(chunks[text], doc_id)

    def deduplicate_text(doc_id: int, text: str) -> str:
        runs = [
            (is_duplicate, b"".join(run))
            for is_duplicate, run in groupby(
                chunks[text], lambda chunk: first_doc_ids[chunk] < doc_id
            )
        ]
        return b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(WORD_START.findall(run)) < 30
        ).decode()

    return [
        (doc_id, text if doc_id is None or not text else deduplicate_text(doc_id, text))
        for doc_id, text in rows
    ]


@given(st.lists(st.text("ab  é漢\n", max_size=60), min_size=1, max_size=5))
def test_chunking_is_independent_of_batch(texts):
    actual = chunk_texts(pa.array(texts))
    expected = [
        (row_index, len(chunk))
        for row_index, text in enumerate(texts)
        for chunk in reference_chunks(text)
    ]
    assert list(zip(actual.row, actual.size)) == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000)
    before, after = (
        set(chunk_texts(pa.array([version])).digest)
        for version in (text, f"x{text[:900]} new{text[900:]}")
    )
    assert len(before) > 300 and len(before - after) <= 4


def test_keeps_duplicate_passage_only_in_first_document(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    passage = generate_text(1, 51)
    short_phrase = generate_text(2, 15)
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(90))
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {passage if n % 3 == 0 else short_phrase}\n{generate_text(n + 500, 9)}",
        )
        for n in range(99, 9, -1)
    ]
    rows += [
        (1, cjk_text),
        (2, f"😀{cjk_text}"),
        (3, generate_text(3, 60) * 2),
        (4, generate_text(4, 60)),
        (5, generate_text(4, 60)),
    ]
    rows += [(None, passage), *EDGE_CASE_ROWS]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows), "removed_spans")
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    actual = deduplicated_df.collect()
    assert_rows_equal([row[:2] for row in actual], reference_trim(rows))
    changed_rows = {row.doc_id: row for row in actual if row.removed_spans}
    assert (
        changed_rows.keys() == {2, 5, *range(15, 100, 3)} and changed_rows[5].text == ""
    )
    for doc_id, row in changed_rows.items():
        ((start, end),), original = row.removed_spans, dict(rows)[doc_id]
        assert row.text == original[:start] + original[end:]


def test_passage_in_every_document_does_not_skew_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    duplicates_df = duplicate_chunks(
        spark.range(4000).selectExpr("id AS doc_id", "'all the same' AS text")
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1000


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
