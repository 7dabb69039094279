"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne ré su ti vö an el or us".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "blob",
    "content",
    "duplicates",
    "found",
    "judged",
    "rank",
    "_salt",
    "a.b",
    "row",
]


def words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "one"),
    (9005, "Ünï 😀 漢字かな  x\x00 ▁ <|endoftext|>  it's"),
    (9006, generate_text(9006, 80)),
    (9006, generate_text(9006, 80)),
    (9007, generate_text(9007, 80)),
    (9007, generate_text(9008, 80)),
    (None, generate_text(9009, 80)),
    (None, None),
    (9010, generate_text(9010, 170_000)),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns, each other and the given output columns."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame, before: int = 2) -> None:
    conflicting_slice = slice(before, before + len(INTERNAL_COLUMN_NAMES))
    assert result_df.columns[conflicting_slice] == INTERNAL_COLUMN_NAMES
    assert {dtype for _, dtype in result_df.dtypes[conflicting_slice]} == {"string"}
