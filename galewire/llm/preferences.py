"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered and tokenized once, as the prompt. The remaining
turns on each side form a completion, with a loss mask that selects only the assistant's tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer

from galewire.llm.batches import (
    split_batches,
    list_array_from_offsets,
    sizes_to_offsets,
)
from galewire.llm.byte_pairs import (
    DEFAULT_VOCABULARY,
    ENCODE_BATCH_BYTES,
    BytePairEncoder,
)
from galewire.llm.frames import prepare_text_for_udf, vocabulary_path
from galewire.operators.sizing import checkpoint
from galewire.operators.skew import broadcast_or_salted_join

# ChatML special tokens. They use the first two ids after the vocabulary, so message text cannot inject them.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SIDES = ("chosen", "rejected")


def _select_messages(turns: DataFrame, side: str, part_turns: int) -> DataFrame:
    role = when(col("role").isNull(), "unknown").otherwise(prepare_text_for_udf("role"))
    turn = col("turn").cast("long")
    text = prepare_text_for_udf("text")
    message = struct(turn.alias("turn"), role.alias("role"), text.alias("text"))
    part = expr(f"greatest(turn, 0) DIV {part_turns} AS part")
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id", part, message.alias(side)
    )


def split_at_divergence(
    chosen: DataFrame, rejected: DataFrame, part_turns: int = 1024
) -> DataFrame:
    """Split each pair into ``prompt``, ``chosen`` and ``rejected`` messages, one row per ``conv_id`` and ``part``."""
    messages = _select_messages(chosen, "chosen", part_turns).unionByName(
        _select_messages(rejected, "rejected", part_turns), True
    )
    parts = messages.groupBy("conv_id", "part").agg(
        *(sort_array(collect_set(side)).alias(side) for side in _SIDES)
    )
    matches_sql = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    parts = checkpoint(
        parts.selectExpr(
            "*",
            f"int(array_position(array_append({matches_sql}, false), false)) - 1 AS shared",
        )
    )
    divergent_part = expr(
        "min(if(shared < greatest(size(chosen), size(rejected)), part, NULL)) AS diverges_in"
    )
    long_pairs = (
        parts.groupBy("conv_id")
        .agg(divergent_part, F.max("part").alias("last"))
        .filter("last > diverges_in")
    )
    parts = broadcast_or_salted_join(parts, long_pairs, "conv_id", "left")
    return parts.withColumn(
        "shared", expr("if(part > diverges_in, 0, shared)")
    ).selectExpr(
        "conv_id",
        "part",
        "slice(chosen, 1, shared) AS prompt",
        *(f"slice({side}, shared + 1, size({side})) AS {side}" for side in _SIDES),
    )


def _render_messages(messages_col: str) -> Column:
    def render(message: Column) -> Column:
        return concat(
            lit(TURN_START), message.role, lit("\n"), message.text, lit(TURN_END + "\n")
        )

    return array_join(transform(messages_col, render), "")


def _with_tokens(pairs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a ``tokens`` column with the ``ids`` and ``mask`` of each message, in prompt, chosen, rejected order."""

    @arrow_udf("array<array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(tokenizer_json, special=False)
        for strings in batches:
            ids = [
                encoder.encode(texts)
                for texts in split_batches([strings.flatten()], ENCODE_BATCH_BYTES)
            ]
            ids_per_string = pa.chunked_array(
                ids, pa.list_(pa.int32())
            ).combine_chunks()
            yield list_array_from_offsets(
                sizes_to_offsets(pc.list_value_length(strings).to_numpy()),
                ids_per_string,
            )

    start_id = Tokenizer.from_str(tokenizer_json).get_vocab_size()

    def build_message_tokens(message: Column, index: Column) -> Column:
        header = array_prepend(col("encoded")[2 * index + 1], start_id)
        body = array_append(col("encoded")[2 * index + 2], start_id + 1)
        separator = col("encoded")[0]
        segments = [
            (header, lit(0)),
            (body, message.role == "assistant"),
            (separator, lit(0)),
        ]
        mask = concat(
            *(
                array_repeat(loss_flag.cast("tinyint"), size(ids))
                for ids, loss_flag in segments
            )
        )
        return struct(concat(header, body, separator).alias("ids"), mask.alias("mask"))

    strings = expr(
        r"array_prepend(flatten(transform(messages, m -> array(concat(m.role, '\n'), m.text))), '\n')"
    )
    encoded = pairs.withColumn("messages", concat("prompt", *_SIDES)).withColumn(
        "encoded", encode(strings)
    )
    return encoded.withColumn("tokens", transform("messages", build_message_tokens))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: str | None = None,
    part_turns: int = 1024,
) -> DataFrame:
    """Build one training example per ``conv_id`` from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``prompt``, ``chosen`` and ``rejected`` text columns, their ``_turns`` and ``_ids``, and a
    loss ``_mask`` for each completion, which is 1 for assistant text and its end token. To bound row
    size, a pair is split into a new ``part`` every ``part_turns`` turn numbers. Concatenating the parts
    in order gives the full example, provided that shared turns have the same numbers on both sides.

    The prompt is the longest prefix with equal roles and texts. Identical conversations have two empty
    completions, and a side that ends early or is missing has an empty one. Messages are deduplicated and
    sorted by turn (nulls first), role and text. Null text is treated as empty, a null role becomes
    ``unknown``, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    tokenizer_json = Path(vocabulary or vocabulary_path(DEFAULT_VOCABULARY)).read_text(
        encoding="utf-8"
    )
    columns, start = [], lit(1)
    for name in ("prompt", *_SIDES):
        tokens, start = F.slice("tokens", start, size(name)), start + size(name)
        columns += [
            size(name).alias(f"{name}_turns"),
            _render_messages(name).alias(name),
        ]
        columns += [
            flatten(tokens[field]).alias(f"{name}_{field}") for field in ("ids", "mask")
        ]
    pairs = _with_tokens(
        split_at_divergence(chosen, rejected, part_turns), tokenizer_json
    )
    return pairs.select("conv_id", "part", *columns).drop("prompt_mask")
