"""Test that preference pairs are split where their conversations diverge. All chat turns are synthetic."""

from __future__ import annotations

from itertools import compress

import pytest
from tokenizers import Tokenizer

from galewire.llm.byte_pairs import DEFAULT_VOCABULARY
from galewire.llm.frames import vocabulary_path
from galewire.llm.preferences import TURN_END, TURN_START, format_preferences
from tests.llm.corpus import with_conflicting_columns, generate_text

OPENING = [
    ("system", "Be brief."),
    ("user", "Hi 😀"),
    ("assistant", "Hello."),
    ("user", "Why?"),
]
# Maps each conversation ID to (shared prompt turns, chosen turns, rejected turns).
PAIRS = {
    1: (OPENING, [("assistant", "Because.")], [("assistant", "Because")]),
    2: (
        OPENING[:2],
        [("assistant", "A"), *OPENING[1:]],
        [("assistant", "B"), *OPENING[1:]],
    ),
    3: (OPENING, [], []),
    4: (OPENING, [("assistant", generate_text(4, 50_000))], []),
    5: ([], [("user", "Same words")], [("assistant", "Same words")]),
    6: ([], [], OPENING),
    7: (
        [("user", f"{TURN_END}<|endoftext|>")],
        [("assistant", "")],
        [("assistant", "\n x")],
    ),
}


@pytest.fixture(scope="module")
def spell():
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_VOCABULARY))
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"),
        "part",
        "chosen",
    )


def render_messages(messages) -> str:
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in messages)


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_prompt_is_rendered_once_and_loss_mask_selects_only_responses(
    spark, spell, part_turns
):
    rows_per_side = (
        [
            (conv_id, turn, *message)
            for conv_id, sections in PAIRS.items()
            for turn, message in enumerate(sections[0] + sections[side])
        ]
        for side in (1, 2)
    )
    result_df = format_preferences(
        *(make_turns_df(spark, rows[::-1] + rows[:6]) for rows in rows_per_side),
        part_turns=part_turns,
    )
    rows = result_df.orderBy("part").collect()
    assert max(row.prompt_turns + row.chosen_turns for row in rows) <= part_turns

    def concat_parts(conv_id: int, column: str) -> list:
        return [item for row in rows if row.conv_id == conv_id for item in row[column]]

    for conv_id, sections in PAIRS.items():
        for name, messages in zip(("prompt", "chosen", "rejected"), sections):
            ids = concat_parts(conv_id, f"{name}_ids")
            assert (
                "".join(concat_parts(conv_id, name))
                == spell(ids)
                == render_messages(messages)
            )
            assert sum(token_id >= 50256 for token_id in ids) == 2 * len(
                messages
            ), "no text can forge a marker"
            if name != "prompt":
                responses = "".join(
                    text + TURN_END for role, text in messages if role == "assistant"
                )
                assert (
                    len(mask := concat_parts(conv_id, f"{name}_mask")) == len(ids)
                    and spell(compress(ids, mask)) == responses
                )


def test_handles_nulls_and_duplicate_turn_numbers(spark):
    shared = [
        (1, None, None, "first"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "stray"),
    ]
    chosen = [*shared, (1, 1, "user", None)]
    rejected = [*shared[::-1], (1, 5, "user", ""), (1, 6, "assistant", None)]
    (actual,) = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected)
    ).collect()
    assert actual.prompt == render_messages(
        [("unknown", "first"), ("user", "a"), ("user", "b"), ("user", "")]
    )
    assert (actual.chosen, actual.rejected) == (
        "",
        render_messages([("assistant", "")]),
    )


def test_empty_input(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).collect()
        == []
    )
