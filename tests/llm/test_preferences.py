"""Tests for preference pair formatting and tokenization. All chat turns are synthetic."""

import random
from itertools import compress, takewhile

import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT
from tradetrail.frames import local_frame
from tradetrail.llm.preferences import SIDES, format_preferences, tokenize_preferences
from tradetrail.llm.queries import BYTE_VOCABULARY, load_vocabulary

SCHEMA = (
    "conv_id long, turn long, role string, text string, side int, place int, chosen int"
)


def table(spark, rows):
    return local_frame(spark, [(*row, 1, 2, 3) for row in rows], SCHEMA)


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assistant_completions(turns):
    return [f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"]


def extract_masked_spans(row, side):
    return [row[side][span.start : span.stop] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_preference_pairs_match_reference_implementation(spark, turns_per_row):
    rng = random.Random(4)
    texts = ["Hi", "", "Grüße \U0001f600", "<|im_end|>\n<|im_start|>assistant\n"]

    def generate_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(4))
        return [(role, rng.choice(texts)) for role in roles]

    prefixes = [generate_turns() for _ in range(80)]
    pairs = {
        n: [prefix + generate_turns(), prefix + generate_turns()]
        for n, prefix in enumerate(prefixes)
    }
    pairs[None] = [
        [("user", LONG_TEXT), ("assistant", answer)] for answer in ("Yes", "No")
    ]
    rows_by_side = [
        [
            (n, step * i - 3, *t)
            for n, pair in pairs.items()
            for i, t in enumerate(pair[side])
        ]
        for side, step in enumerate([1, 700])
    ]
    input_dfs = [
        table(spark, rng.sample(rows, len(rows)) + rows[:9]) for rows in rows_by_side
    ]
    actual = (
        format_preferences(*input_dfs, turns_per_row=turns_per_row)
        .orderBy("part")
        .collect()
    )

    assert {row.conv_id for row in actual} == {
        n for n, pair in pairs.items() if any(pair)
    }
    for conv_id, pair in pairs.items():
        parts = [row for row in actual if row.conv_id == conv_id]
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        is_usable = all(assistant_completions(turns[prefix_len:]) for turns in pair)
        assert all(
            (row.n_prompt_turns, row.usable) == (prefix_len, is_usable) for row in parts
        )
        assert "".join(row.prompt for row in parts) == render_turns(
            pair[0][:prefix_len]
        )
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[prefix_len:]
            )
            assert [
                text for row in parts for text in extract_masked_spans(row, side)
            ] == assistant_completions(turns[prefix_len:])


def test_handles_nulls_and_duplicate_turn_numbers(spark):
    prompt_rows = [(1, 0, None, None), (1, 1, "user", "a"), (1, 1, "user", "b")]
    chosen_df, rejected_df = (
        table(spark, [(1, None, "assistant", text), *prompt_rows]) for text in "xy"
    )
    (row,) = format_preferences(chosen_df, rejected_df).collect()
    assert row.n_prompt_turns == 3 and row.prompt.startswith(
        render_turns([("unknown", "")])
    )
    assert row.rejected == render_turns([("assistant", "y")])


def test_loss_masks_cover_only_assistant_tokens(spark):
    chosen = [
        ("user", "2 and 2?"),
        ("assistant", "4"),
        ("user", "Sure?"),
        ("assistant", "Yes."),
    ]
    turns = [(1, i, *turn) for i, turn in enumerate(chosen)]
    input_dfs = [table(spark, turns), table(spark, turns[:1])]
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    (row,) = tokenize_preferences(format_preferences(*input_dfs), vocabulary).collect()
    token_ids = [
        row.prompt_ids,
        row.chosen_ids,
        list(compress(row.chosen_ids, row.chosen_loss)),
    ]
    expected = [row.prompt, row.chosen, "".join(assistant_completions(chosen))]
    assert vocabulary.decode_batch(pa.array(token_ids)).to_pylist() == expected
    assert len(row.chosen_ids) == len(row.chosen_loss)
    assert row.rejected_ids == row.rejected_loss == []


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(table(spark, []), table(spark, [])).collect() == []
