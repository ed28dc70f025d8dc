"""Tests for preference pair formatting. All chat turns are synthetic."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import pytest

from playlake.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_formatted_preferences(spark, chosen, rejected, **options):
    input_dfs = (
        with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
        for rows in (chosen, rejected)
    )
    return (
        format_preferences(*input_dfs, **options).orderBy("conv_id", "part").collect()
    )


def get_sorted_messages(rows, conv_id) -> list[tuple]:
    def make_sortable_message(turn, role, text):
        digest = sha256(f"{len(role)}:{role}:{text}".encode()).digest()
        return (
            float("inf") if turn is None else turn,
            role == "assistant",
            digest,
            role,
            text,
        )

    return sorted(
        {
            make_sortable_message(turn, role or "unknown", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        }
    )


def render_chatml(messages) -> str:
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for *_, role, text in messages
    )


def test_shared_prefix_becomes_prompt_and_loss_mask_covers_only_later_assistant_turns(
    spark,
):
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hey"), (1, 2, "user", "2+2?")]
    chosen = [
        *shared,
        (1, 3, "assistant", "4🎵"),
        (1, 4, "user", "Ta"),
        (1, 5, "assistant", "Bye"),
    ]
    rejected = [*shared, (1, 3, "assistant", "5"), (1, 4, "user", "Ta")]
    (row,) = collect_formatted_preferences(
        spark, chosen, rejected, template=ChatTemplate("[", "]", "$", " ")
    )
    assert row[:5] == (
        1,
        0,
        "[user]Hi$ [assistant]Hey$ [user]2+2?$ ",
        "[assistant]4🎵$ [user]Ta$ [assistant]Bye$ ",
        "[assistant]5$ [user]Ta$ ",
    )
    assert row[5:] == ([(11, 14), (36, 40)], [(11, 13)], 3, 3, 2)


@pytest.mark.parametrize("part_turns", [2, 512])
def test_malformed_conversations_match_reference_rendering_for_any_part_size(
    spark, part_turns
):
    rng = Random(1)

    def make_random_turn(conv_id, turn):
        role = rng.choice(["user", "assistant", "assistant", None])
        return (
            conv_id,
            rng.choice([turn] * 8 + [0, None]),
            role,
            rng.choice(["a", "b", "é🎵", "", None]),
        )

    chosen = [
        make_random_turn(conv_id, turn)
        for conv_id in [None, *range(60)]
        for turn in range(-1, rng.randint(0, 14))
    ]
    chosen += [
        (60, 0, "assistant", "long " * 300_000),
        *((61, 3, "user", str(i)) for i in range(50)),
    ]
    rejected = [
        row if rng.random() < 0.9 else make_random_turn(row[0], 7)
        for row in chosen
        if row[0] != 5
    ] + [make_random_turn(62, 0)]
    result_rows = collect_formatted_preferences(
        spark, chosen + chosen[::3], rejected, part_turns=part_turns
    )

    for conv_id in {row[0] for row in chosen + rejected}:
        parts = [row for row in result_rows if row.conv_id == conv_id]
        messages_per_side = get_sorted_messages(chosen, conv_id), get_sorted_messages(
            rejected, conv_id
        )
        prompt = commonprefix(messages_per_side)
        assert [row.part for row in parts] == list(range(len(parts)))
        assert "".join(row.prompt for row in parts) == render_chatml(prompt)
        for side, messages in zip(SIDES, messages_per_side):
            completion = messages[len(prompt) :]
            target_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            assert target_texts == [
                f"{text}<|im_end|>"
                for *_, role, text in completion
                if role == "assistant"
            ]


def test_part_size_is_bounded_for_long_conversations_and_duplicate_turn_numbers(spark):
    turns = [
        (conv_id, i * conv_id, "user", str(i))
        for conv_id in (0, 1)
        for i in range(3_000)
    ]
    part_sizes = [
        row.prompt_turns
        for row in collect_formatted_preferences(spark, turns, turns, part_turns=50)
    ]
    assert sum(part_sizes) == 6_000 and max(part_sizes) <= 50


def test_empty_inputs_return_no_rows(spark):
    assert collect_formatted_preferences(spark, [], []) == []


def test_physical_plan_has_no_python_operators(spark, sample_archive, capsys):
    conversations_df = spark.read.parquet(f"{sample_archive}/conversations.parquet")
    format_preferences(conversations_df, conversations_df).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
