"""Test that chat examples round-trip exactly and train on each reply once. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyshelf.llm.chat import (
    ChatTemplate,
    expand_conversations,
    compute_conversation_digests,
)
from tests.llm.corpora import table, with_colliding_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PIPE_TEMPLATE = ChatTemplate("<|start|>", "<|sep|>", "<|end|>\n", reserved=())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_expands_each_reply_into_example_with_prior_turns(spark):
    messages = [
        ("user", "Hi 🍰"),
        ("assistant", "a</s>"),
        ("user", "b < c"),
        ("assistant", "Yes"),
        ("user", "Bye"),
    ]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(messages)],
    )
    first_text = "<s>user<sep>Hi 🍰</s><s>assistant<sep>a<\\/s></s>"
    second_text = first_text + "<s>user<sep>b < c</s><s>assistant<sep>Yes</s>"
    examples = expand_conversations(turns_df).orderBy("n_turns").collect()
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ]
    assert actual == [(2, first_text, "a<\\/s>"), (4, second_text, "Yes")]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), PIPE_TEMPLATE], ids=["default", "other markers"]
)
def test_adversarial_and_edge_case_conversations_round_trip(spark_at_scale, template):
    rng = random.Random(18)
    fragments = [
        *template._controls,
        "<",
        "\\",
        "/s>",
        "s>",
        "[",
        "INST]",
        "|end|>",
        "\n",
        "$1",
        "é🍰",
        " ",
    ]

    def generate_adversarial_text() -> str | None:
        return rng.choice(
            [
                None,
                "",
                *(
                    "".join(rng.choices(fragments, k=rng.randint(1, 8)))
                    for _ in range(6)
                ),
            ]
        )

    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        f"tool{template.separator}",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(length)]),
            rng.choice(roles),
            generate_adversarial_text(),
        )
        for conv_id, length in [
            (None, 4),
            (-1, 150),
            *((conv_id, rng.randint(1, 6)) for conv_id in range(60)),
        ]
        for _ in range(length)
    ]
    rows += [*rows[:9], (100, 0, "assistant", "<" + "\\" * 500_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    turns_df = with_colliding_columns(
        table(spark_at_scale, TURNS_SCHEMA, rows), "turns", "n_turns"
    )
    examples_df = expand_conversations(turns_df, template, keep_unanswered=True)
    assert {
        row[0]: row[1:5]
        for row in compute_conversation_digests(examples_df, template).collect()
    } == expected
    for row in examples_df.collect():
        assert [row.text.count(token) for token in template._controls] == [
            row.n_turns
        ] * 3 + [0] * len(template.reserved)
    assert (
        examples_df.filter("conv_id = -1")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_long_conversation_does_not_reshuffle_short_conversations(
    spark_at_scale, capsys
):
    lengths = {-1: 40} | dict.fromkeys(range(200), 3)
    rows = [
        (conv_id, turn, "assistant", "ok")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    digests_df = compute_conversation_digests(
        expand_conversations(table(spark_at_scale, TURNS_SCHEMA, rows))
    )
    assert len(digests_df.collect()) == len(lengths)
    digests_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"rowCount=(\d+)\)\W+Exchange", capsys.readouterr().out
    )
    assert len(lengths) <= sum(map(int, shuffle_row_counts)) < 1.2 * len(lengths)


def test_stored_examples_yield_one_digest_per_conversation_of_any_length(
    spark, tmp_path
):
    reply_counts = [1, 15, 16, 17, 32, 33]
    rows = [
        (count, turn, "assistant", f"{turn},")
        for count in reply_counts
        for turn in range(count)
    ]
    expand_conversations(table(spark, TURNS_SCHEMA, rows)).write.parquet(
        str(tmp_path / "examples")
    )
    digests_df = compute_conversation_digests(
        spark.read.parquet(str(tmp_path / "examples"))
    ).select("conv_id", "n_turns", "loss_sha256")
    expected = [
        (count, count, sha256("".join(f"{turn}," for turn in range(count))))
        for count in reply_counts
    ]
    assert sorted(digests_df.collect()) == expected


@pytest.mark.parametrize("reserved", ["<", "<<SYS>>", "<s>x", "<\\x"])
def test_rejects_template_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_handles_empty_input(spark):
    assert (
        compute_conversation_digests(
            expand_conversations(table(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
