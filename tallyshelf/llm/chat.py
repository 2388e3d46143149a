"""Convert conversations into training examples by prefix-target expansion.

Each assistant turn becomes a separate example, with all preceding turns as context and only that reply as the
training target. Each reply is therefore trained on exactly once, with only its original context.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import let

# Output size is quadratic in a conversation's turn count, so limit the examples a task generates per slice.
_EXAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, role, `separator`, text, `end`.

    Control tokens (the markers and the tokenizer's other `reserved` strings) never appear unescaped in a role or
    text. They are escaped by inserting a backslash after the first character, even if backslashes are already
    there. This makes escaping reversible and leaves all other text unchanged.
    """

    start: str = "<s>"
    separator: str = "<sep>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        tokens = self._controls
        first_chars = {token[:1] for token in tokens}
        suffix_chars = "".join(token[1:] for token in tokens)
        if (
            min(map(len, tokens)) < 2
            or first_chars & {*suffix_chars}
            or "\\" in "".join(tokens)
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and a first one that no tail holds"
            )
        if sum(token.startswith(prefix) for token in tokens for prefix in tokens) > len(
            tokens
        ):
            raise ValueError("no control string may start with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _heads(self, followed_by: str) -> str:
        """A pattern for the first character, as group 1, of a control string that is escaped or not."""
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in self._controls
        ]
        suffix_pattern = "|".join(
            rf"(?<={head}){followed_by}(?=\\*+{tail})" for head, tail in token_parts
        )
        return f"([{''.join(head for head, _ in token_parts)}])(?:{suffix_pattern})"

    def escape(self, text: Column | str) -> Column:
        """The text with every control string in it defused."""
        return F.regexp_replace(text, self._heads(""), r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse `escape` to restore the original text."""
        return F.regexp_replace(text, self._heads(r"\\"), "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted example into an array of (`role`, `text`) structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.substring(
                formatted_turn, len(self.start) + 1, F.length(formatted_turn)
            )
            role, text = (
                self.unescape(F.substring_index(body, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per `trainable_role` turn from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has a `conv_id`, a turn count `n_turns`, the formatted `text`, and a loss mask given as the
    zero-based code point range [`loss_start`, `loss_end`). The mask covers the escaped reply, excluding markers.
    `is_whole` flags the example that spans the entire conversation. With `keep_unanswered`, a conversation that
    does not end in a reply also gets such an example, with an empty mask, so that no turns are dropped.

    Turns are ordered by `turn` (nulls last), then by role and text. Null roles and texts become empty strings,
    duplicate rows are kept, and rows with a null `conv_id` form one conversation. A conversation must fit in one
    row, as its last example does. Examples of long conversations are distributed across tasks and flagged `is_spread`.
    """
    filled_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", *filled_columns))
    )
    conversations = (
        turns.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("total", F.size("turns"))
    )

    def is_example_end(position: Column) -> Column:
        is_reply = F.element_at("turns", position)["role"] == trainable_role
        return is_reply | (F.lit(keep_unanswered) & (position == F.col("total")))

    with_end_positions = conversations.withColumn(
        "ends", F.filter(F.sequence(F.lit(1), "total"), is_example_end)
    )

    def format_turn(turn: Column) -> Column:
        def apply_template(text: Column) -> Column:
            parts = (
                F.lit(template.start),
                template.escape(turn["role"]),
                F.lit(template.separator),
                text,
            )
            trainable_chars = F.when(
                turn["role"] == trainable_role, F.length(text)
            ).otherwise(0)
            return F.struct(
                F.concat(*parts, F.lit(template.end)).alias("text"),
                trainable_chars.alias("trainable"),
            )

        return let(template.escape(turn["text"]), apply_template)

    prefixes = (
        _split_long_conversations(with_end_positions)
        .withColumn("turns", F.transform("turns", format_turn))
        .withColumn("n_turns", F.explode("ends"))
        .withColumn(
            "text", F.array_join(F.slice("turns", 1, F.col("n_turns"))["text"], "")
        )
    )
    loss_end = F.length("text") - len(template.end)
    return prefixes.select(
        "conv_id",
        "n_turns",
        "text",
        (loss_end - F.element_at("turns", F.col("n_turns"))["trainable"]).alias(
            "loss_start"
        ),
        loss_end.alias("loss_end"),
        (F.col("n_turns") == F.col("total")).alias("is_whole"),
        "is_spread",
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the generated examples for validation against the source.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) come from parsing the `is_whole` example,
    and are null if there is none. `loss_chars` and `loss_sha256` cover the unescaped text in the loss masks, in order.
    `formatted_chars` is the total code point count of all examples.
    """
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )

    def compute_digest(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(turns).cast("long").alias("count"),
            F.sha2(F.array_join(lines, ""), 256).alias("sha256"),
        )

    example_stats = examples.select(
        "conv_id",
        "is_spread",
        F.when(F.col("is_whole"), let(template.parse("text"), compute_digest)).alias(
            "turns"
        ),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )

    def aggregate_examples(condition: Column) -> DataFrame:
        reply_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
        aggs = (
            F.max("turns").alias("turns"),
            reply_text.alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        return example_stats.filter(condition).groupBy("conv_id").agg(*aggs)

    # Unsplit conversations are still partitioned by conv_id. Aggregate them separately to avoid a second shuffle.
    conversations = aggregate_examples(~F.col("is_spread")).unionByName(
        aggregate_examples(F.col("is_spread"))
    )
    return conversations.select(
        "conv_id",
        F.col("turns.count").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Slice and repartition long conversations, keeping only the turns each slice needs. Short ones are not shuffled."""
    is_long = F.size("ends") > _EXAMPLES_PER_SLICE
    slice_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(_EXAMPLES_PER_SLICE))
    example_ends = F.slice("ends", F.col("first"), _EXAMPLES_PER_SLICE)
    slices = (
        conversations.withColumn("first", F.explode(F.when(is_long, slice_starts)))
        .select(
            "conv_id",
            "total",
            example_ends.alias("ends"),
            F.slice("turns", 1, F.array_max(example_ends)).alias("turns"),
        )
        .repartition("conv_id", "ends")
        .withColumn("is_spread", F.lit(True))
    )
    return (
        conversations.filter(~is_long)
        .withColumn("is_spread", F.lit(False))
        .unionByName(slices)
    )
