"""Formatting pairs of chosen and rejected conversations for preference training, in SQL functions only.

The texts are shuffled once. A conversation is never gathered whole: it is handled in parts of a bounded number of
messages, which learn where the two sides part from a summary of digests.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.corpus import select_columns, sanitize_text
from playlake.operators.joins import broadcast_if_small, lookup
from playlake.sources.scratch import stage

SIDES = ("chosen", "rejected")

_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A message is `opening`, role, `after_role`, text, `closing` and `separator`. The defaults are ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, messages: Column) -> Column:
        """The text of an array of messages."""
        return F.array_join(
            F.transform(messages, lambda message: self._rendered(message)), ""
        )

    def mask(self, messages: Column) -> Column:
        """The spans of that text on which loss is taken: what the trained role says, with its closing."""

        def step(state: Column, message: Column) -> Column:
            start = state["length"] + F.length(self._header(message))
            end = start + F.length(message["text"]) + len(self.closing)
            with_span = F.array_append(
                state["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(message["role"] == self.trained_role, with_span).otherwise(
                state["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        none = F.array().cast("array<struct<start long, end long>>")
        empty = F.struct(F.lit(0).cast("long").alias("length"), none.alias("spans"))
        return F.aggregate(messages, empty, step)["spans"]

    def _header(self, message: Column) -> Column:
        return F.concat(F.lit(self.opening), message["role"], F.lit(self.after_role))

    def _rendered(self, message: Column) -> Column:
        return F.concat(
            self._header(message), message["text"], F.lit(self.closing + self.separator)
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render what two versions of each conversation share once, and what follows for each of them.

    Both tables have `conv_id`, `turn`, `role` and `text`; other columns are ignored. The `prompt` is the longest run
    of leading messages that agree in all of these. `chosen` and `rejected` are the remainders, and `chosen_mask` and
    `rejected_mask` their trained spans, in code points and with exclusive ends. `prompt_turns`, `chosen_turns` and
    `rejected_turns` count the messages.

    There is one row per `conv_id` and `part`. A conversation whose turns are numbered from 0 to below `part_turns` is
    one part, 0. A longer one, or one crowded with tied turns, goes on in further parts, whose texts add up to
    the whole.

    Repeated rows count once. Messages that tie on a turn are all kept, those of the trained role last, and otherwise
    in the order of their digests. A null turn comes last, a null role is the template's `missing_role`, a null text
    is empty, and rows without a `conv_id` form one conversation. No text is shortened. Equal versions leave both
    remainders empty, a conversation on one side only has an empty prompt, and empty tables give no rows.
    """
    both = _prepare_messages(chosen, "chosen", template).unionByName(
        _prepare_messages(rejected, "rejected", template)
    )
    messages = _with_chunk_positions(both, part_turns)

    message = F.struct("turn", "is_trained", "digest", "role", "text")
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, message))).alias(side)
        for side in SIDES
    )
    parts = (
        messages.groupBy("place")
        .agg(*sides)
        .join(_build_chunk_index(messages), "place")
    )

    agreement = F.zip_with(
        "chosen", "rejected", lambda first, second: first.eqNullSafe(second)
    )
    common = (F.array_position(F.array_append(agreement, False), False) - 1).cast("int")
    split = parts.withColumn(
        "prompt_turns", F.when(F.col("has_parted"), 0).otherwise(common)
    ).select(
        "place.conv_id",
        "part",
        "prompt_turns",
        F.slice("chosen", 1, F.col("prompt_turns")).alias("prompt"),
        *(
            F.slice(side, F.col("prompt_turns") + 1, F.size(side)).alias(side)
            for side in SIDES
        ),
    )
    return split.select(
        "conv_id",
        "part",
        *(template.render(F.col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.mask(F.col(side)).alias(f"{side}_mask") for side in SIDES),
        "prompt_turns",
        *(F.size(side).alias(f"{side}_turns") for side in SIDES),
    )


def _prepare_messages(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    filled = select_columns(turns, "conv_id", "turn", "role", "text").withColumns(
        {
            "turn": F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)),
            "role": F.coalesce("role", F.lit(template.missing_role)),
            "text": sanitize_text("text"),
            "side": F.lit(side),
        }
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    return filled.withColumns(
        {"is_trained": F.col("role") == template.trained_role, "digest": digest}
    )


def _with_chunk_positions(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add the `place` of each message's part, which sorts like the messages themselves.

    A part is a range of turns. A range crowded with ties falls into its turns, and each into ranges of digests.
    """
    ranged = messages.withColumn("range", F.floor(F.col("turn") / part_turns))
    per_turn = ranged.groupBy("conv_id", "range", "turn").count()
    crowded = (
        per_turn.groupBy("conv_id", "range")
        .agg(
            F.sum("count").alias("rows"),
            F.ceil(F.max("count") / part_turns).alias("slices"),
        )
        .filter(F.col("rows") > 4 * part_turns)
    )
    share = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") / 2**32
    within = F.struct(
        "turn", "is_trained", F.floor(share * F.col("slices")).alias("slice")
    )
    place = F.struct(
        "conv_id", "range", F.when(F.col("slices").isNotNull(), within).alias("within")
    )
    marked = lookup(
        ranged,
        broadcast_if_small(stage(crowded)),
        ["conv_id", "range"],
        nulls_match=True,
    )
    return marked.withColumn("place", place)


def _build_chunk_index(messages: DataFrame) -> DataFrame:
    """The number of each part, and whether the two sides have parted in an earlier one."""
    sides = (
        F.collect_set(F.when(F.col("side") == side, F.struct("turn", "digest")))
        for side in SIDES
    )
    chosen, rejected = map(F.sort_array, sides)
    in_order = Window.partitionBy("place.conv_id").orderBy("place")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.groupBy("place")
        .agg((chosen != rejected).alias("differs"))
        .select(
            "place",
            (F.row_number().over(in_order) - 1).alias("part"),
            F.nvl(F.max("differs").over(earlier), F.lit(False)).alias("has_parted"),
        )
    )
