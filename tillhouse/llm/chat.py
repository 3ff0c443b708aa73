"""Build training examples from multi-party conversations, one per participant's perspective.

Implemented with built-in Spark expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER_COLUMNS = ["unnumbered", "turn", "tie"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the name of the system speaker."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape delimiters with a space after their first character, to prevent injection."""
        for delimiter in (self.opening, self.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text

    def header(self, speaker: Column, assistant: Column) -> Column:
        """Build the role header that precedes a message's text."""
        name = self.defused(F.regexp_replace(speaker, r"\s", "_"))
        role = F.when(speaker == assistant, "assistant")
        role = role.when(speaker == self.system_speaker, "system")
        role = role.otherwise(F.concat(F.lit("user name="), name))
        return F.concat(F.lit(self.opening), role, F.lit("\n"))


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1 << 20,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build one training example per `conversation`, `part` and `participant`.

    Each example has `text`, `mask`, `n_turns` and `n_masked`. The participant's messages are
    rendered with the assistant role, and the other speakers appear as named users. `mask` is the
    loss mask: the `start` and exclusive `end`, in code points, of each of the participant's texts,
    including its closing delimiter. `n_masked` is the total length of those spans. The system
    speaker keeps the system role and is never a participant.

    Conversations longer than `part_chars` are split into parts at turn boundaries to bound row
    size. Each participant gets every part, with an empty mask where they have no turns, so their
    parts concatenate to the full conversation. Turns are never truncated or dropped: a system-only
    conversation produces one row per part, with a null participant and an empty mask.

    Null text is treated as empty and a null speaker as `unknown`. Turns with a null conversation ID
    are grouped into one conversation. Null turn numbers sort last, and ties are broken by a hash of
    the message. Rows are deduplicated on the four input columns, and other columns are ignored.
    Empty input produces empty output.
    """
    messages_df = turns_df.select(
        # Wrap the ID in a struct to make it a null-safe join key.
        F.struct(F.col(conversation).alias("id")).alias("conversation"),
        F.isnull(turn).cast("int").alias("unnumbered"),
        F.coalesce(turn, F.lit(0)).alias("turn"),
        F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("tie", F.xxhash64("speaker", "text"))
    message_size = (
        F.length("text")
        + F.length("speaker")
        + len(template.opening + template.closing)
    )
    sizes_df = messages_df.groupBy("conversation").agg(
        F.sum(message_size).alias("size")
    )
    oversized_df = materialize(sizes_df.where(F.col("size") > part_chars))
    message = F.struct(
        *_TURN_ORDER_COLUMNS, "speaker", template.defused(F.col("text")).alias("text")
    )
    sorted_messages = F.sort_array(F.collect_set(message)).alias("messages")

    def render_single_part(short_messages_df: DataFrame) -> DataFrame:
        conversations_df = short_messages_df.groupBy("conversation").agg(
            sorted_messages
        )
        speakers = F.array_remove(
            F.array_distinct("messages.speaker"), template.system_speaker
        )
        perspectives_df = conversations_df.withColumn(
            "participant", F.explode_outer(speakers)
        )
        return _render(
            perspectives_df.withColumn("part", F.lit(0).cast("long")), template
        )

    if oversized_df.isEmpty():
        examples_df = render_single_part(messages_df)
    else:
        long_messages_df = materialize(
            messages_df.join(oversized_df, "conversation", "left_semi").distinct()
        )
        offsets_df = Timeline(["conversation"], _TURN_ORDER_COLUMNS).earlier(
            long_messages_df, before=(F.sum, message_size)
        )
        part_index = F.floor(coalesce_zero("before") / part_chars).alias("part")
        parts_df = offsets_df.groupBy("conversation", part_index).agg(sorted_messages)
        non_system_df = long_messages_df.where(
            F.col("speaker") != template.system_speaker
        )
        participants_df = non_system_df.select(
            "conversation", F.col("speaker").alias("participant")
        )
        # Materialize so Spark broadcasts this side if small, and otherwise splits skewed keys.
        participants_df = materialize(participants_df.distinct())
        multi_part_df = _render(
            parts_df.join(participants_df, "conversation", "left"), template
        )
        examples_df = render_single_part(
            messages_df.join(oversized_df, "conversation", "left_anti")
        ).union(multi_part_df)
    return examples_df.select(
        F.col("conversation.id").alias(conversation), *examples_df.columns[1:]
    )


def _render(perspectives_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each row's `messages` with its `participant` as the assistant."""
    example_keys = ["conversation", "part", "participant"]
    lines_df = perspectives_df.select(
        *example_keys, F.posexplode("messages").alias("place", "message")
    )
    speaker = F.col("message.speaker")
    participant = F.col("participant")
    body = F.concat("message.text", F.lit(template.closing))
    lines_df = lines_df.select(
        *example_keys,
        "place",
        F.concat(template.header(speaker, participant), body, F.lit("\n")).alias(
            "line"
        ),
        F.when(speaker == participant, F.length(body)).alias("learned"),
    )
    cumulative_window = (
        Window.partitionBy(*example_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = lines_df.withColumn(
        "end", F.sum(F.length("line")).over(cumulative_window) - 1
    )
    span = F.struct((F.col("end") - F.col("learned")).alias("start"), "end")
    return offsets_df.groupBy(*example_keys).agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("place", "line"))).line
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("learned").isNotNull(), span))).alias(
            "mask"
        ),
        F.count("*").alias("n_turns"),
        F.coalesce(F.sum("learned"), F.lit(0)).alias("n_masked"),
    )
