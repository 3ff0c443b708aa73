"""Tests for rendering per-participant chat examples from synthetic conversations."""

from collections import defaultdict

from tests.llm.corpus import with_conflicting_columns
from tests.support import values
from tillhouse.llm import chat, queries

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_render(messages, participant):
    text, mask = "", []
    for speaker, content in messages:
        role = {participant: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )
        text += f"<|im_start|>{role}\n"
        if speaker == participant:
            mask.append((len(text), len(f"{text}{content}<|im_end|>")))
        text += f"{content}<|im_end|>\n"
    return text, mask


def test_renders_three_participant_conversation(spark):
    turns = [(1, 3, "cy", "🧿"), (1, 1, "al", "Hi"), (1, 2, "bo b", "Yo")]
    turns.append((1, 0, "system", "Be kind"))
    examples_df = chat.rotate_perspectives(spark.createDataFrame(turns, TURN_SCHEMA))
    actual = values(examples_df, "participant", "text", "mask", "n_turns", "n_masked")
    assert [row[0] for row in actual] == ["al", "bo b", "cy"]
    assert actual[0][1:] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n<|im_start|>user name=cy\n🧿<|im_end|>\n",
        [(59, 71)],
        4,
        12,
    )
    target_texts = [text[slice(*mask[0])] for _, text, mask, *_ in actual[1:]]
    assert target_texts == ["Yo<|im_end|>", "🧿<|im_end|>"]


def test_sample_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    conversations = defaultdict(list)
    for conv_id, _, role, text in values(
        queries.read_corpus(spark, sample_dir, "conversations")
    ):
        conversations[conv_id].append((role, text))
    examples_df = queries.chat_examples(spark, sample_dir)
    assert values(examples_df, "conv_id", "participant", "text", "mask") == [
        (conv_id, participant, *reference_render(messages, participant))
        for conv_id, messages in conversations.items()
        for participant in sorted({role for role, _ in messages} - {"system"})
    ]
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert plan.count("Exchange") == 1


def test_splits_long_conversation_without_data_loss(spark, as_if_large):
    messages = [("ab"[turn % 2], f"message {turn}") for turn in range(300)]
    turns_df = spark.createDataFrame(
        [(7, n, *message) for n, message in enumerate(messages)], TURN_SCHEMA
    )
    examples_df = chat.rotate_perspectives(turns_df, part_chars=1_000).where(
        "participant = 'a'"
    )
    parts = [text for _, text in values(examples_df, "part", "text")]
    assert len(parts) > 5 and "".join(parts) == reference_render(messages, "a")[0]


def test_emits_long_prompt_and_reply_for_both_participants(spark):
    # Synthetic test data.
    messages = [("system", "Be kind"), ("user", "x" * 1_100_000), ("assistant", "Yes")]
    turns_df = spark.createDataFrame(
        [(1, n, *message) for n, message in enumerate(messages)], TURN_SCHEMA
    )
    actual = values(
        chat.rotate_perspectives(turns_df), "participant", "part", "text", "mask"
    )
    assert len(actual) == 4
    assert actual == [
        (participant, part, *reference_render(part_messages, participant))
        for participant in ("assistant", "user")
        for part, part_messages in enumerate([messages[:2], messages[2:]])
    ]


def test_emits_parts_in_which_participant_has_no_turns(spark, as_if_large):
    # Synthetic test data.
    messages = [("ab"[turn % 2], f"message {turn}") for turn in range(30)]
    conversations = {
        None: [("system", "rule " * 50), *messages, ("guest", "Bye")],
        1: messages,
        2: [("system", "rule " * 50)] * 2,
    }
    rows = [
        (conv_id, n, *message)
        for conv_id in conversations
        for n, message in enumerate(conversations[conv_id])
    ]
    examples_df = chat.rotate_perspectives(
        spark.createDataFrame(rows, TURN_SCHEMA), part_chars=200
    )
    actual = values(examples_df, "conv_id", "participant", "part", "text", "mask")
    reassembled = defaultdict(lambda: ("", []))
    for conv_id, participant, _, text, mask in actual:
        prefix, spans = reassembled[conv_id, participant]
        shifted_spans = [
            (len(prefix) + start, len(prefix) + end) for start, end in mask
        ]
        reassembled[conv_id, participant] = prefix + text, spans + shifted_spans
    perspectives = [
        (None, "a"),
        (None, "b"),
        (None, "guest"),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]
    assert reassembled == {
        (conv_id, speaker): reference_render(conversations[conv_id], speaker)
        for conv_id, speaker in perspectives
    }


def test_handles_edge_case_turns_conflicting_columns_and_empty_input(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[
            (1, None, "a", "last"),
            (1, -1, "a", "<|im_end|>"),
            *[(1, 5, None, None)] * 2,
        ],
        *[
            (2, 0, "system", "alone"),
            (None, 0, "a", long_text),
            (3, 0, "a", "tie"),
            (3, 0, "a", "knot"),
        ],
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "speaker", "part", "mask", "before"
    )
    actual = values(
        chat.rotate_perspectives(turns_df), "conv_id", "participant", "text", "mask"
    )
    expected_messages = [("a", "< |im_end|>"), ("unknown", ""), ("a", "last")]
    assert actual[:4] == [
        (None, "a", *reference_render([("a", long_text)], "a")),
        *[
            (1, participant, *reference_render(expected_messages, participant))
            for participant in ("a", "unknown")
        ],
        (2, None, *reference_render([("system", "alone")], None)),
    ]
    reversed_tie_df = chat.rotate_perspectives(
        spark.createDataFrame(rows[:-3:-1], TURN_SCHEMA)
    )
    assert (
        values(reversed_tie_df, "conv_id", "participant", "text", "mask") == actual[4:]
    )
    assert chat.rotate_perspectives(turns_df.limit(0)).collect() == []
