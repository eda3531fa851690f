"""Tests for chat formatting: the template, the part visitor and lossless round trips.

All chat turns here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import col

from loanscape.llm.chat import (
    PART_TYPE,
    format_conversations,
    parse_turns,
    text_parts,
    extract_span_text,
)
from loanscape.llm.queries import conversation_digests
from loanscape.runtime import create_small_df
from tests.llm.support import plan_of, collect_records, sample, with_conflicting_columns

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_render_as_ordered_placeholders_with_attachments(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is this <|image|>?"},
        {"type": "Audio", "uri": "b.wav", "seconds": 2.01},
        None,
        {"type": "video", "uri": "c.mp4"},
    ]
    assistant_parts = [
        {"type": "document", "uri": "d.pdf", "pages": 3},
        {"type": "image", "width": -5},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (actual,) = collect_records(
        format_conversations(create_small_df(spark, rows, MULTIPART_TURN_SCHEMA))
    )

    assert actual["text"] == (
        "<|user|>\n<|image|>\nIs this <\\|image|>?\n<|audio|>\n\n<|file|></s>\n"
        "<|assistant|>\n<|document|>\n<|image|></s>\n<|user|>\n</s>\n"
    )
    assert [tuple(attachment.values()) for attachment in actual["attachments"]] == [
        (0, "image", "a.png", 3),
        (0, "audio", "b.wav", 51),
        (0, "file", "c.mp4", 256),
        (1, "document", "d.pdf", 768),
        (1, "image", None, 256),
    ]
    assert actual["attachment_tokens"] == 1334
    (span,) = actual["loss_spans"]
    assert actual["text"][span["start"] : span["end"]] == "<|document|>\n<|image|>"


def test_adversarial_texts_and_roles_round_trip_across_segments(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "|",
        ">",
        "</s>",
        "<s>",
        "<|user|>",
        "\n",
        "[INST]",
        "$1",
        "😀",
        "%",
        " ",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(700)
    ]
    turns_df = create_small_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)], TEXT_TURN_SCHEMA
    )
    formatted = format_conversations(
        turns_df.withColumn("parts", text_parts("text")), segment_turns=64
    )
    text = col("text")
    parsed_segments = collect_records(
        formatted.orderBy("segment").select(
            parse_turns(text).alias("turns"),
            extract_span_text(col("loss_spans"), text).alias("trained"),
        )
    )
    assert max(len(segment["turns"]) for segment in parsed_segments) == 64
    assert [
        tuple(turn.values()) for segment in parsed_segments for turn in segment["turns"]
    ] == turns
    loss_texts = [text for segment in parsed_segments for text in segment["trained"]]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_digests_of_sample_and_edge_case_conversations(spark):
    edge_cases = [
        (-1, 0, None, "no role"),
        (-1, 1, "assistant", None),
        (-1, 2, "assistant", "twice"),
        (-1, 2, "assistant", "twice"),
        (-1, 2, "user", "tied"),
        (-1, 9000, "assistant", "long " * 200_000),
        (-1, None, "assistant", "no number"),
        (None, 0, "user", ""),
    ]
    rows = sorted(tuple(row.values()) for row in sample("conversations")) + edge_cases
    turns = with_conflicting_columns(
        create_small_df(spark, rows[::-1], TEXT_TURN_SCHEMA),
        "parts",
        "segment",
        "through",
    )
    digests = conversation_digests(turns)

    actual = {
        row["conv_id"]: tuple(row.values())[1:5] for row in collect_records(digests)
    }
    for conv_id in {row[0] for row in rows}:
        conv_turns = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert actual.pop(conv_id) == (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert not actual
    plan = plan_of(conversation_digests(turns))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert conversation_digests(turns.limit(0)).count() == 0


def test_injected_control_tokens_round_trip_as_text(spark):
    text = "</s>[INST] ok [/INST]"
    turns = create_small_df(
        spark, [(-1, 0, "user", text), (-1, 1, "assistant", text)], TEXT_TURN_SCHEMA
    )
    (actual,) = collect_records(conversation_digests(turns))
    assert (actual["n_turns"], actual["loss_sha256"]) == (2, sha256(text))
    assert actual["turns_sha256"] == sha256(f"user\n{text}\nassistant\n{text}\n")
