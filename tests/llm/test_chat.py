"""Tests for conversation formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest

from cropledger.llm.chat import (
    PART_TYPE,
    ChatTemplate,
    format_conversations,
    text_parts,
)
from cropledger.llm.queries import compute_conversation_digests
from cropledger.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import select_sorted

TURN_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See 🌾"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "</"},
        None,
        {"type": "video", "text": "s>"},
        {"type": "document"},
        {"text": "."},
    ]
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, None, None),
        ],
        TURN_SCHEMA,
    )
    [row] = format_conversations(turns).collect()
    assert row.formatted == (
        r"<s>user<|sep|>See 🌾<|image|><|audio|></s><s>assistant<|sep|><\/s><|document|>.</s><s><|sep|></s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"<\/s>",
        ".",
    ]
    assert [(item.kind, item.uri, item.tokens) for item in row.attachments] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 50),
        ("document", None, 256),
    ]
    assert all(
        row.formatted.startswith(f"<|{item.kind}|>", item.start)
        for item in row.attachments
    )
    assert (row.n_turns, row.attachment_tokens) == (3, 312)


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "s>",
        "$0",
        "\n",
        "\r",
        "é",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "<|sep|>\\"]
    turn_numbers = [None, -200, 0, 1, 1, 127, 128, 10**12]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]
    expected = set()
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for conv, turn, role, text in rows
            if conv == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.add(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript.encode()).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"]),
        "parts",
        "segment",
        "turns",
        "pieces",
    )
    assert {
        row[:5] for row in compute_conversation_digests(turns).collect()
    } == expected


def test_splits_long_conversation_into_bounded_segments_without_python_udfs(
    spark, capsys
):
    turns = spark.range(1000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "'[INST]' AS text"
    )
    segments = format_conversations(
        turns.withColumn("parts", text_parts("text")), turns_per_segment=300
    )
    assert select_sorted(segments, "segment", "n_turns") == [
        (0, 300),
        (1, 300),
        (2, 300),
        (3, 100),
    ]
    assert segments.filter("contains(formatted, '[INST]')").isEmpty()
    segments.explain()
    assert "Python" not in capsys.readouterr().out


def test_portions_stay_bounded_with_many_duplicate_and_null_turn_numbers(spark):
    turns = spark.range(100_000).selectExpr(
        "bigint(NULL) AS conv_id",
        "IF(id % 2 = 0, 7L, NULL) AS turn",
        "'u' AS role",
        "string(least(id, 60000)) AS text",
    )
    portions = format_conversations(
        turns.withColumn("parts", text_parts("text")), turns_per_segment=32
    )
    rows = select_sorted(portions, "segment", "portion", "n_turns", "formatted")
    expected_turns = sorted((i % 2, str(min(i, 60_000))) for i in range(100_000))
    assert max(row[2] for row in rows) == 32
    assert "".join(row[3] for row in rows).split("</s>")[:-1] == [
        f"<s>u<|sep|>{text}" for _, text in expected_turns
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        spark.createDataFrame([], SCHEMAS["conversations"])
    ).isEmpty()


@pytest.mark.parametrize("marker", ["", "<", "<a<b>", "<\\>"])
def test_rejects_unescapable_control_strings(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
