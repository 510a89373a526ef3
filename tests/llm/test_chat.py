"""Chat formatting tests. All turns are synthetic, and some deliberately imitate control tokens."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_executed_plan, create_df, collect_as_dicts, settings
from yardbook.llm.chat_layouts import (
    LAYOUTS,
    RepeatedTurns,
    Layout,
    RoleField,
    Turn,
    normalize_turns,
    group_messages,
)
from yardbook.llm.chat_template import ChatTemplate, format_chats
from yardbook.operators.skew import HOT_KEY_SETTING

EXPECTED_TURNS = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": role, "content": text} for role, text in EXPECTED_TURNS]
CONTENT_PARTS = [{"type": "text", "text": "q"}, {"type": "image", "url": "x"}, "?"]

RECORD_CASES = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {
            "id": 4,
            "meta": {"a>`b: ": [{"prompt": 1}]},
            "messages": MESSAGES,
            "prompt": "q",
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"messages": [{"content": CONTENT_PARTS, "role": "tool"}, {"content": None}]},
        "messages",
        [("tool", "q?"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "conversations",
        EXPECTED_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
        "contents",
        [("assistant", "ab")],
    ),
    (
        {"dialog": {"exchanges": [{"user": "q", "assistant": "a"}] * 2}},
        "exchanges",
        EXPECTED_TURNS * 2,
    ),
    (
        {"instruction": "q", "input": "", "output": "a", "system": None},
        "instruction",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "q", "input": "i", "output": 7},
        "instruction",
        [("user", "q\n\ni"), ("assistant", "7")],
    ),
    (
        {"system": "s", "prompt": "q", "completion": "a"},
        "completion",
        [("system", "s"), *EXPECTED_TURNS],
    ),
    ({"response": "a", "prompt": "q"}, "response", EXPECTED_TURNS),
    (
        {"question": "[1]", "answer": "null"},
        "question",
        [("user", "[1]"), ("assistant", "null")],
    ),
    ({"prompt": "q", "completion": "a", "response": "b"}, None, None),
    ({"messages[].role": "user", "messages[].content": "q"}, None, None),
    ({"messages": []}, None, None),
    (MESSAGES, None, None),
    (None, None, None),
]


def create_records_df(spark, texts):
    return create_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "text", "record"
    )


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_schema_fingerprint(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORD_CASES),
        None,
        "",
        "{not json",
    ]
    actual = collect_as_dicts(
        format_chats(create_records_df(spark, texts)).orderBy("doc_id")
    )
    assert [(row["layout"], to_role_text_pairs(row["turns"])) for row in actual] == [
        row[1:] for row in RECORD_CASES
    ] + [(None, None)] * 3
    assert all(
        (row["formatted"] is None) == (row["layout"] is None) and row["a.b"] == "extra"
        for row in actual
    )
    assert actual[0]["field_paths"] == [
        "messages",
        "messages[].content",
        "messages[].role",
    ]
    assert (
        actual[0]["formatted"]
        == "<|im_start|>user<|im_sep|>q<|im_end|><|im_start|>assistant<|im_sep|>a<|im_end|>"
    )


def test_supports_custom_layouts_and_rejects_ambiguous_layouts(spark):
    forum_layout = Layout(
        "forum",
        [
            RepeatedTurns(
                "thread.posts",
                [Turn(RoleField("by.kind", {"staff": "assistant"}), "body.raw")],
            )
        ],
    )
    record = {"thread": {"posts": [{"by": {"kind": "staff"}, "body": {"raw": "a"}}]}}
    (row,) = collect_as_dicts(
        normalize_turns(
            create_records_df(spark, [json.dumps(record)]), layouts=[forum_layout]
        )
    )
    assert to_role_text_pairs(row["turns"]) == [("assistant", "a")]
    with pytest.raises(ValueError, match="told apart"):
        normalize_turns(
            create_records_df(spark, []),
            layouts=[*LAYOUTS, Layout("again", LAYOUTS[0].parts)],
        )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ["<<SYS>>", "é$"])],
)
def test_turns_round_trip_without_control_token_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:-1] for control in template.controls),
        "<",
        "[",
        ">",
        "\\",
        "$0",
        "\n",
        "😀",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)),
        *EDGE_CASE_TEXTS[1:],
    ]
    roles = ["user", "assistant", "assistant", "", "a\nb\\", template.role_end]
    chats = [
        [(rng.choice(roles), text) for text in texts[offset::40]]
        for offset in range(40)
    ]
    json_records = [
        json.dumps(
            {"messages": [{"role": role, "content": text} for role, text in chat]}
        )
        for chat in chats
    ]
    round_trip_df = format_chats(
        create_records_df(spark, json_records), template=template
    ).select(
        "doc_id",
        "formatted",
        template.read_turns(col("formatted")).alias("turns"),
        template.read_loss_texts(col("formatted"), col("loss_spans")).alias("trained"),
    )
    for row in collect_as_dicts(round_trip_df):
        chat = chats[row["doc_id"]]
        assert to_role_text_pairs(row["turns"]) == chat
        assert row["trained"] == [text for role, text in chat if role == "assistant"]
        counts = [row["formatted"].count(control) for control in template.controls]
        assert counts == [len(chat)] * 3 + [0] * len(template.reserved)
    assert not any(
        keyword in get_executed_plan(round_trip_df, final=False)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_rejects_markers_that_can_overlap():
    for markers in (("##", "<b>", "<c>"), ("<a>", "<a>x", "<c>"), ("<", "<b>", "<c>")):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_orders_turns_with_ties_duplicates_and_nulls(spark):
    schema = "conv_id long, turn long, role string, text string, record string"
    rows = [
        (1, None, "user", "z"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    turns_df = create_df(
        spark, schema, [(*row, "extra") for row in [*rows, (None, 0, "assistant", "x")]]
    )
    assert {
        row["conv_id"]: to_role_text_pairs(row["turns"])
        for row in collect_as_dicts(format_chats(group_messages(turns_df)))
    } == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")],
        None: [("assistant", "x")],
    }
    assert (
        collect_as_dicts(format_chats(group_messages(create_df(spark, schema)))) == []
    )


def test_splits_hot_key_conversation_into_bounded_parts_without_data_loss(spark):
    chat = [("assistant" if i % 3 else "user", f"é{i}") for i in range(700)]
    unnumbered_turns = [("user", "again")] * 300
    rows = [(1, 10 * i, *turn) for i, turn in enumerate(chat)] + [
        (1, None, *turn) for turn in unnumbered_turns
    ]
    rows += [(2, i, *turn) for i, turn in enumerate(EXPECTED_TURNS)]
    random.Random(0).shuffle(rows)
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    with settings(spark, {HOT_KEY_SETTING: 100}):
        *parts, small_chat = collect_as_dicts(
            format_chats(group_messages(turns_df, 64)).orderBy("conv_id", "part")
        )
    assert [(row["part"], len(row["turns"])) for row in parts] == list(
        enumerate([64] * 15 + [40])
    )
    expected_text = "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>"
        for role, text in chat + unnumbered_turns
    )
    assert "".join(row["formatted"] for row in parts) == expected_text
    assert (small_chat["part"], to_role_text_pairs(small_chat["turns"])) == (
        0,
        EXPECTED_TURNS,
    )


def test_loss_spans_cover_assistant_text_for_any_chat_length(spark):
    lengths = [1, 2, 3, 4, 5, 8, 9, 100_000]
    chats = [
        [{"role": EXPECTED_TURNS[i % 2][0], "content": f"é{i}"} for i in range(n)]
        for n in lengths
    ]
    formatted_df = format_chats(
        create_records_df(spark, [json.dumps({"messages": chat}) for chat in chats])
    )
    for row in collect_as_dicts(
        formatted_df.select("doc_id", "formatted", "loss_spans")
    ):
        data = row["formatted"].encode()
        loss_texts = [
            data[span["start"] : span["start"] + span["length"]].decode()
            for span in row["loss_spans"]
        ]
        assert loss_texts == [f"é{i}" for i in range(1, lengths[row["doc_id"]], 2)]
