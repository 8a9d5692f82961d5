"""Round-trip tests for chat formatting. All conversation turns in this module are synthetic."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lendmart.llm import chat
from tests.llm.samples import collect_row_counts
from tests.support import read_rows

TEMPLATE = chat.ChatTemplate()
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TURNS = [
    (-1, 1, "assistant", "é\U0001f600 </s><|turn|>user<|says|>␛␛<␛/s>"),
    (-1, 0, "user</s>\n", None),
    (-1, None, None, "last"),
    (-1, -300, "system", ""),
    (-2, 0, "user", "b"),
    (-2, 0, "user", "a"),
    (-2, 0, "user", "a"),
    (-2, 0, "assistant", None),
    (None, 0, "assistant", "no id"),
    *(
        (-3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(1000)
    ),
    *((-4, 5, "assistant", letter * 3_000_000) for letter in "zyx"),
]


def test_formats_text_and_loss_mask(spark):
    turns = [
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "hé"),
        (2, 0, "user", "[INST]"),
    ]
    formatted_df = chat.format_conversations(spark.createDataFrame(turns, TURN_SCHEMA))
    assert sorted(formatted_df.collect()) == [
        (
            1,
            0,
            0,
            "<|turn|>user<|says|>hé</s><|turn|>assistant<|says|>é<␛/s></s>",
            [51],
            [57],
        ),
        (2, 0, 0, "<|turn|>user<|says|>[␛INST]</s>", [], []),
    ]


def test_all_turns_round_trip(spark, small_dir):
    turns = [
        tuple(row.values()) for row in read_rows(small_dir, "conversations")
    ] + EDGE_CASE_TURNS
    conversations = defaultdict(list)
    expected = Counter()
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        assistant_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected[
            conv_id, len(messages), digests[0], len(assistant_text), digests[1]
        ] += 1

    clashing_columns = {
        name: lit(1) for name in ("section", "part", "said", "n_bytes", "turns")
    }
    formatted_df = chat.format_conversations(
        spark.createDataFrame(turns, TURN_SCHEMA).withColumns(clashing_columns)
    )
    assert (
        collect_row_counts(
            chat.audit_conversations(formatted_df).drop("formatted_chars")
        )
        == expected
    )
    rows_per_conversation = collect_row_counts(formatted_df, "conv_id")
    assert [rows_per_conversation[(conv_id,)] for conv_id in (0, -3, -4)] == [1, 4, 2]


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.audit_conversations(
            chat.format_conversations(spark.createDataFrame([], TURN_SCHEMA))
        ).collect()
        == []
    )


@given(
    st.lists(st.sampled_from([*TEMPLATE.controls(), *"<>/s[|␛\n", "/s>", "INST]"])).map(
        "".join
    )
)
def test_escaping_is_reversible_and_leaves_no_control_strings(text):
    [escaped] = TEMPLATE.escaped(pa.array([text])).to_pylist()
    assert TEMPLATE.unescaped(escaped) == text and not any(
        control in escaped for control in TEMPLATE.controls()
    )


@pytest.mark.parametrize(
    "fault", [{"turn_end": "###"}, {"role_end": "\n"}, {"escape": "|"}]
)
def test_rejects_template_vulnerable_to_injection(fault):
    with pytest.raises(ValueError, match="Control strings"):
        chat.ChatTemplate(**fault)
