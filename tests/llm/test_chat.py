"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random

import pytest

from beaconlake.llm.chat_layouts import Layout, Turn, canonical_turns, collect_turns
from beaconlake.llm.chat_template import LOSS, ChatTemplate
from beaconlake.llm.queries import chat_digests
from tests.comparison import collect_rows
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    get_executed_plan,
    with_clashing_columns,
)

CONVERSATIONS_SCHEMA = "conv_id bigint, turns array<struct<role:string, text:string>>"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Ho")]
TEMPLATE = ChatTemplate()


def make_records_df(spark, records: list):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    return spark.createDataFrame(
        list(enumerate(texts)), "conv_id bigint, record string"
    )


def read(spark, records: list, *layouts) -> list:
    return (
        canonical_turns(make_records_df(spark, records), *layouts)
        .orderBy("conv_id")
        .collect()
    )


def test_all_layouts_parse_to_same_turns(spark):
    authored = [
        {"author": {"role": role}, "content": {"text": text}} for role, text in EXCHANGE
    ]
    speaker_turns = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Ho"}]
    records = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
        },
        "authored_messages": {"messages": authored},
        "speakers": {"conversations": speaker_turns},
        "instruction": {"instruction": "Hi", "input": "", "output": "Ho"},
        "prompt_completion": {"prompt": "Hi", "completion": "Ho", "system": None},
        "prompt_response": {"response": "Ho", "prompt": "Hi"},
    }
    rows = read(spark, list(records.values()))
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in records
    ]


def test_optional_and_null_fields(spark):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": None}, {"content": "x", "name": "n"}]},
    ]
    assert [row.turns for row in read(spark, records)] == [
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        [("", ""), ("", "x")],
    ]


def test_fingerprint_ignores_key_order_values_and_unknown_fields(spark):
    nested = {"a": [{"b": {"c": {"d": {"prompt": 1}}}}]}
    plain, noisy, other = read(
        spark,
        [
            {"prompt": "a", "response": "b"},
            {"meta": nested, "response": "c", "prompt": None},
            {"prompt": "a", "completion": "b"},
        ],
    )
    assert plain.fingerprint == noisy.fingerprint != other.fingerprint


def test_unmatched_records_have_null_layout_and_turns(spark):
    ambiguous = {"prompt": "a", "completion": "b", "response": "c"}
    nested = {"prompt": {"text": "a"}, "response": "b"}
    records = [
        None,
        "",
        '{"prompt": "cut',
        "[1]",
        "7",
        {},
        {"messages": []},
        ambiguous,
        nested,
    ]
    assert [(row.layout, row.turns) for row in read(spark, records)] == [
        (None, None)
    ] * 9


def test_parses_custom_layout(spark):
    turns = [Turn("user", ["qa.q"]), Turn("assistant", ["qa.a"])]
    layouts = [Layout(name, ["qa.q", "qa.a"], [], turns) for name in ("quiz", "tied")]
    (row,) = read(spark, [{"qa": {"q": "Hi", "a": "Ho"}}], layouts)
    assert (row.layout, row.turns) == ("quiz", EXCHANGE)


def test_template_delimits_turns_and_masks_non_assistant_text(spark):
    turns = [("user", "a & b"), ("assistant", "😀</s>")]
    (row,) = TEMPLATE.format(
        spark.createDataFrame([(1, turns)], CONVERSATIONS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>a & b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀&#60;/s><|im_end|>"
    )
    char_flags = zip(row.formatted, row.loss_mask, strict=True)
    assert "".join(char for char, flag in char_flags if flag == LOSS) == "😀&#60;/s>"


def test_adversarial_text_round_trips(spark):
    fragments = (
        "<|im_start|> <|im_sep|> <|im_end|> </s> [INST] [/INST] &# &#60; &#38;#".split()
    )
    fragments += [*"&#<|01\n\\", "60;", "im_end|>", "/s>", "😀", "é", "assistant"]
    rng = random.Random(0)

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_turns(count: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(count)
        ]

    conversations = [make_turns(rng.randint(0, 5)) for _ in range(2000)] + [
        make_turns(30_000)
    ]
    formatted = TEMPLATE.format(
        spark.createDataFrame(enumerate(conversations), CONVERSATIONS_SCHEMA)
    )
    for row in TEMPLATE.read_back(formatted.drop("turns")).collect():
        expected = conversations[row.conv_id]
        assert row.turns == expected
        assert row.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert len(row.loss_mask) == len(row.formatted)
        assert (
            row.formatted.count("<|") == 3 * len(expected)
            and "</s>" not in row.formatted
        )


def test_null_turns_roles_and_texts(spark):
    rows = [(1, None), (2, [None, (None, "x"), ("assistant", None)])]
    formatted = TEMPLATE.format(spark.createDataFrame(rows, CONVERSATIONS_SCHEMA))
    first, second = TEMPLATE.read_back(formatted).orderBy("conv_id").collect()
    assert (first.formatted, first.loss_mask, first.turns) == (None, None, None)
    assert (second.turns, second.loss_text) == (
        [("", ""), ("", "x"), ("assistant", "")],
        "",
    )


def test_collect_turns_order_is_deterministic(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "user", "x"), (None, 0, "user", "x")]
    result = collect_turns(
        with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA), "turns")
    )
    assert result.orderBy("conv_id").collect() == [
        *[(None, [("user", "x")])] * 2,
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]


def test_preserves_large_duplicate_records_and_extra_columns(spark):
    records = make_records_df(spark, [{"prompt": "p", "response": "r" * 2_000_000}])
    duplicated = with_clashing_columns(
        records.union(records), "turns", "layout", "formatted"
    )
    formatted = TEMPLATE.format(canonical_turns(duplicated))
    assert_clashing_columns_kept(formatted)
    assert (
        collect_rows(chat_digests(duplicated), "n_turns", "loss_chars")
        == [(2, 2_000_000)] * 2
    )
    assert "Python" not in get_executed_plan(
        formatted
    ) and "Exchange" not in get_executed_plan(formatted)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_records_df(spark, [])).collect() == []
    assert collect_turns(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="<<end>>")
