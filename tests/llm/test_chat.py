"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from doorstep.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
    render_turns,
)
from doorstep.llm.tables import TABLE_SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

CONVERSATIONS_SCHEMA = TABLE_SCHEMAS["conversations"]


def test_uses_minimal_escape_level(spark):
    texts = [r"a \ b < c", "</s>[INST] ok [/INST]", r"</s> and <\/s>"]
    turns_df = table(
        spark,
        [(conv_id, 0, "user", text) for conv_id, text in enumerate(texts)],
        CONVERSATIONS_SCHEMA,
    )
    formatted_df = (
        format_conversations(turns_df)
        .orderBy("conv_id")
        .select("formatted", "escape_level")
    )
    assert "Python" not in get_physical_plan(formatted_df)
    assert formatted_df.collect() == [
        (r"<s>user<|text|>a \ b < c</s>", 0),
        (r"<s>user<|text|><\/s>[\INST] ok [\/INST]</s>", 1),
        (r"<s>user<|text|><\/s> and <\\/s></s>", 2),
    ]
    rendered_df = (
        render_turns(turns_df).orderBy("conv_id").select("rendered", "escape_level")
    )
    assert rendered_df.collect() == formatted_df.collect()


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "»\n", "<|im_end|>\n", ())],
)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(3)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[»\\\\é\n$1",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    conversations.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "é</s>" * 100_000]]
    )
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    parsed = parse_conversations(
        format_conversations(table(spark, rows, CONVERSATIONS_SCHEMA), template),
        template,
    ).collect()
    assert {row.conv_id: row.turns for row in parsed} == dict(enumerate(conversations))
    for row in parsed:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert row.formatted.count(template.turn_end) == len(row.turns)
        assert not any(reserved in row.formatted for reserved in template.reserved)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a "),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "é"),
        (None, 0, "user", "lost"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows, CONVERSATIONS_SCHEMA), "formatted", "safe", "end", "turns"
    )
    parsed = {
        row.conv_id: row
        for row in parse_conversations(format_conversations(turns_df)).collect()
    }
    assert [text for _, text in parsed[1].turns] == [
        "",
        "a",
        "a ",
        "b",
        "é",
        "é",
        "last",
    ]
    assert parsed[1].turns[0] == ("", "")
    encoded = parsed[1].formatted.encode()
    assert [
        encoded[offset : offset + length].decode()
        for offset, length in parsed[1].loss_mask
    ] == ["é", "é"]
    assert (parsed[None].turns, parsed[None].loss_mask) == ([("user", "lost")], [])


def test_oversized_conversation_parts_concatenate_to_full_text(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", None]
    rows = [(1, turn, rng.choice(roles), f"é</s> {turn}") for turn in range(-5, 600)]
    rows += [
        (None, rng.choice([0, 1, None]), rng.choice(roles), f"{n % 200}")
        for n in range(400)
    ]
    rows += [(None, 0, "user", text * 300) for text in ("</s>", "<A", "[INST]", "[J")]
    rows += [
        (2, 0, "user", "short"),
        (3, 0, "user", None),
        (3, 1, "assistant", "x" * 5_000),
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows, CONVERSATIONS_SCHEMA), "part", "oversized", "size", "_key"
    )
    unsplit_by_id = {
        row.conv_id: row
        for row in parse_conversations(format_conversations(turns_df)).collect()
    }
    parts_df = parse_conversations(
        format_conversations(turns_df, part_bytes=1_000)
    ).orderBy("part")
    assert "Python" not in get_physical_plan(parts_df)
    parts = parts_df.collect()
    for conv_id, expected in unsplit_by_id.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert conv_parts[0].part == 0 and {part.oversized for part in conv_parts} == {
            conv_id != 2
        }
        assert "".join(part.formatted for part in conv_parts) == expected.formatted
        assert "".join(part.loss_text for part in conv_parts) == expected.loss_text
        assert [turn for part in conv_parts for turn in part.turns] == expected.turns
    for part in parts:
        assert sum(len(role + text) + 15 for role, text in part.turns[:-1]) < 1_100


def test_parser_rejects_malformed_text(spark):
    texts = [
        "",
        "<s>user<|text|>unfinished",
        "<s>no text</s>",
        "<s>a<|text|>[INST]</s>",
    ]
    parsed_df = spark.range(1).select(
        *(ChatTemplate().parse(lit(text)) for text in texts)
    )
    assert list(parsed_df.first()) == [[], None, [None], [None]]


def test_empty_input_returns_no_conversations(spark):
    assert (
        parse_conversations(
            format_conversations(table(spark, [], CONVERSATIONS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(role_end="\n")


def test_splits_many_tied_and_duplicate_turns_into_bounded_parts(spark):
    # All turns are synthetic test data.
    common_prefix = "the same long opening " * 4
    part_bytes = 500
    rows = [
        (1, 0, "user", "first"),
        *[(1, 1, "assistant", "again")] * 400,
        (1, 2, "user", "last"),
    ]
    rows += [(None, None, "assistant", f"{common_prefix}{i % 25}") for i in range(60)]
    rows += [(2, 0, "user", "long " * 250)] * 3
    turns_df = table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    parts = parse_conversations(
        format_conversations(turns_df, part_bytes=part_bytes)
    ).collect()
    for conv_id in (1, None, 2):
        conv_parts = sorted(
            (row for row in parts if row.conv_id == conv_id), key=lambda row: row.part
        )
        expected = [row[2:] for row in sorted(row for row in rows if row[0] == conv_id)]
        assert [tuple(turn) for row in conv_parts for turn in row.turns] == expected
        expected_loss_text = "".join(
            text for role, text in expected if role == "assistant"
        )
        assert "".join(row.loss_text for row in conv_parts) == expected_loss_text
        assert all(
            len(row.formatted) < 2 * part_bytes or len(row.turns) == 1
            for row in conv_parts
        )
