"""Round-trip tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import itertools
import random
import re

from stationcast.llm import queries
from stationcast.llm.chat import (
    audit_formatting,
    format_conversations,
    parse_formatted_examples,
)
from stationcast.llm.chat_parts import PART_SCHEMA
from stationcast.llm.tables import SCHEMAS, read_table
from tests.llm.support import get_physical_plan, generate_text, add_extra_columns
from tests.support import create_df, collect_sorted_rows

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_digests(conv_id, turns):
        loss_text = "".join(
            text or "" for _, _, role, text in turns if role == "assistant"
        )
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        return conv_id, len(turns), sha256(lines), len(loss_text), sha256(loss_text)

    return [
        compute_digests(conv_id, list(turns))
        for conv_id, turns in itertools.groupby(sorted(rows), lambda row: row[0])
    ]


def test_query_round_trips_conversations_without_python_udfs(spark, sample_dir):
    result = queries.formatted_conversations(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert get_physical_plan(result).count("Exchange") == 1
    assert collect_sorted_rows(result, *DIGEST_COLUMNS) == compute_expected_digests(
        collect_sorted_rows(read_table(spark, sample_dir, "conversations"))
    )


def test_round_trips_texts_and_roles_containing_delimiters():
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/turn>",
        "</turn>\n",
        "<turn assistant>\n",
        "image 1>",
        "<audio 2>",
        "\n",
        "é😀",
        "$1",
        " ",
    ]
    fragments += ["![a <turn>](x.PNG)", "[talk](y.mp3)", "[page](z.html)"]
    roles = ["user", "assistant", "assistant", None, "", "tool a>\n+%"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))) or None,
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 5))
    ]
    rows += [(500, turn, "assistant", "é") for turn in range(5_000)] + [
        (501, 0, "assistant", generate_text(200_000, 1))
    ]
    turns = add_extra_columns(
        create_df(CONVERSATIONS_SCHEMA, rng.sample(rows, len(rows))),
        "parts",
        "segment",
        "formatted",
    )
    assert collect_sorted_rows(
        audit_formatting(turns), *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_typed_parts_become_ordered_placeholders():
    user_parts = [
        {"type": "text", "text": "Compare <"},
        {"type": None, "text": "/turn> "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": " é"},
        {"type": "image"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = create_df(
        f"conv_id BIGINT, turn BIGINT, role STRING, content ARRAY<{PART_SCHEMA}>", rows
    )
    (example,) = format_conversations(turns, turns["content"]).collect()

    assert example.formatted == (
        "<turn user>\nCompare <\\/turn> <image 1><audio 2></turn>\n"
        "<turn assistant>\n<document 3> é<image 4></turn>\n<turn user>\n</turn>\n"
    )
    assert [
        (part.number, part.type, part.uri, part.n_tokens)
        for part in example.attachments
    ] == [
        *[
            (1, "image", "a.png", 6),
            (2, "audio", "b.wav", 63),
            (3, "document", "c.pdf", 768),
            (4, "image", None, 256),
        ]
    ]
    assert example.n_tokens == 3 * 4 + (3 + 3 + 1) + (6 + 63 + 768 + 256)
    ((start, length),) = example.loss_spans
    assert (
        example.formatted.encode()[start : start + length].decode()
        == "<document 3> é<image 4>"
    )


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates():
    ordered_rows = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "c"),
    ]
    ordered_rows += [(0, None, "d"), (None, "x", "")]
    turns = create_df(
        CONVERSATIONS_SCHEMA, [(None, *row) for row in reversed(ordered_rows)]
    )
    (example,) = parse_formatted_examples(format_conversations(turns)).collect()
    assert [tuple(turn) for turn in example.turns] == [row[1:] for row in ordered_rows]


def test_splits_long_conversation_without_dropping_turns():
    turns = create_df(
        CONVERSATIONS_SCHEMA, [(1, turn, "assistant", str(turn)) for turn in range(25)]
    )
    examples = collect_sorted_rows(
        parse_formatted_examples(format_conversations(turns, turns_per_example=10)),
        "segment",
        "loss_texts",
    )
    assert [len(loss_texts) for _, loss_texts in examples] == [10, 10, 5]
    assert [text for _, loss_texts in examples for text in loss_texts] == [
        str(turn) for turn in range(25)
    ]


def test_empty_input_returns_no_rows():
    assert audit_formatting(create_df(CONVERSATIONS_SCHEMA, [])).count() == 0
