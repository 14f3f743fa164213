r"""Format conversations for training, using only built-in Spark functions.

A visitor flattens each message's typed parts in order. Text is rendered inline; an attachment is replaced by a
numbered placeholder and recorded with its reference and expanded token count::

    <turn user>
    What is on <image 1>?</turn>
    <turn assistant>
    A tag, written <\/turn>.</turn>

Text is escaped to prevent marker injection: wherever ``<`` precedes a marker name, with or without backslashes in
between, one extra backslash is inserted after it. Parsing removes that backslash. All other text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.llm.chat_parts import (
    ATTACHMENT_TYPES,
    PART_SCHEMA,
    TokenCosts,
    is_attachment,
    split_into_parts,
)

LOSS_ROLE = "assistant"

# Per-turn overhead: the opening and closing markers, the role, and the newline after it.
TOKENS_PER_TURN = 4

DEFAULT_COSTS = TokenCosts()

_MARKER_NAMES = "|".join(["/?turn", *ATTACHMENT_TYPES])
_PLACEHOLDER = rf"<(?:{'|'.join(ATTACHMENT_TYPES)}) (\d+)>"
_END_OF_TURN = "</turn>\n"


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    costs: TokenCosts = DEFAULT_COSTS,
    turns_per_example: int | None = None,
) -> DataFrame:
    """Build one training example per conversation in ``turns_df`` (conv_id, turn, role, text).

    ``parts`` is an array of ``chat_parts.PART_SCHEMA`` structs; by default it is parsed from text. Each example has
    conv_id, ``segment``, the ``formatted`` string, ``loss_spans`` (start, length; zero-based, in UTF-8 bytes) covering
    only the assistant's messages, ``attachments`` (number, type, uri, text, n_tokens) in placeholder order, and
    ``n_tokens``, the token count with attachments expanded.

    An example is a single string, so it is built by a single task. For conversations that may be too large for that,
    ``turns_per_example`` splits each into segments of that many turn numbers, formatted separately; no turn is dropped.

    Rows are ordered by turn (nulls last), then by role and content; a duplicate row counts as another turn. A null text
    or parts array is an empty message, a null role is omitted, and rows with a null conv_id form one conversation.
    """
    parts = (
        split_into_parts(turns_df["text"])
        if parts is None
        else F.coalesce(parts.cast(f"array<{PART_SCHEMA}>"), F.array())
    )
    segment = (
        F.floor(turns_df["turn"] / turns_per_example)
        if turns_per_example
        else F.lit(0).cast("long")
    )
    df = turns_df.select(
        "conv_id", segment.alias("segment"), "turn", "role", parts.alias("parts")
    )

    sort_cols = (F.col(name).asc_nulls_last() for name in ("turn", "role", "parts"))
    running_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    attachment_count = F.size(F.filter("parts", is_attachment))
    df = df.withColumn(
        "attached_before",
        F.sum(attachment_count).over(running_window) - attachment_count,
    )
    df = df.withColumns(
        {
            "opening": _turn_header(F.col("role")),
            "body": _render_body("parts", "attached_before"),
        }
    )

    body_bytes = F.octet_length("body").cast("long")
    end_offset = F.sum(F.octet_length("opening") + body_bytes + len(_END_OF_TURN)).over(
        running_window
    )
    rendered_turn = F.struct(
        F.struct(
            (end_offset - len(_END_OF_TURN) - body_bytes).alias("start"),
            body_bytes.alias("length"),
        ).alias("span"),
        F.concat("opening", "body", F.lit(_END_OF_TURN)).alias("formatted"),
        F.col("role").eqNullSafe(LOSS_ROLE).alias("learned"),
        _extract_attachments("parts", "attached_before", costs).alias("attachments"),
    )
    token_count = F.aggregate(
        "parts",
        F.lit(TOKENS_PER_TURN).cast("long"),
        lambda acc, part: acc + costs.of(part),
    )
    examples_df = (
        df.select(
            "conv_id",
            "segment",
            rendered_turn.alias("rendered"),
            token_count.alias("n_tokens"),
        )
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list("rendered")).alias("turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    return examples_df.select(
        "conv_id",
        "segment",
        F.array_join("turns.formatted", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["learned"])["span"].alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_formatted_examples(examples_df: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_texts`` to formatted examples, parsed from the formatter's output alone.

    Text is unescaped, and each placeholder is replaced by its attachment's text.
    """

    def parse_turn(formatted_turn: Column) -> Column:
        header = F.substring_index(formatted_turn, ">\n", 1)
        role = F.when(
            header != "<turn", F.url_decode(F.substring_index(header, " ", -1))
        )
        return F.struct(
            role.alias("role"),
            _restore_body(F.substr(formatted_turn, F.length(header) + 3)).alias("text"),
        )

    def extract_loss_texts(encoded: Column) -> Column:
        def slice_span(span: Column) -> Column:
            return F.substring(
                encoded, (span["start"] + 1).cast("int"), span["length"].cast("int")
            ).cast("string")

        return F.transform(F.transform("loss_spans", slice_span), _restore_body)

    turns = F.transform(
        F.array_remove(F.split("formatted", _END_OF_TURN), ""), parse_turn
    )
    return examples_df.withColumns(
        {
            "turns": turns,
            "loss_texts": let(F.col("formatted").cast("binary"), extract_loss_texts),
        }
    )


def audit_formatting(turns_df: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and prepend checksum columns for a round-trip comparison with the input.

    ``turns_sha256`` covers each turn's role (empty if null) and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the texts under the loss mask, concatenated without a separator.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat_ws(
            "", turn["role"], F.lit("\n"), turn["text"], F.lit("\n")
        ),
    )
    loss_text = F.array_join("loss_texts", "")
    return parse_formatted_examples(format_conversations(turns_df)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        *("formatted", "loss_spans", "attachments", "n_tokens"),
    )


def _turn_header(role: Column) -> Column:
    return F.concat(F.concat_ws(" ", F.lit("<turn"), F.url_encode(role)), F.lit(">\n"))


def _render_body(parts_col: str, attachment_offset_col: str) -> Column:
    """Render a message body. Adjacent text parts are escaped together so that they cannot combine into a marker."""

    def make_state(output: Column, pending: Column, attachment_count: Column) -> Column:
        return F.struct(
            output.alias("written"),
            pending.alias("pending"),
            attachment_count.alias("attached"),
        )

    def flush(acc: Column) -> Column:
        return F.concat(
            acc["written"],
            F.regexp_replace(acc["pending"], rf"<(?=\\*(?:{_MARKER_NAMES}))", r"<\\"),
        )

    def append_part(acc: Column, part: Column) -> Column:
        number = acc["attached"] + 1
        placeholder = F.format_string("<%s %d>", part["type"], number)
        with_attachment = make_state(
            F.concat(flush(acc), placeholder), F.lit(""), number
        )
        with_text = make_state(
            acc["written"],
            F.concat_ws("", acc["pending"], part["text"]),
            acc["attached"],
        )
        return F.when(is_attachment(part), with_attachment).otherwise(with_text)

    return F.aggregate(
        parts_col,
        make_state(F.lit(""), F.lit(""), F.col(attachment_offset_col)),
        append_part,
        flush,
    )


def _extract_attachments(
    parts_col: str, attachment_offset_col: str, costs: TokenCosts
) -> Column:
    def to_attachment(part: Column, index: Column) -> Column:
        number = (F.col(attachment_offset_col) + index + 1).alias("number")
        reference_fields = (part[name].alias(name) for name in ("type", "uri", "text"))
        return F.struct(number, *reference_fields, costs.of(part).alias("n_tokens"))

    return F.transform(F.filter(parts_col, is_attachment), to_attachment)


def _restore_body(body: Column) -> Column:
    def restore_chunk(text: Column, number: Column) -> Column:
        unescaped = F.regexp_replace(text, rf"<\\(?=\\*(?:{_MARKER_NAMES}))", "<")
        return F.concat_ws(
            "", unescaped, F.get("attachments", number.cast("int") - 1)["text"]
        )

    attachment_numbers = F.regexp_extract_all(body, F.lit(_PLACEHOLDER), 1)
    return F.array_join(
        F.zip_with(F.split(body, _PLACEHOLDER), attachment_numbers, restore_chunk), ""
    )
