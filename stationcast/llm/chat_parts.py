"""The typed parts of a chat message: text, images, audio and documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.expressions import let

# For an attachment, text holds its original markup in the message, such as its link. Unknown sizes are null.
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# File extension patterns used to infer a link's attachment type.
EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "wav|mp3|flac|ogg|m4a",
    "document": "pdf|docx?|pptx?|odt",
}
ATTACHMENT_TYPES = tuple(EXTENSIONS)

_MEDIA_LINK_PATTERN = (
    rf"!?\[[^\[\]\n]*\]\(([^()\s]+\.(?i:{'|'.join(EXTENSIONS.values())}))\)"
)

PartVisitor = Callable[[Column], Column]


def visit(
    part: Column,
    *,
    text: PartVisitor,
    image: PartVisitor,
    audio: PartVisitor,
    document: PartVisitor,
) -> Column:
    """Dispatch to the visitor for the part's type. A null or unknown type is treated as text."""
    part_type = part["type"]
    media_cases = F.when(part_type == "image", image(part)).when(
        part_type == "audio", audio(part)
    )
    return media_cases.when(part_type == "document", document(part)).otherwise(
        text(part)
    )


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))


def estimated_tokens(text: Column) -> Column:
    """Estimate tokens without a vocabulary: one per four letters or digits of a word, and one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class TokenCosts:
    """Settings for how many tokens a model expands each part into, with defaults for parts that lack a size."""

    text_tokens: PartVisitor = estimated_tokens
    patch_pixels: int = 28
    usual_pixels: int = 448
    tokens_per_second: int = 25
    usual_seconds: float = 30.0
    tokens_per_page: int = 256

    def of(self, part: Column) -> Column:
        def size_or_default(field: str, default: float) -> Column:
            return (
                F.when((part[field] > 0) & (part[field] < 2**31), part[field])
                .otherwise(default)
                .cast("double")
            )

        def count_patches(dimension: str) -> Column:
            return F.ceil(
                size_or_default(dimension, self.usual_pixels) / self.patch_pixels
            )

        return visit(
            part,
            text=lambda text: F.coalesce(self.text_tokens(text["text"]), F.lit(0)),
            image=lambda _: count_patches("width") * count_patches("height"),
            audio=lambda _: F.ceil(
                size_or_default("seconds", self.usual_seconds) * self.tokens_per_second
            ),
            document=lambda _: F.ceil(
                size_or_default("pages", 1) * self.tokens_per_page
            ),
        )


def split_into_parts(text: Column) -> Column:
    """Split a plain message into parts: its Markdown links to media files, and the text between them.

    Concatenating the parts' texts reproduces the message. A null message is treated as empty.
    """

    def make_part(part_type: Column, content: Column, uri: Column) -> Column:
        return F.struct(part_type, content, uri, *[F.lit(None)] * 4).cast(PART_SCHEMA)

    def make_part_pair(preceding_text: Column, link: Column) -> Column:
        uri = F.regexp_extract(link, _MEDIA_LINK_PATTERN, 1)
        part_type = F.coalesce(
            *(
                F.when(uri.rlike(rf"(?i)\.(?:{pattern})$"), name)
                for name, pattern in EXTENSIONS.items()
            )
        )
        return F.array(
            make_part(F.lit("text"), preceding_text, F.lit(None)),
            make_part(part_type, link, uri),
        )

    def split_message(message: Column) -> Column:
        pairs = F.zip_with(
            F.split(message, _MEDIA_LINK_PATTERN),
            F.regexp_extract_all(message, F.lit(_MEDIA_LINK_PATTERN), 0),
            make_part_pair,
        )
        return F.filter(F.flatten(pairs), lambda part: part["text"] != "")

    return let(F.coalesce(text, F.lit("")), split_message)
