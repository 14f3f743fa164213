"""PII pseudonymization using only built-in Spark functions.

Mentions are detected by regex and normalized to entities, so ``(415) 555-0199`` and ``+1 415.555.0199`` resolve to
the same phone number. Each entity gets one surrogate across the corpus, formatted to match each original mention.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.llm.person_names import extract_names
from stationcast.llm.rows import pack_rows, row_key, unpack_rows
from stationcast.llm.surrogates import (
    assign_surrogates,
    match_original_format,
    strip_non_alphanumeric,
)
from stationcast.runtime import broadcast_if_small, materialize, working_tables


class PiiFormat(NamedTuple):
    """Regexes for a preserved prefix (``lead``) and the ``value`` to replace. Neither may have capturing groups."""

    kind: str
    lead: str
    value: str


# Thai, Lao, kana, Han and Hangul. Words in these scripts can adjoin a number or an address without a space.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u3040-\u9FFF\uAC00-\uD7AF"
_LETTER = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_CHAR = rf"[\p{{N}}{_LETTER}]"

_STREET_TYPES = "Street Road Avenue Lane Boulevard Drive Terrace Crescent".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}"
_NO_MORE_DIGITS = r"(?![.-]\d)"
_NATIONAL_NUMBER = r"(?=(?:[ ().-]{0,2}\d){7})\(?\d{1,5}\)?(?:[ .-]?\d{2,8}){1,4}"
_SECRET_NAME = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|(?:access|secret|private)[_-]?key)["']?[ \t]*"""
_SECRET = r"""(?=[^\s"',;]{6})[^\s"',;]*[\p{L}\p{N}]"""
_MAILBOX = rf"(?:{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,63}}+|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]{{1,64}}+)"
_SPACED_DOMAIN = rf"(?:[{_WORD_CHAR}-]{{1,63}}+\.){{1,9}}{_LETTER}{{2,24}}"
_ANY_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,9}\p{L}{2,24}"

# Order matters: if several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "secret",
        rf"""{_SECRET_NAME}(?:=[ \t]*["']?|:[ \t]*(?:["']|(?=[^\s"',;\d]*+\d)))""",
        _SECRET,
    ),
    PiiFormat("email", "", f"{_MAILBOX}@(?:{_SPACED_DOMAIN}|{_ANY_DOMAIN})"),
    PiiFormat("secret", "(?:AKIA|ASIA)", "[A-Z0-9]{16}"),
    PiiFormat(
        "secret",
        r"(?:(?i:gh[pousr]_|xox[abprs]-)|sk-|[sr]k_live_|Bearer )",
        r"[\w.-]{19,}\p{Alnum}",
    ),
    PiiFormat(
        "iban",
        "",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
    ),
    PiiFormat(
        "card",
        "",
        r"(?:\d{15,16}|[3-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    ),
    PiiFormat("ssn", "", rf"\d{{3}}-\d{{2}}-\d{{4}}{_NO_MORE_DIGITS}"),
    PiiFormat("ipv4", "", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiFormat(
        "phone", r"(?:\+1[ .-]?|1-)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    PiiFormat("phone", r"\+\d{1,3}[ .-]", _NATIONAL_NUMBER + _NO_MORE_DIGITS),
    PiiFormat("phone", r"\+(?:[17]|\d\d)", r"\d{7,12}"),
    PiiFormat(
        "ipv6",
        "",
        rf"(?:{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}|\p{{XDigit}}{{4}}(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})",
    ),
    PiiFormat(
        "mac",
        "",
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?=[\d-]{0,14}[A-Fa-f])(?:-\p{XDigit}{2}){5})",
    ),
    PiiFormat(
        "street",
        "",
        rf"\d{{1,5}}[A-Za-z]?(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{'|'.join(_STREET_TYPES)})",
    ),
)

# A mention cannot start or end inside a word, or start after a decimal point. The a-z lookarounds are only an
# optimization: they skip a lowercase ASCII word that is followed by a space and another lowercase ASCII letter.
_START_BOUNDARY = rf"(?<![a-z])(?<!{_WORD_CHAR})(?![a-z]++ [a-z])(?<!\d\.)"
_END_BOUNDARY = rf"(?!{_WORD_CHAR})"
_ANY_FORMAT = "|".join(fmt.lead + fmt.value for fmt in PII_FORMATS)

# Mentions of verbatim kinds must match exactly to resolve to the same entity. All other kinds are case-insensitive,
# and numeric kinds also ignore separators.
_VERBATIM_KINDS = ("secret", "ipv4", "name")
_NUMERIC_KINDS = ("phone", "card", "ssn", "iban", "mac")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention in ``docs`` (doc_id, text).

    The columns are ``key`` (document key), ``place`` (mention index within the document), ``kind``, ``lead`` (prefix),
    ``written`` (raw value), ``value`` (normalized entity value) and, for names, ``trait``. Once a person's name is
    detected in a text, every occurrence of each word of that name in the same text is a mention.
    """
    with_names = docs.select(
        row_key(docs).alias("key"),
        "text",
        F.explode(F.array(extract_names(docs["text"]))).alias("names"),
    )
    matches = F.regexp_extract_all("text", _build_mention_pattern(F.col("names")), 0)
    mentions = with_names.select(
        "key", "names", F.posexplode(matches).alias("place", "mention")
    )
    mentions = mentions.select(
        "*", F.inline(F.array(_classify_mention(F.col("mention"))))
    )

    kind = F.col("kind")
    raw_value = F.substr("mention", F.length("lead") + 1)
    value = F.when(kind.isin(*_VERBATIM_KINDS), raw_value).when(
        kind.isin(*_NUMERIC_KINDS), F.lower(strip_non_alphanumeric(raw_value))
    )
    trait = F.get(F.filter("names", lambda name: name["word"] == F.col("mention")), 0)[
        "trait"
    ]
    return mentions.select(
        *("key", "place", "kind", "lead"),
        raw_value.alias("written"),
        value.otherwise(F.lower(raw_value)).alias("value"),
        trait.alias("trait"),
    )


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Pseudonymize the ``text`` of ``docs`` (doc_id, text), adding ``n_replaced`` and the sorted ``kinds`` found.

    Email, street, IP and MAC addresses, phone, card, account and social security numbers, secrets and person names
    are replaced with surrogates of the same type, script and format. Check digits are valid and names keep their
    gender. Entities map one-to-one to surrogates across the corpus, and no surrogate equals a detected real value.
    The result is deterministic for a given ``secret_key`` and corpus; keep the key private.

    Texts without mentions, including null and empty ones, are unchanged. Long texts are not truncated. Rows with a
    null or duplicate doc_id are each rewritten from their own text. Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        mentions = checkpoint(find_mentions(docs))
        entities = checkpoint(
            mentions.groupBy("kind", "value").agg(
                F.mode("trait", deterministic=True).alias("trait")
            )
        )
        surrogates = checkpoint(assign_surrogates(entities, secret_key, checkpoint))

        formatted = match_original_format(F.col("written"), F.col("surrogate"))
        replacement = F.concat(
            "lead",
            F.when(F.col("kind").isin(*_VERBATIM_KINDS), F.col("surrogate")).otherwise(
                formatted
            ),
        )
        change = F.struct("place", "kind", replacement.alias("replacement")).alias(
            "change"
        )
        changes = mentions.join(
            broadcast_if_small(surrogates), ["kind", "value"]
        ).select("key", change)
        changes = materialize(
            changes.groupBy("key").agg(
                F.sort_array(F.collect_set("change")).alias("changes")
            )
        )

    rows = pack_rows(docs, key=row_key(docs)).join(
        broadcast_if_small(changes), "key", "left"
    )
    text = F.col("row.text")
    segments = F.split(text, let(extract_names(text), _build_mention_pattern))
    rewritten = F.array_join(
        F.zip_with(segments, "changes.replacement", lambda a, b: F.concat_ws("", a, b)),
        "",
    )
    return unpack_rows(
        rows,
        text=F.when(F.col("changes").isNull(), text).otherwise(rewritten),
        n_replaced=F.coalesce(F.array_size("changes"), F.lit(0)).cast("long"),
        kinds=F.coalesce(F.sort_array(F.array_distinct("changes.kind")), F.array()),
    )


def _build_mention_pattern(names: Column) -> Column:
    """Build the mention regex for one text. It only varies for texts with names, so it is rarely recompiled."""
    longest_first = F.sort_array(names["word"], asc=False)
    return F.concat(
        F.lit(f"{_START_BOUNDARY}(?:"),
        F.concat_ws("|", F.lit(_ANY_FORMAT), longest_first),
        F.lit(f"){_END_BOUNDARY}"),
    )


def _classify_mention(mention: Column) -> Column:
    """Return a mention's (kind, lead) struct. A mention that matches no format is classified as a name."""

    def match_format(fmt: PiiFormat) -> Column:
        anchored_pattern = rf"^({fmt.lead}){fmt.value}\z"
        return F.when(
            mention.rlike(anchored_pattern),
            to_struct(fmt.kind, F.regexp_extract(mention, anchored_pattern, 1)),
        )

    def to_struct(kind: str, prefix: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), prefix.alias("lead"))

    return F.coalesce(*map(match_format, PII_FORMATS), to_struct("name", F.lit("")))
