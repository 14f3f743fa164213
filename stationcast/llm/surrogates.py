"""Keyed PII surrogates that never collide with each other or with a real value in the corpus."""

from __future__ import annotations

import functools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.llm.person_names import generate_name
from stationcast.llm.rows import Materializer

# Later attempts may generate longer values, in case a format's value space is nearly exhausted.
SAME_LENGTH_ATTEMPTS = 6
MAX_ATTEMPTS = 40

# Inclusive Unicode ranges of common letters for caseless scripts.
_LETTER_RANGES = {
    "Hebrew": "את",
    "Arabic": "اغ",
    "Devanagari": "कन",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Han": "一亿",
    "Hangul": "가곻",
}

# Each character is replaced with one from the same alphabet. Letters of unlisted scripts fall back to Latin.
_ALPHABETS = {
    r"\p{N}": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    **{
        rf"\p{{Is{name}}}": "".join(map(chr, range(ord(first), ord(last) + 1)))
        for name, (first, last) in _LETTER_RANGES.items()
    },
    r"\p{L}": string.ascii_lowercase,
}

Draw = Callable[[Column, Column], Column]


def assign_surrogates(
    entities: DataFrame, secret_key: str, checkpoint: Materializer
) -> DataFrame:
    """Assign a unique ``surrogate`` to each row of the already materialized ``entities`` (kind, value, trait).

    Candidates are derived deterministically from the key and the entity. A candidate is rejected if it equals a real
    value of the same kind, is already assigned, or collides with the candidate of a smaller value. Only entities whose
    candidate was rejected are retried.
    """
    pending, assigned = entities, []
    for attempt in range(MAX_ATTEMPTS):
        candidates = checkpoint(_generate_candidates(pending, secret_key, attempt))
        reserved = [
            entities.selectExpr("kind", "value AS surrogate"),
            *(df.drop("value") for df in assigned),
        ]
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        assigned.append(
            checkpoint(
                deduplicated.join(_union(reserved), ["kind", "surrogate"], "left_anti")
            )
        )
        pending = candidates.join(assigned[-1], ["kind", "value"], "left_anti").select(
            entities.columns
        )
        if pending.isEmpty():
            return _union(assigned)
    raise RuntimeError(
        f"No free surrogate was found in {MAX_ATTEMPTS} attempts for {pending.count()} entities."
    )


def match_original_format(original: Column, surrogate: Column) -> Column:
    """Format a surrogate's letters and digits with the separators and capitalization of the original mention."""

    def apply_format(surrogate_chars: Column) -> Column:
        def append_char(acc: Column, char: Column) -> Column:
            is_alphanumeric = char.rlike(r"[\p{L}\p{N}]")
            replacement = F.when(
                is_alphanumeric,
                _match_case(char, F.substring(surrogate_chars, acc["used"] + 1, 1)),
            )
            output = F.concat(acc["written"], replacement.otherwise(char))
            return F.struct(
                output.alias("written"),
                (acc["used"] + is_alphanumeric.cast("int")).alias("used"),
            )

        initial = F.struct(F.lit("").alias("written"), F.lit(0).alias("used"))
        return F.aggregate(
            F.split(original, ""),
            initial,
            append_char,
            lambda acc: F.concat(
                acc["written"], F.substr(surrogate_chars, acc["used"] + 1)
            ),
        )

    return let(strip_non_alphanumeric(surrogate), apply_format)


def strip_non_alphanumeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]", "")


def _generate_candidates(
    entities: DataFrame, secret_key: str, attempt: int
) -> DataFrame:
    """Generate one candidate surrogate per entity.

    The seed is a nested keyed hash, so a surrogate cannot be linked to a guessed value without the key.
    """
    inner_hash = F.sha2(
        F.concat_ws("\n", F.lit(secret_key), "kind", F.lit(str(attempt)), "value"), 256
    )
    seeded = entities.withColumns(
        {
            "seed": F.sha2(F.concat(F.lit(secret_key), inner_hash), 256),
            "attempt": F.lit(attempt),
        }
    )
    return seeded.select(*entities.columns, _generate_surrogate().alias("surrogate"))


def _generate_surrogate() -> Column:
    kind = F.col("kind")
    value = F.col("value")
    attempt = F.col("attempt")

    def draw(position: Column, n_choices: Column) -> Column:
        return F.pmod(F.xxhash64("seed", position), n_choices).cast("int")

    def apply_format_rules(scrambled: Column) -> Column:
        top_level_domain = F.substring_index(value, ".", -1)
        return (
            F.when(
                kind == "email",
                F.concat(F.regexp_replace(scrambled, r"[^.]+$", ""), top_level_domain),
            )
            .when(
                kind == "card",
                _with_luhn_digit(
                    F.concat(F.left(value, F.lit(1)), F.substr(scrambled, F.lit(3)))
                ),
            )
            .when(
                kind == "iban",
                _with_iban_check_digits(
                    F.left(value, F.lit(2)), F.substr(scrambled, F.lit(5))
                ),
            )
            .when(
                kind == "phone",
                F.overlay(scrambled, _first_phone_digit(value, draw), 1),
            )
            .when(kind == "street", _format_street_address(scrambled, value, draw))
            .otherwise(scrambled)
        )

    padding = F.repeat(F.lit("0"), attempt - SAME_LENGTH_ATTEMPTS + 1)
    template = F.when(
        kind == "email", F.replace(value, F.lit("@"), F.concat(padding, F.lit("@")))
    )
    return (
        F.when(kind == "name", generate_name(value, F.col("trait"), attempt, draw))
        .when(
            kind == "ipv4", _generate_ipv4(value, attempt < SAME_LENGTH_ATTEMPTS, draw)
        )
        .otherwise(
            let(
                _scramble(template.otherwise(F.concat(value, padding)), draw),
                apply_format_rules,
            )
        )
    )


def _scramble(template: Column, draw: Draw) -> Column:
    """Randomize each digit and letter, preserving script and case. Hexadecimal values stay hexadecimal."""

    def scramble_chars(is_hex: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(
                F.when(is_hex & char.rlike("[a-fA-F]"), "abcdef"),
                *(
                    F.when(char.rlike(pattern), letters)
                    for pattern, letters in _ALPHABETS.items()
                ),
            )
            random_char = let(
                alphabet,
                lambda letters: F.substring(
                    letters, draw(position, F.length(letters)) + 1, 1
                ),
            )
            return F.coalesce(_match_case(char, random_char), char)

        return F.array_join(F.transform(F.split(template, ""), replace_char), "")

    return let(~template.rlike(r"[\p{L}&&[^a-fA-F]]"), scramble_chars)


def _generate_ipv4(address: Column, same_length: Column, draw: Draw) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count if ``same_length`` is true."""

    def generate_octet(octet: Column, position: Column) -> Column:
        width = F.when(same_length, F.length(octet)).otherwise(0)
        return F.get(F.lit([0, 1, 10, 100]), width) + draw(
            position, F.get(F.lit([256, 9, 90, 155]), width)
        )

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _format_street_address(scrambled: Column, address: Column, draw: Draw) -> Column:
    """Give the house number a nonzero first digit and restore the original street type."""
    with_house_number = F.overlay(
        scrambled, (1 + draw(F.lit(-1), F.lit(9))).cast("string"), 1
    )
    return F.concat(
        F.regexp_replace(with_house_number, r"\S+$", ""),
        F.substring_index(address, " ", -1),
    )


def _first_phone_digit(number: Column, draw: Draw) -> Column:
    """Preserve a trunk prefix of 0; otherwise draw a first digit from 2 to 9."""
    return (
        F.when(number.startswith("0"), 0)
        .otherwise(2 + draw(F.lit(-1), F.lit(8)))
        .cast("string")
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_case(reference: Column, char: Column) -> Column:
    return let(
        char, lambda c: F.when(reference.rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
