"""Expressions for parsing JSON response bodies against a declared schema.

``from_json`` is fast, but it ignores text after the closing brace, nulls a whole array if one element has
the wrong type and cannot distinguish malformed JSON from a type mismatch. It is therefore used only for
bodies that fully match the schema. The few others fall back to variant parsing, value by value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.expressions import let
from stationcast.runtime import apply_default_settings

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_json_object(body: Column, schema: str) -> Column:
    """Parse the body into a struct of string fields, or return null unless it is exactly one valid JSON object.

    A field with a mismatched type becomes null without affecting the other fields.
    """
    return _parse_json(
        body, schema, lambda value: F.try_variant_get(value, "$", schema)
    )


def parse_json_series(body: Column, key: str, variables: Sequence[str]) -> Column:
    """Parse a body whose ``key`` object holds a ``time`` array and one array per variable.

    Behaves like ``parse_json_object``. Elements of a variable's array that are not JSON numbers become null.
    """
    array_fields = "".join(f", {name}: ARRAY<DOUBLE>" for name in variables)

    def cast_to_doubles(_: Column, elements: Column) -> Column:
        return F.transform(
            elements, lambda element: F.to_json(element).try_cast("double")
        )

    def to_typed_struct(parsed: Column) -> Column:
        series = let(
            F.transform_values(parsed[key], cast_to_doubles),
            lambda numeric_arrays: F.struct(
                parsed[key]["time"].cast("array<string>").alias("time"),
                *(numeric_arrays[name].alias(name) for name in variables),
            ),
        )
        return F.when(
            parsed.isNotNull(),
            F.struct(F.when(parsed[key].isNotNull(), series).alias(key)),
        )

    return _parse_json(
        body,
        f"STRUCT<{key}: STRUCT<time: ARRAY<STRING>{array_fields}>>",
        lambda value: let(
            F.try_variant_get(
                value, "$", f"STRUCT<{key}: MAP<STRING, ARRAY<VARIANT>>>"
            ),
            to_typed_struct,
        ),
    )


def _parse_json(
    body: Column, schema: str, from_variant: Callable[[Column], Column]
) -> Column:
    # Wrap the body in an array between two sentinels containing its own hash, which the body cannot forge. The array
    # has three elements with both sentinels in place only if the body is exactly one JSON value.
    body_hash = F.xxhash64(body)
    sentinel = F.concat(F.lit('{"_seal":'), body_hash.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap(values: Column, get_hash: Callable[[Column], Column]) -> Column:
        sentinels_match = (get_hash(F.get(values, 0)) == body_hash) & (
            get_hash(F.get(values, 2)) == body_hash
        )
        return F.when((F.size(values) == 3) & sentinels_match, values[1])

    def unwrap_if_schema_matches(parsed: Column) -> Column:
        return F.when(
            parsed["mismatch"].isNull(),
            unwrap(parsed["body"], lambda value: value["_seal"]),
        )

    def unwrap_variant(values: Column) -> Column:
        return unwrap(
            values, lambda value: F.try_variant_get(value, "$._seal", "bigint")
        )

    # ``from_json`` keeps the last value of a duplicate key. This setting is the only way to make variants do the same.
    apply_default_settings(
        SparkSession.active(), {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    wrapped_schema = (
        f"body ARRAY<{schema.removesuffix('>')}, _seal: BIGINT>>, mismatch STRING"
    )
    strict_result = let(
        F.from_json(wrapped, wrapped_schema, _STRICT_JSON_OPTIONS),
        unwrap_if_schema_matches,
    )
    variants = F.try_variant_get(F.try_parse_json(wrapped), "$.body", "ARRAY<VARIANT>")
    return F.coalesce(
        let(strict_result, lambda value: value.dropFields("_seal")),
        from_variant(let(variants, unwrap_variant)),
    )
