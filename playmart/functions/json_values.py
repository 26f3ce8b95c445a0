"""Strict JSON parsing. Type mismatches yield null, whereas ``from_json`` would coerce the value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from playmart.session import ALLOW_DUPLICATE_JSON_KEYS_SETTING

# Variants may round numbers with an exponent or many digits, so those are stored as strings with this prefix.
_NUMBER_SENTINEL = uuid.uuid4().hex
_EXTREME_NUMBER_PATTERN = r"-?[0-9](?:[0-9.]*+[eE]|[0-9.]{30})"
_NUMBER_PATTERN = r"[-0-9][-+.0-9eE]*+"
_NEXT_EXTREME_NUMBER_PATTERN = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++|(?!{_EXTREME_NUMBER_PATTERN}){_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})"""


def with_json_object(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Parse ``text_col`` into the variant column ``output_col``; null unless the text is exactly one JSON object.

    For duplicate keys, the last value is used. The session must allow them, or such input would appear malformed.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS_SETTING) != "true":
        raise RuntimeError(
            f"reading JSON needs the setting {ALLOW_DUPLICATE_JSON_KEYS_SETTING}=true"
        )
    # Spark's parser ignores trailing content after the first value. To rule that out, parse
    # "[text, hash of text]" and check that the second element is the hash.
    text_hash = xxhash64(text_col)
    wrapped = try_parse_json(
        concat(lit("["), text_col, lit(","), text_hash.cast("string"), lit("]"))
    )
    is_object = col(text_col).rlike(r"\A\s*\{") & (
        try_variant_get("_sealed", "$[1]", "long") == text_hash
    )
    # Generator output is never inlined into filters, so each text is parsed once regardless of downstream use.
    return (
        df.withColumn("_sealed", explode(array(wrapped)))
        .withColumn(
            output_col, when(is_object, try_variant_get("_sealed", "$[0]", "variant"))
        )
        .drop("_sealed")
    )


def preserve_number_precision(variant_col: str, text_col: str) -> Column:
    """Return ``variant_col``, reparsing the well-formed ``text_col`` if ``json_text`` could lose numeric precision."""
    quoted = regexp_replace(
        text_col, _NEXT_EXTREME_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    return when(
        col(text_col).rlike(rf"[:,\[]\s*+{_EXTREME_NUMBER_PATTERN}"),
        try_parse_json(quoted),
    ).otherwise(col(variant_col))


def json_text(variant: Column | str) -> Column:
    """Serialize a variant to a JSON string, mapping JSON null to SQL null."""
    return when(
        ~is_variant_null(variant),
        regexp_replace(to_json(variant), f'"{_NUMBER_SENTINEL}([^"]*)"', "$1"),
    )


def json_member(variant: Column | str, path: str) -> Column:
    """Extract the variant at ``path``. The result is SQL null only if the member is missing."""
    return try_variant_get(variant, path, "variant")


def json_string(variant: Column | str, path: str = "$") -> Column:
    """Extract the JSON string at ``path``."""
    member = json_member(variant, path)
    text = when(schema_of_variant(member) == "STRING", member.cast("string"))
    return when(~text.startswith(_NUMBER_SENTINEL), text)


def json_integer(variant: Column | str, path: str) -> Column:
    """Extract the JSON integer at ``path``, if it fits in 64 bits."""
    member = json_member(variant, path)
    return when(
        schema_of_variant(member).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"),
        member.try_cast("long"),
    )


def json_array(variant: Column | str, path: str) -> Column:
    """Extract the JSON array at ``path`` as an array of variants."""
    return try_variant_get(variant, path, "array<variant>")


def json_members(variant: Column | str) -> Column:
    """Extract the top-level members of a JSON object as a map from key to variant."""
    return try_variant_get(variant, "$", "map<string,variant>")
