"""Column expressions for validating and parsing JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    concat,
    decode,
    from_json,
    json_object_keys,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

VALID = "valid"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a run of non-ASCII Unicode escapes, any other escape, or literal text. Unpaired surrogates cannot be decoded.
_TOKEN = r"(?is)(?:\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f])....)++|\\.|[^\\]++"


def _is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, parse ``[text, sentinel]``
    and check that the sentinel is the second and last element. The sentinel is a hash of the text, so
    the text cannot contain it. Objects, the common case, are skipped without being copied.
    """
    digest = xxhash64(text)
    sentinel = concat(lit('{"end_of_text":'), digest, lit("}"))
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed_digests = from_json(wrapped, "array<struct<end_of_text: bigint>>", _STRICT)[
        "end_of_text"
    ]
    parsed_values = from_json(wrapped, "array<string>", _STRICT)
    return F.slice(parsed_digests, 2, 2).eqNullSafe(array(digest)) | F.slice(
        parsed_values, 2, 2
    ).eqNullSafe(array(sentinel))


def validate_json_shape(body: Column, required_key: Column) -> Column:
    """Return ``valid`` for a single JSON object with ``required_key`` (any object if null), else an error code."""
    first_char = regexp_extract(body, r"(?s)\A[ \t\r\n]*+(.?)", 1)
    return (
        when(body.isNull() | (first_char == ""), "empty")
        .when(~_is_single_json_value(body), "malformed")
        .when(first_char != "{", "not_object")
        .when(~array_contains(json_object_keys(body), required_key), "missing_key")
        .otherwise(VALID)
    )


def _extract_key(body: Column, key: str, data_type: DataType) -> Column:
    return try_variant_get(
        try_parse_json(body), f"$['{key}']", data_type.simpleString()
    )


def json_items(
    body: Column, key: str, element_type: DataType, otherwise: Column | None = None
) -> Column:
    """Parse the array at a top-level key. For non-array values, return ``otherwise`` or an empty array.

    Arrays of objects use the faster ``from_json`` parser; only other shapes fall back to variant parsing.
    """
    array_type = ArrayType(element_type)
    parsed = from_json(body, StructType([StructField(key, array_type)]))[key]
    return coalesce(
        parsed,
        _extract_key(body, key, array_type),
        array() if otherwise is None else otherwise,
    )


def json_object(body: Column, key: str, record_type: DataType) -> Column:
    """Parse the object at a top-level key into a single-element array. Other values yield an empty array."""
    return array_compact(array(_extract_key(body, key, record_type)))


def unescape_non_ascii(body: Column) -> Column:
    """Unescape non-ASCII characters in a JSON string. All other text is unchanged, preserving numeric precision."""

    def unescape_token(token: Column) -> Column:
        decoded = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\u") & (length(token) > 2), decoded).otherwise(
            token
        )

    tokens = regexp_extract_all(body, lit(_TOKEN), 0)
    return when(
        body.contains("\\u"), array_join(transform(tokens, unescape_token), "")
    ).otherwise(body)


def json_item_count(body: Column, key: Column) -> Column:
    """Return the length of the array at a top-level key, or null if the value is not an array."""
    items = try_variant_get(
        try_parse_json(body), concat(lit("$['"), key, lit("']")), "array<boolean>"
    )
    return array_size(items).cast("bigint")
