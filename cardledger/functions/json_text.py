"""Strict decoding of JSON text against a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON numbers that decoding would reformat: those with a fraction or an exponent, and -0.
_NON_CANONICAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)

# Matches a string (including the trailing colon if it is a key), a brace, or the text in between.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[{}]|[^"{}]++'

# Prefix of the keys in a decoded value that were overridden by a later duplicate key.
DUPLICATE_KEY_MARKER = "(overridden)"


def decode_json(text: Column, schema: str) -> Column:
    """Decode text containing exactly one JSON value of the given schema; otherwise return null.

    Spark's parsers stop after the first value, so they accept trailing garbage and concatenated
    records. To detect these, the text is wrapped in an array and followed by a sentinel, which is
    only reached if the text ends cleanly. The sentinel is a hash of the text, so the input cannot
    forge it.

    Duplicate keys resolve to the last value, and unquoted NaN and Infinity are accepted. The
    variant parser rejects both, so otherwise valid text is sanitized and parsed a second time.
    """

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        is_json = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
        content = F.when(~is_retry, text).when(is_json, _sanitize_for_variant(text))
        return F.coalesce(
            parsed, F.try_parse_json(F.concat(F.lit("["), content, suffix))
        )

    def extract_payload(envelope: Column) -> Column:
        sentinel_matches = F.try_variant_get(envelope, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(envelope, "$[0]", schema))

    sentinel = F.xxhash64(text)
    suffix = F.concat(F.lit(","), sentinel.cast("string"), F.lit("]"))
    return F.aggregate(
        F.lit([False, True]), F.lit(None).cast("variant"), try_parse, extract_payload
    )


def decode_data_list(body: Column, element_schema: str) -> Column:
    """Decode the ``data`` array of a response body; null unless the body is an object with one.

    An element or field that does not match the schema becomes null without affecting the others.
    """
    elements = decode_json(body, "struct<data: array<variant>>")["data"]
    return F.transform(
        elements, lambda element: F.try_variant_get(element, "$", element_schema)
    )


def preserve_number_format(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numbers under ``keys`` that decoding would reformat, so ``1.50`` stays ``1.50``."""
    pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_NON_CANONICAL_NUMBER_PATTERN})(?=\s*+[,}}])'
    return F.regexp_replace(text, pattern, '$1"$2"')


def variant_to_raw_text(value: Column, document: Column, *path: str) -> Column:
    """Convert a variant to text, re-reading numbers from ``path`` to preserve their formatting."""
    raw_text = F.get_json_object(
        preserve_number_format(document, path[-1:]), ".".join(["$", *path])
    )
    is_string_or_null = F.schema_of_variant(value).isin("STRING", "VOID")
    return F.when(~is_string_or_null, raw_text).otherwise(value.cast("string"))


def extract_json_string(value: Column) -> Column:
    """Return the value of a variant that holds a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, array, object or null."""
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _sanitize_for_variant(text: Column) -> Column:
    """Rename duplicate keys within each object and quote NaN and Infinity.

    Tokens are scanned in reverse, so the last occurrence of a key keeps its name.
    """

    def process_token(state: Column, token: Column) -> Column:
        suffix, depth, seen_keys = state["rest"], state["depth"], state["seen"]
        array_json = F.concat(F.lit("["), F.btrim(token, F.lit(" \t\r\n:")), F.lit("]"))
        name = F.get(F.from_json(array_json, "array<string>"), 0)
        key = F.struct(depth.alias("depth"), name.alias("name"))
        is_key = token.endswith(":")
        is_object_start = token == "{"
        is_object_end = token == "}"
        renamed_key = F.concat(
            F.lit(f'"{DUPLICATE_KEY_MARKER}'), F.octet_length(suffix), F.lit('":')
        )
        sanitized_token = (
            F.when(is_key & F.array_contains(seen_keys, key), renamed_key)
            .when(token.startswith('"'), token)
            .otherwise(F.regexp_replace(token, "NaN|-?Infinity", '"$0"'))
        )
        outer_keys = F.filter(seen_keys, lambda seen_key: seen_key["depth"] < depth)
        seen_keys = (
            F.when(is_key, F.array_append(seen_keys, key))
            .when(is_object_start, outer_keys)
            .otherwise(seen_keys)
        )
        depth += is_object_end.cast("int") - is_object_start.cast("int")
        return F.struct(F.concat(sanitized_token, suffix), depth, seen_keys).cast(
            state_schema
        )

    state_schema = "struct<rest: string, depth: int, seen: array<struct<depth: int, name: string>>>"
    tokens = F.reverse(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0))
    return F.aggregate(
        tokens,
        F.struct(F.lit(""), F.lit(0), F.array()).cast(state_schema),
        process_token,
    )["rest"]
