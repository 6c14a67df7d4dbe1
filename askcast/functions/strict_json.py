"""JSON parsing that accepts only a complete, well-formed object."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    substr,
    when,
    xxhash64,
)

from askcast.functions.binding import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}

# Matches a JSON string. Group 1 captures everything after the opening quote.
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# The parser rejects keys longer than this many bytes, and the limit is not configurable.
_MAX_KEY_LENGTH = 50_000

# Matches any JSON string. Group 1 captures its content unless it is a very long, well-formed key.
_LONG_KEY = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+(?="\s*+:)'
_STRING_OR_LONG_KEY = rf'"(?:{_LONG_KEY}|((?:[^"\\]++|\\.)*+))("?)'


def _parse_strict(text: Column, fields: str) -> Column:
    """Parse one JSON object, rejecting the trailing content that ``from_json`` would ignore.

    The text is wrapped in an array between two sentinels containing its hash. The sentinels parse
    as the first and third elements only if the text is exactly one value.
    """
    digest = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    envelope = concat(
        lit('{"list":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    schema = f"list array<struct<{fields}, _seal string>>, broken string"

    def extract_payload(parsed: Column) -> Column:
        hashes = parsed["list"]["_seal"]
        is_valid = (
            (size(hashes) == 3)
            & (get(hashes, 0) == digest)
            & (get(hashes, 2) == digest)
        )
        return when(
            is_valid & parsed["broken"].isNull(), parsed["list"][1].dropFields("_seal")
        )

    return bind(from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_payload)


def parse_object(text: Column, fields: str) -> Column:
    """Parse the text into a struct of ``fields``, or null if it is not exactly one JSON object.

    If parsing fails and the text could contain an oversized key, retry with long keys replaced by
    empty strings.
    """

    def try_parse(result: Column, is_retry: Column) -> Column:
        should_parse = result.isNull() & (
            ~is_retry | (octet_length(text) > _MAX_KEY_LENGTH)
        )
        retry_text = when(is_retry, regexp_replace(text, _STRING_OR_LONG_KEY, '"$1$2'))
        parsed = bind(
            retry_text.otherwise(text), lambda col: _parse_strict(col, fields)
        )
        return when(should_parse, parsed).otherwise(result)

    return aggregate(lit([False, True]), lit(None).cast(f"struct<{fields}>"), try_parse)


def string_field(text: Column, name: str) -> Column:
    """Extract a top-level string field from a JSON object, or null if it has any other type.

    ``from_json`` reads both ``42`` and ``"42"`` as the same string. To distinguish them, every
    string in the text, including keys, is first prefixed with an underscore.
    """
    prefixed = regexp_replace(text, _STRING, '"_$1')
    value = bind(prefixed, lambda col: parse_object(col, f"_{name} string")[f"_{name}"])
    return bind(value, lambda col: when(col.startswith("_"), substr(col, lit(2))))
