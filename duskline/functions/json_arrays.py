"""Strict parsing of server responses, each of which should be a single JSON array of objects."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Random, so a response body cannot forge the sentinel and close its own envelope.
_SENTINEL = f"seal_{token_hex(12)}"


def parse_json_objects(body: Column, fields: str) -> Column:
    """Parse ``body`` into an array of structs with the DDL ``fields``. Return null if it is malformed.

    This is the only validity check, so all callers should pass the same fields for a given response type. The fields
    must be strings or variants, which accept any value, so that every parse error is a syntax or structure error.

    On its own, ``from_json`` accepts a single object and ignores trailing content after the array. The body is
    therefore parsed inside an envelope, where it must be followed immediately by a sentinel.
    """
    first_field = fields.split()[0]
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        body,
        F.lit(f',[{{"{first_field}":"{_SENTINEL}"}}]]}}'),
    )
    schema = f"{_SENTINEL} array<array<struct<{fields}>>>, error string"

    def extract_valid_array(envelope: Column) -> Column:
        objects, trailer = (F.get(envelope[_SENTINEL], index) for index in (0, 1))
        has_sentinel = F.get(trailer, 0)[first_field].cast("string") == _SENTINEL
        return F.when(
            envelope["error"].isNull()
            & has_sentinel
            & F.forall(objects, lambda x: x.isNotNull()),
            objects,
        )

    # Bind the parsed value to a lambda argument so that the checks do not re-parse the JSON.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)),
            extract_valid_array,
        ),
        0,
    )


def json_integer(variant: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer literal in the bigint range, otherwise return null."""
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))


def first_entry(entries: Column, key: str) -> Column:
    """Return the first ``(key, value)`` struct matching ``key``, even if its value is null, or null if none match."""
    return F.get(F.filter(entries, lambda entry: entry["key"] == key), 0)
