"""Strict JSON parsing and serialization for string columns.

``from_json`` stops after the first value and returns null for anything it cannot parse, so a corrupt payload
could pass as valid data. To detect this, the text is wrapped in an envelope that ends with the text's checksum.
The parser only reaches the checksum if the preceding text is complete, and a payload cannot realistically
contain its own checksum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidowatch.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value of any type."""
    envelope = F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]"))
    items = F.from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS)
    return F.get(items, 1).eqNullSafe(_checksum(text))


def parse_json(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``. Return null unless it is one complete JSON value matching that schema.

    Undeclared keys are ignored and missing fields are null. Declare a field as ``variant`` to accept any type.
    """
    # Wrap the text between two sentinel map keys. The key check fails if the text closes the map or injects keys.
    checksum = _checksum(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":{"<'),
            checksum,
            F.lit('":['),
            text,
            F.lit('],">'),
            checksum,
            F.lit('":[]}}'),
        ),
        f"items map<string, array<{data_type}>>, mismatch string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "mismatch"},
    )

    def unwrap(parsed: Column) -> Column:
        values = F.get(F.map_values(parsed["items"]), 0)
        keys_match = F.map_keys(parsed["items"]) == F.array(
            *[F.concat(F.lit(prefix), checksum) for prefix in "<>"]
        )
        return F.when(
            keys_match & (F.size(values) == 1) & parsed["mismatch"].isNull(),
            F.get(values, 0),
        )

    return let(envelope, unwrap)


def parse_json_permissive(json_object: Column, schema: str) -> Column:
    """Parse a well-formed JSON object into a struct with ``schema``. Fields with a type mismatch are null."""
    return F.from_json(json_object, schema, _STRICT_JSON_OPTIONS)


def to_json_with_nulls(record: Column) -> Column:
    """Serialize a struct to JSON, writing null fields as ``null`` instead of omitting them."""
    return F.to_json(record, {"ignoreNullFields": "false"})
