"""Recovery of daily entries from truncated or malformed JSON documents.

Spark's JSON parser rejects a corrupt document entirely, so only those few documents are parsed in Python.
"""

import json
import re
import sys
from contextlib import suppress
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")


class _JsonCursor:
    """A cursor that consumes JSON text one delimiter or complete value at a time."""

    def __init__(self, text: str):
        self.text, self.position = text, 0
        # ``int`` rejects NaN and Infinity, which are not valid JSON; ``float`` accepts any number of digits.
        self.decoder = json.JSONDecoder(parse_constant=int, parse_int=float)

    def takes(self, delimiter: str) -> bool:
        """Skip whitespace, consume ``delimiter`` if it comes next, and return whether it was found."""
        self.position = _WHITESPACE.match(self.text, self.position).end()
        found = self.text.startswith(delimiter, self.position)
        self.position += found
        return found

    def value(self) -> tuple[object, str]:
        """Consume the next value and return it with its raw text; raise ``ValueError`` if malformed or truncated."""
        start = _WHITESPACE.match(self.text, self.position).end()
        value, self.position = self.decoder.raw_decode(self.text, start)
        return value, self.text[start : self.position]


def _has_valid_date(entry: object, day_key: str) -> bool:
    try:
        return date.fromisoformat(entry[day_key]).isoformat() == entry[day_key]
    except (KeyError, TypeError, ValueError):
        return False


def recover_entries(
    body: str, list_key: str = "daily", day_key: str = "day"
) -> list[str]:
    """Return the raw text of each complete ``list_key`` entry with a valid date, up to the first syntax error."""
    cursor = _JsonCursor(body)
    entries = []
    delimiter = "{"
    with suppress(ValueError, RecursionError):
        while cursor.takes(delimiter):
            key, delimiter = cursor.value()[0], ","
            if not (isinstance(key, str) and cursor.takes(":")):
                break
            if not (key == list_key and cursor.takes("[")):
                cursor.value()
                continue
            entries, array_closed = [], cursor.takes("]")
            while not array_closed:
                entry, text = cursor.value()
                if _has_valid_date(entry, day_key):
                    entries.append(text)
                array_closed = cursor.takes("]")
                if not (array_closed or cursor.takes(",")):
                    return entries
    return entries


def recover_document(body: Column, list_key: str, day_key: str) -> Column:
    """Build a valid JSON document containing only the recoverable entries of ``body``, copied verbatim."""

    @F.arrow_udf("string")
    def rebuild(bodies: pa.Array) -> pa.Array:
        texts = (raw_body.as_py().decode(errors="replace") for raw_body in bodies)
        joined_entries = (
            ",".join(recover_entries(text, list_key, day_key)) for text in texts
        )
        return pa.array(
            (f"{{{json.dumps(list_key)}:[{entries}]}}" for entries in joined_entries),
            pa.string(),
        )

    return rebuild(body.cast("binary"))
