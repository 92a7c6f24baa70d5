"""Validate and decode landed responses from the weather, forecast and gauge services.

Each payload is assigned the first ``status`` that applies:

``failed``           the request returned an error or no body
``not_json``         the body is not a single complete JSON value
``bad_shape``        a required field is missing or has the wrong type, or the kind is unknown
``unequal_lengths``  a value array differs in length from its time array
``bad_time``         a date or time is malformed or invalid
``sound``            the payload is valid

The typed content of a valid payload is in the column named after its kind.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lidowatch.fields import FORECAST_FIELDS, HOURLY_FIELDS, WEATHER_FIELDS
from lidowatch.functions.arrays import has_null, let, array_tail
from lidowatch.functions.clock import (
    parse_date,
    parse_utc_offset,
    parse_local_timestamp,
)
from lidowatch.functions.json_text import is_json, parse_json
from lidowatch.functions.numbers import finite_or_null, parse_number, to_integer_or_null
from lidowatch.operators.shaping import with_columns_evaluated_once
from lidowatch.schemas import uniform_ddl

STATUS_VALID = "sound"


class _ResponseFormat:
    """Schema, validation rules and type conversion for one kind of response."""

    json_type: str

    def parse(self, body: Column) -> Column:
        """Parse the body as ``json_type``, returning null on failure."""
        return parse_json(body, self.json_type)

    def is_complete(self, response: Column) -> Column:
        """Check whether a response parsed as ``json_type`` has all required fields."""
        raise NotImplementedError

    def has_unequal_lists(self, response: Column) -> Column:
        return F.lit(False)

    def content(self, response: Column) -> Column:
        """Extract the typed content, with null for unparseable dates and times."""
        raise NotImplementedError

    def has_bad_time(self, content: Column) -> Column:
        return F.lit(False)


class _TimeSeriesBlock(NamedTuple):
    """A time array with one parallel value array per field."""

    name: str
    fields: Sequence[str]
    time_column: str
    parse_time: Callable[[Column], Column]


@dataclass(frozen=True)
class _ParallelListsFormat(_ResponseFormat):
    """A JSON object of time series blocks, decoded to one array of records per block."""

    blocks: Sequence[_TimeSeriesBlock]

    @property
    def json_type(self) -> str:
        block_ddls = [
            f"{block.name} struct<time array<string>, {uniform_ddl(block.fields, 'array<double>')}>"
            for block in self.blocks
        ]
        return f"struct<{', '.join(block_ddls)}>"

    def _lengths(self, response: Column) -> list[Column]:
        return [
            F.array(
                *[
                    F.array_size(response[block.name][field])
                    for field in ["time", *block.fields]
                ]
            )
            for block in self.blocks
        ]

    def is_complete(self, response: Column) -> Column:
        return reduce(and_, [~has_null(lengths) for lengths in self._lengths(response)])

    def has_unequal_lists(self, response: Column) -> Column:
        return reduce(
            or_,
            [
                F.array_min(lengths) < F.array_max(lengths)
                for lengths in self._lengths(response)
            ],
        )

    def content(self, response: Column) -> Column:
        def to_records(block: _TimeSeriesBlock) -> Column:
            arrays = response[block.name]
            times = F.transform(arrays["time"], block.parse_time).alias(
                block.time_column
            )
            return F.arrays_zip(
                times,
                *[
                    F.transform(arrays[field], finite_or_null).alias(field)
                    for field in block.fields
                ],
            )

        return F.struct(*[to_records(block).alias(block.name) for block in self.blocks])

    def has_bad_time(self, content: Column) -> Column:
        return reduce(
            or_,
            [has_null(content[block.name][block.time_column]) for block in self.blocks],
        )


class _ForecastFormat(_ParallelListsFormat):
    """A parallel-array format that also requires weather codes to be integers."""

    def is_complete(self, response: Column) -> Column:
        codes = response["daily"]["weathercode"]
        all_integers = F.forall(
            codes,
            lambda code: code.isNull() | to_integer_or_null(code, "int").isNotNull(),
        )
        return super().is_complete(response) & all_integers


class _CatalogFormat(_ResponseFormat):
    """A header row followed by one row per series, id first. Decoded to an array of series ids."""

    json_type = "array<array<variant>>"

    def is_complete(self, response: Column) -> Column:
        def is_string_or_integer(cell: Column) -> Column:
            return F.schema_of_variant(cell).rlike(r"^(STRING|BIGINT|DECIMAL\(\d+,0\))")

        return F.forall(
            response,
            lambda row: (F.array_size(row) > 0) & F.forall(row, is_string_or_integer),
        )

    def content(self, response: Column) -> Column:
        return F.transform(
            array_tail(response), lambda row: F.get(row, 0).cast("string")
        )


class _GaugeFormat(_ResponseFormat):
    """An array of series with ``[time, value]`` pairs, decoded to the readings of the first series."""

    json_type = "array<struct<data variant>>"

    def parse(self, body: Column) -> Column:
        """Parse the body, retrying with only the first element on failure, since later ones may be any JSON."""
        first_element_json = F.concat(
            F.lit("["), F.get(parse_json(body, "array<string>"), 0), F.lit("]")
        )
        return F.coalesce(
            super().parse(body),
            F.when(
                body.rlike(r"\A\s*+\[\s*+\{"), let(first_element_json, super().parse)
            ),
        )

    @staticmethod
    def _pairs(response: Column) -> Column:
        """Return the first series' pairs: empty if it has no data, null if its data is not an array."""
        data = F.get(response, 0)["data"]
        has_no_data = data.isNull() | F.is_variant_null(data)
        return F.when(has_no_data, F.array()).otherwise(
            data.try_cast("array<array<variant>>")
        )

    def is_complete(self, response: Column) -> Column:
        def is_valid_pair(pair: Column) -> Column:
            has_invalid_type = F.schema_of_variant(F.get(pair, 1)).rlike(
                "^(BOOLEAN|ARRAY|OBJECT)"
            )
            return (F.array_size(pair) == 2) & ~has_invalid_type

        return ~has_null(F.slice(response, 1, 1)) & F.forall(
            self._pairs(response), is_valid_pair
        )

    def content(self, response: Column) -> Column:
        def parse_reading(pair: Column) -> Column:
            time, value = F.get(pair, 0), F.get(pair, 1)
            return F.struct(
                parse_local_timestamp(time).alias("ts_local"),
                parse_utc_offset(time).alias("utc_offset_min"),
                parse_number(value).alias("value"),
            )

        return F.transform(
            self._pairs(response).cast("array<array<string>>"), parse_reading
        )

    def has_bad_time(self, content: Column) -> Column:
        return has_null(content["ts_local"])


_RESPONSE_FORMATS: dict[str, _ResponseFormat] = {
    "weather": _ParallelListsFormat(
        [
            _TimeSeriesBlock("daily", list(WEATHER_FIELDS), "day", parse_date),
            _TimeSeriesBlock(
                "hourly", HOURLY_FIELDS, "ts_local", parse_local_timestamp
            ),
        ]
    ),
    "forecast": _ForecastFormat(
        [_TimeSeriesBlock("daily", FORECAST_FIELDS, "day", parse_date)]
    ),
    "catalog": _CatalogFormat(),
    "gauge": _GaugeFormat(),
}
PAYLOAD_KINDS = tuple(_RESPONSE_FORMATS)


def _has_response() -> Column:
    return F.isnull("error") & F.isnotnull("body")


@cache
def _build_decoder(kind: str) -> tuple[Column, Column, Column]:
    """Build the parsed response, content and status expressions for one payload kind.

    Each expression references the columns produced by the previous ones. The status is null unless the response has
    the expected structure. The expressions are cached because they are large and every micro-batch needs them.
    """
    response_format = _RESPONSE_FORMATS[kind]
    response = F.col(f"_{kind}")
    status = (
        F.when(response_format.has_unequal_lists(response), "unequal_lengths")
        .when(response_format.has_bad_time(F.col(kind)), "bad_time")
        .otherwise(STATUS_VALID)
    )
    return (
        F.when(
            _has_response() & (F.col("kind") == kind),
            response_format.parse(F.col("body")),
        ),
        F.when(response.isNotNull(), response_format.content(response)),
        F.when(response.isNotNull() & response_format.is_complete(response), status),
    )


def decode_payloads(
    payloads: DataFrame, kinds: Sequence[str] = PAYLOAD_KINDS
) -> DataFrame:
    """Add ``status`` and one content column per kind, in a single pass without a shuffle.

    Payloads whose kind is not in ``kinds`` are treated as unknown, so filter them out first if they are expected.
    """
    responses, contents, statuses = zip(*map(_build_decoder, kinds))
    response_col_names = [f"_{kind}" for kind in kinds]
    fallback_status = (
        F.when(~_has_response(), "failed")
        .when(is_json(F.col("body")), "bad_shape")
        .otherwise("not_json")
    )
    parsed_df = with_columns_evaluated_once(
        payloads, **dict(zip(response_col_names, responses))
    )
    decoded_df = with_columns_evaluated_once(parsed_df, **dict(zip(kinds, contents)))
    return with_columns_evaluated_once(
        decoded_df, status=F.coalesce(*statuses, fallback_status)
    ).drop(*response_col_names)


def is_valid_payload(kind: str) -> Column:
    """Check whether a decoded payload is a valid response of the given kind."""
    return (F.col("kind") == kind) & (F.col("status") == STATUS_VALID)
