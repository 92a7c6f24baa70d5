"""Column expressions for water samples stored as arrays of 16 string cells in schema order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lidowatch.fields import SAMPLE_FIELDS, SAMPLE_TYPES
from lidowatch.functions.arrays import let
from lidowatch.functions.clock import parse_date
from lidowatch.functions.numbers import is_integral, parse_number
from lidowatch.functions.text import empty_to_null


def to_sample_columns(cells: Column) -> list[Column]:
    """Return one string column per sample field, using an empty string for missing cells."""
    blank = F.lit("")
    return [
        F.coalesce(F.get(cells, index), blank).alias(name)
        for index, name in enumerate(SAMPLE_FIELDS)
    ]


def parse_sample(cells: Column) -> Column:
    """Parse cells into a typed sample struct. Values that do not match their type become null and are never rounded."""

    def parse_numeric_cell(text: Column, data_type: Column) -> Column:
        matches_type = (data_type == "double") | (
            data_type.isin("bigint", "int") & is_integral(text)
        )
        return F.when(matches_type, parse_number(text))

    def parse_field(numbers: Column, index: int, data_type: str) -> Column:
        if data_type == "date":
            return parse_date(F.get(cells, index))
        if data_type == "string":
            return empty_to_null(F.get(cells, index))
        return F.get(numbers, index).try_cast(data_type)

    def build_struct(numbers: Column) -> Column:
        fields = enumerate(SAMPLE_TYPES.items())
        return F.struct(
            *[
                parse_field(numbers, index, data_type).alias(name)
                for index, (name, data_type) in fields
            ]
        )

    return let(
        F.zip_with(cells, F.lit(list(SAMPLE_TYPES.values())), parse_numeric_cell),
        build_struct,
    )
