"""Builders for small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "size",
    "score",
    "position",
    "epoch",
    "count",
    "label",
    "place",
    "keep_bitmap",
    "low",
    "weight",
]


def make_dataframe(
    spark: SparkSession, records, schema: str, num_partitions: int = 3
) -> DataFrame:
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    table = pa.Table.from_struct_array(
        pa.array([tuple(record) for record in records], row_type)
    )
    return spark.createDataFrame(table, schema).coalesce(num_partitions)


def make_corpus(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from texts (with ids from 0) or from ``(id, text)`` pairs."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return add_conflicting_columns(
        make_dataframe(spark, records, "doc_id bigint, text string")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, words: int, syllables: str = "ta ne ri so mu ka le vi do pe"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    )
