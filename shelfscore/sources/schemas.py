"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_KEY = LongType()
_TEXT = StringType()
_TIME = TimestampType()

TABLES = {
    "rated_pairs": _build_schema(
        id=_KEY,
        product_uid=_KEY,
        product_title=_TEXT,
        search_term=_TEXT,
        relevance=DoubleType(),
    ),
    "unrated_pairs": _build_schema(
        id=_KEY, product_uid=_KEY, product_title=_TEXT, search_term=_TEXT
    ),
    "product_descriptions": _build_schema(product_uid=_KEY, product_description=_TEXT),
    "product_attributes": _build_schema(product_uid=_KEY, name=_TEXT, value=_TEXT),
    "input_files": _build_schema(file_id=_KEY, feed=_TEXT, content=BinaryType()),
    "search_results": _build_schema(
        search_id=_KEY,
        slot=IntegerType(),
        ranker=_TEXT,
        search_term=_TEXT,
        product_uid=_KEY,
        product_title=_TEXT,
        searched_at=_TIME,
        received_at=_TIME,
    ),
    "attribute_changes": _build_schema(
        change_id=_KEY,
        product_uid=_KEY,
        name=_TEXT,
        value=_TEXT,
        removed=BooleanType(),
        changed_at=_TIME,
        received_at=_TIME,
    ),
    "stop_words": _build_schema(word=_TEXT),
    "word_vectors": _build_schema(word=_TEXT, embedding=ArrayType(FloatType())),
}

# Maps each CSV feed to the table whose schema it uses.
FEEDS = {
    "rated": "rated_pairs",
    "unrated": "unrated_pairs",
    "descriptions": "product_descriptions",
    "attributes": "product_attributes",
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the expected columns of ``table`` in schema order, raising ``SchemaError`` on any mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in TABLES[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == TABLES[table].names else df.select(*TABLES[table].names)
