"""Cast CSV fields to typed columns by position and validate each record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfscore.functions.numbers import parse_as
from shelfscore.operators.frames import with_columns_computed_once

# Field values that upstream sources use to represent null.
NULL_MARKERS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")

# Record validation statuses, in order of precedence.
WRONG_WIDTH, BLANK, BAD_NUMBER, ACCEPTED = STATUSES = (
    "wrong_width",
    "blank",
    "bad_number",
    "accepted",
)


def type_records(
    records_df: DataFrame,
    schemas: Mapping[str, StructType],
    needs_key: bool,
    null_marks: Sequence[str] = NULL_MARKERS,
    pad: bool = False,
) -> DataFrame:
    """Replace the ``fields`` string array with typed columns and a ``status``, for all feeds in one pass.

    Each record is parsed with the schema of its ``feed``; columns from other feeds are null. With
    ``needs_key``, the first field must be non-null. With ``pad``, short records are padded with nulls, counted
    in ``n_padded``. Invalid records are flagged in ``status`` and never fail the job.
    """
    types = {
        field.name: field.dataType for schema in schemas.values() for field in schema
    }
    positions = {name: {} for name in types}
    for feed, schema in schemas.items():
        for position, name in enumerate(schema.names):
            positions[name][feed] = position
    raw_values = {
        name: F.get("texts", _lookup_by_feed(positions[name])) for name in types
    }

    has_parse_error = F.get("texts", 0).isNull() & F.lit(needs_key)
    for name, data_type in types.items():
        if data_type != StringType():
            has_parse_error |= raw_values[name].isNotNull() & F.isnull(name)
    n_missing = _lookup_by_feed(
        {feed: len(schema) for feed, schema in schemas.items()}
    ) - F.size("texts")
    status = (
        F.when(n_missing < 0 if pad else n_missing != 0, WRONG_WIDTH)
        .when(F.coalesce(*raw_values.values()).isNull(), BLANK)
        .when(has_parse_error, BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    cleaned_df = records_df.withColumn(
        "texts",
        F.transform("fields", lambda field: F.when(~field.isin(*null_marks), field)),
    )
    typed_df = with_columns_computed_once(
        cleaned_df,
        **{
            name: parse_as(raw_values[name], data_type)
            for name, data_type in types.items()
        },
    )
    status_cols = (
        {"n_padded": n_missing, "status": status} if pad else {"status": status}
    )
    return typed_df.withColumns(status_cols).drop("fields", "texts")


def _lookup_by_feed(values_by_feed: Mapping[str, int]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("feed") == feed, value)
            for feed, value in values_by_feed.items()
        ]
    )
