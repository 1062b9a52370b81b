"""Strict numeric parsing: accepts only digits with an optional sign and decimal point."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_INTEGER = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.0*+)?\z"


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if invalid. '7.0' is a valid integer; '12.5' and '1e3' are not."""
    if isinstance(data_type, IntegralType):
        # Avoid casting through double so that 64-bit keys do not lose precision.
        return F.when(
            text.rlike(_INTEGER),
            F.regexp_replace(text, _INTEGER, r"$1\0$2").try_cast(data_type),
        )
    if isinstance(data_type, FractionalType):
        number = text.try_cast(data_type)
        return F.when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)
    return text.try_cast(data_type)
