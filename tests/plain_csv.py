"""Reference implementation of the feed file parsing rules, built on Python's csv module."""

from __future__ import annotations

import csv
import io
import re
from fractions import Fraction

FEED_COLUMN_TYPES = {
    "rated": "iissf",
    "unrated": "iiss",
    "descriptions": "is",
    "attributes": "iss",
}
STATUSES = ("wrong_width", "blank", "bad_number", "accepted")


def read_record(fields: list[str], column_types: str) -> tuple[str, tuple]:
    if len(fields) != len(column_types):
        return "wrong_width", ()
    texts = [
        (
            None
            if field in ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "None")
            else field
        )
        for field in fields
    ]
    if not any(texts):
        return "blank", ()
    values = []
    for text, column_type in zip(texts, column_types):
        if text is None or column_type == "s":
            values.append(text)
        elif not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return "bad_number", ()
        elif column_type == "f":
            values.append(float(text))
        elif Fraction(text).denominator == 1 and -(2**63) <= Fraction(text) < 2**63:
            values.append(int(Fraction(text)))
        else:
            return "bad_number", ()
    return ("bad_number", ()) if values[0] is None else ("accepted", tuple(values))


def parse_records(content: bytes) -> list[list[str]]:
    """Parse CSV content into lists of fields, skipping the header and empty lines."""
    return list(
        filter(None, csv.reader(io.StringIO(content.decode("latin-1"), newline="")))
    )[1:]


def read_files(files) -> list[tuple]:
    """Return (file_id, feed, status, values) for each record."""
    return [
        (file_id, feed, *read_record(fields, FEED_COLUMN_TYPES[feed]))
        for file_id, feed, content in files
        for fields in parse_records(content)
    ]


def accepted_pairs(files) -> list[tuple]:
    return [
        (file_id, feed, *(*values, None)[:5])
        for file_id, feed, status, values in read_files(files)
        if status == "accepted" and feed in ("rated", "unrated")
    ]
