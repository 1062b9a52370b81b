"""Test helpers for building inputs and comparing results, plus Python reference versions of the text functions."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shelfscore.operators import joins
from shelfscore.sources.schemas import TABLES


def write_rows(path: Path, table: str, rows) -> None:
    schema = TABLES[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return as_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))


def as_tuples(data) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def frame_to_rows(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    rows = pdf[list(columns)].itertuples(index=False)
    return [tuple(None if pd.isna(value) else value for value in row) for row in rows]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(statement).arrow().read_all()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(
        actual if isinstance(actual, list) else as_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert_rows_equal(result, as_tuples(expected))


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def planned_as_huge(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to a few rows."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), mock.patch.object(
        joins, "LEAST_ROWS_PER_CELL", 2
    ):
        yield


def tokenize(text: str | None) -> list[str]:
    return [token.decode() for token in (text or "").lower().encode().split()]


def normalize_query(text: str | None) -> str:
    return " ".join(tokenize(text))


def count_substring_matches(query_tokens, field_tokens) -> int:
    return sum((a in b) + (b in a) for a in query_tokens for b in field_tokens)


def mean_word_vector(words, lexicon: dict, size: int = 10) -> np.ndarray:
    total = np.zeros(size)
    for word in words:
        vector = [component or 0.0 for component in lexicon.get(word, [])]
        total[: len(vector)] += vector
    return total / max(len(words), 1)


def cosine_similarity(a, b) -> float:
    norms = np.linalg.norm(a) * np.linalg.norm(b)
    return float(np.dot(a, b) / norms) if norms else 0.0
