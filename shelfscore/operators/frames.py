"""Common DataFrame transformations: renaming, casting, filling, unions and ranking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from shelfscore.functions.numbers import parse_as
from shelfscore.functions.sampling import (
    NUM_FOLDS,
    TRAIN_FRACTION,
    assign_fold,
    assign_split,
)
from shelfscore.functions.text import has_words, normalize, words
from shelfscore.runtime.session import create_small_df


def cast_columns(rows: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns. Nulls are preserved, and values that cannot be cast become null."""

    def cast_column(name: str, data_type: DataType) -> Column:
        is_string = rows.schema[name].dataType == StringType()
        return (
            parse_as(F.col(name), data_type)
            if is_string
            else F.col(name).try_cast(data_type)
        )

    return rows.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def apply_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``."""
    return cast_columns(
        rows.toDF(*schema.names), {field.name: field.dataType for field in schema}
    )


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return rows.dropna(how="all")


def derive_label(rows: DataFrame, source_col: str = "relevance") -> DataFrame:
    """Copy the rating to ``label``, the training target, as a double."""
    return rows.withColumn("label", F.col(source_col).cast("double"))


def with_query(rows: DataFrame) -> DataFrame:
    """Drop rows with a blank search term and add ``query``, the term with case and whitespace normalized."""
    return rows.filter(has_words("search_term")).withColumn(
        "query", normalize("search_term")
    )


def with_pair_words(pairs: DataFrame) -> DataFrame:
    """Add ``query_words`` and ``title_words``."""
    return pairs.withColumns(
        {"query_words": words("search_term"), "title_words": words("product_title")}
    )


def split_rows(
    rows: DataFrame,
    key: str = "id",
    train_fraction: float = TRAIN_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a split in ``side`` and each training row a ``fold``. Both are deterministic per key."""
    split_df = rows.withColumn("side", assign_split(key, train_fraction, seed))
    return split_df.withColumn(
        "fold", F.when(F.col("side") == "train", assign_fold(key, num_folds, seed))
    )


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are computed exactly once per row.

    Catalyst inlines a regular column's expression into the filters and function calls that
    reference it. These columns are produced by a generator, which acts as an optimization barrier.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, prepending a ``tag_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def reindex_by_key(summary: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Return a row for each ``key`` in ``values``, with nulls where ``summary`` has no match."""
    return create_small_df(summary.sparkSession, zip(values), f"{key} string").join(
        summary, key, "left"
    )


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark applies the group limit in each task before the shuffle, so a
    skewed group is never sent to a single partition in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def preview(rows: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in ``row_no``, with the full count in ``total_rows``."""
    first_rows = rows.orderBy(order_by).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(order_by)).alias("row_no"),
        "*",
        rows.agg(F.count("*")).scalar().alias("total_rows"),
    )
