"""Parse CSV files of any size into records in parallel, supporting line breaks in quoted fields.

Spark's built-in multi-line reader uses one task per file. This module reads each file split as plain text lines.
A split may start inside or outside quotes, so both cases are computed. One summary row per split is then used to
resolve its actual start state and record offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscore.runtime.scratch import delete_materialized, materialize

# Quoting only begins at the start of a field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_ENDS_IN_QUOTES = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'


def read_records(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read a file, directory or glob into materialized (file_id, record_no, record) rows. The header is record 0.

    Lines end with LF or CRLF, and empty lines outside quotes are skipped. ``file_id`` is a hash of the file path.
    """
    lines_df = spark.read.text(str(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    split_window = Window.partitionBy("path", "split").orderBy("position")
    line = F.col("line")
    quote_prefixed = F.concat(F.lit('"'), line)
    transitions = {
        "from_outside": line.rlike(_ENDS_IN_QUOTES),
        "from_inside": quote_prefixed.rlike(_ENDS_IN_QUOTES),
    }
    lines_df = _accumulate_quote_state(
        lines_df.withColumns(transitions), split_window
    ).withColumn("is_empty", line.isin("", "\r"))
    record_counts = {
        f"closed_{case}": F.count_if(~F.col(case) & ~F.col("is_empty")).over(
            split_window
        )
        for case in transitions
    }
    lines_df = materialize(lines_df.withColumns(record_counts), "lines")

    resolved_df = lines_df.join(
        _compute_split_start_states(lines_df), ["path", "split"]
    ).withColumn("is_open", _select_by_start_state("{}"))
    record_no = (
        F.col("records_before")
        + _select_by_start_state("closed_{}")
        - (~F.col("is_open")).cast("int")
    )
    record_lines = F.sort_array(F.collect_list(F.struct("split", "position", "line")))[
        "line"
    ]
    records_df = (
        resolved_df.filter("is_open OR NOT is_empty")
        .groupBy(F.xxhash64("path").alias("file_id"), record_no.alias("record_no"))
        .agg(
            F.regexp_replace(F.array_join(record_lines, "\n"), r"\r\z", "").alias(
                "record"
            )
        )
    )
    materialized_df = materialize(records_df, "records")
    delete_materialized(lines_df)
    return materialized_df


def parse_fields(record: Column | str) -> Column:
    """Split a CSV record into an array of unquoted string fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-row ends-in-quotes flags, ``from_outside`` and ``from_inside``, into cumulative states.

    Each row preserves, flips or sets the quote state, so the running state is the last value set plus later flips.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    flip_counts_df = transitions_df.withColumn(
        "flips", F.count_if(outside & ~inside).over(window)
    )
    last_set = F.last(
        F.when(outside == inside, outside.cast("int") - F.col("flips")), True
    ).over(window)
    states = {
        case: (F.coalesce("last_set", F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, case in enumerate(["from_outside", "from_inside"])
    }
    return (
        flip_counts_df.withColumn("last_set", last_set)
        .withColumns(states)
        .drop("flips", "last_set")
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute (path, split, starts_inside, records_before) from the last line of each split."""
    state_cols = (
        "from_outside",
        "from_inside",
        "closed_from_outside",
        "closed_from_inside",
    )
    end_states_df = lines_df.groupBy("path", "split").agg(
        *[F.max_by(name, "position").alias(name) for name in state_cols]
    )
    file_window = Window.partitionBy("path").orderBy("split")
    start_states_df = _accumulate_quote_state(end_states_df, file_window).withColumn(
        "starts_inside", F.lag("from_outside", 1, False).over(file_window)
    )
    n_records = _select_by_start_state("closed_{}")
    return start_states_df.select(
        "path",
        "split",
        "starts_inside",
        (F.sum(n_records).over(file_window) - n_records).alias("records_before"),
    )


def _select_by_start_state(name_template: str) -> Column:
    """Select the ``from_inside`` or ``from_outside`` variant of a column, based on the split's actual start state."""
    inside, outside = (
        F.col(name_template.format(case)) for case in ("from_inside", "from_outside")
    )
    return F.when(F.col("starts_inside"), inside).otherwise(outside)
