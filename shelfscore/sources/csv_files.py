"""Read and write CSV files with a header row. Quotes are escaped by doubling, and backslashes are literal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.runtime.sizing import spread
from shelfscore.sources.csv_records import parse_fields, read_records
from shelfscore.sources.outputs import replacing
from shelfscore.sources.records import ACCEPTED, BLANK, NULL_MARKERS, type_records

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool = True,
) -> DataFrame:
    """Read well-formed CSV files, mapping columns by position. The schema is inferred if not given.

    In ``multi_line`` mode, each file is read by a single task. Disable it for files with no quoted
    line breaks so that Spark can split them.
    """
    reader = spark.read.options(
        **_DIALECT, encoding=encoding, multiLine=multi_line, mode="FAILFAST"
    )
    return reader.csv(str(path), schema=schema, inferSchema=schema is None)


def read_input_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = "ISO-8859-1",
    null_marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read an input table from upstream CSV files, applying ``schema`` by position.

    Files of any size are split across tasks. Null markers become null, keys may be formatted as '7.0', short
    records are padded with nulls, and blank records are dropped. As in a stored table, only a pair's id is
    required. Any other invalid record fails the job; use ``deliveries`` to quarantine bad records instead.
    """
    records_df = spread(
        read_records(spark, path, encoding).filter("record_no > 0")
    ).select(
        F.lit("file").alias("feed"), "record", parse_fields("record").alias("fields")
    )
    status = F.col("status")
    error_message = F.concat(F.lit(f"{path}: "), status, F.lit(" in record "), "record")
    is_valid = (
        F.when(status == ACCEPTED, True)
        .when(status == BLANK, False)
        .otherwise(F.raise_error(error_message))
    )
    typed_df = type_records(
        records_df,
        {"file": schema},
        needs_key=schema.names[0] == "id",
        null_marks=null_marks,
        pad=True,
    )
    return typed_df.filter(is_valid).select(*schema.names)


def write_csv(
    rows: DataFrame, path: str, single_file: bool = False, encoding: str = "UTF-8"
) -> int:
    """Write a directory of CSV files with headers, replacing any previous output, and return the row count.

    Nulls and empty strings are both written as empty fields. ``single_file`` sends all rows through
    one task, so use it only for outputs that will be read on a single machine.
    """
    observation = Observation()
    output_df = rows.repartition(1) if single_file else rows
    writer = output_df.observe(observation, F.count("*").alias("rows")).write
    with replacing(rows.sparkSession, path) as staging_dir:
        writer.options(**_DIALECT, encoding=encoding, emptyValue="").csv(staging_dir)
    return observation.get["rows"]
