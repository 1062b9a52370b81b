"""Write job outputs through a staging directory to protect existing data."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfscore.runtime import files

# Previous outputs are archived in a sibling directory with this name. Retention is up to the data owner.
SUPERSEDED = "_superseded"

_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")
_SAVED_PIPELINE_ENTRIES = ["metadata", "stages"]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` only if the block succeeds.

    A failed rerun leaves the previous output intact. Raises ``FileExistsError`` if ``path`` holds any other data.
    """
    entries = files.list_names(spark, path)
    unexpected_entries = [
        name for name in entries if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_entries and entries != _SAVED_PIPELINE_ENTRIES:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_entries[0]}"
        )

    parent_dir, name = posixpath.split(str(path).rstrip("/"))
    unique_name = (
        f"{name}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = posixpath.join(parent_dir, f"_unfinished-{unique_name}")
    try:
        yield staging_dir
    except Exception:
        fs, staging_path = files.resolve_path(spark, staging_dir)
        fs.delete(staging_path, True)
        raise
    if files.exists(spark, path):
        files.move(spark, path, posixpath.join(parent_dir, SUPERSEDED, unique_name))
    files.move(spark, staging_dir, path)
    spark.catalog.refreshByPath(str(path))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, replacing any previous output, and read the result back."""
    with replacing(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
