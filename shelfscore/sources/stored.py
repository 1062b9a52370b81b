"""Parquet tables built from numbered commits, for restartable jobs.

Every commit attempt writes a new directory, which becomes visible only once Spark writes its _SUCCESS
marker. As a result, readers never see partial writes, commits are idempotent, and data is never
overwritten. A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscore.operators.frames import top_k, union_all
from shelfscore.operators.joins import skew_join
from shelfscore.runtime import files
from shelfscore.runtime.session import create_small_df

_FOLDER = r"(changes|snapshot|merged[0-9]+)-([0-9]{12})-[0-9a-f]{32}"


class AppendTable:
    """An append-only table containing the union of all its commits.

    Every ``compact_every`` commits are compacted into one directory, and those directories are compacted in turn
    by the same factor. This tiered compaction keeps read and write amplification low. Superseded directories are
    never read again and may be expired. The writer caches its commits and lists the table only on startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.compact_every = compact_every
        self._complete: set[str] = set()
        self._is_writer = False

    def has_commit(self, commit_id: int) -> bool:
        return any(commit_id in commit_ids for commit_ids in self._parts())

    def commit(self, df: DataFrame, commit_id: int) -> None:
        """Append ``df`` as commit ``commit_id``, unless that commit has already completed."""
        if not self.has_commit(commit_id):
            self._write(df, "changes", commit_id)
            self._merge(commit_id, self.compact_every)

    def read(self) -> DataFrame:
        return self._read(*self._parts().values())

    def _parts(self) -> dict[range, str]:
        """Map commit ID ranges to directories, covering every completed commit exactly once."""
        paths_by_range = {
            range(
                first_id,
                first_id + int(kind.removeprefix("merged") if kind != "changes" else 1),
            ): path
            for kind, first_id, path in self._listing()
            if kind != "snapshot"
        }
        active_paths, next_id = {}, 0
        for commit_ids in sorted(
            paths_by_range, key=lambda ids: (ids.start, -len(ids))
        ):
            if commit_ids.start >= next_id:
                active_paths[commit_ids], next_id = (
                    paths_by_range[commit_ids],
                    commit_ids.stop,
                )
        return active_paths

    def _merge(self, commit_id: int, span: int) -> None:
        """If ``commit_id`` completes a range of ``span`` commits, compact them and recurse into the next tier."""
        target_ids = range(
            commit_id - commit_id % span, commit_id - commit_id % span + span
        )
        source_paths = {
            ids: path for ids, path in self._parts().items() if ids.start in target_ids
        }
        if sum(map(len, source_paths)) == span:
            self._write(
                self._read(*source_paths.values()), f"merged{span}", target_ids.start
            )
            self._complete -= {
                path.rpartition("/")[2] for path in source_paths.values()
            }
            self._merge(commit_id, span * self.compact_every)

    def _listing(self) -> list[tuple[str, int, str]]:
        """Return (kind, commit ID, path) for each fully written directory."""
        if not self._is_writer:
            unchecked = set(files.list_names(self.spark, self.path)) - self._complete
            self._complete |= {
                name
                for name in unchecked
                if re.fullmatch(_FOLDER, name)
                and files.exists(self.spark, files.join(self.path, name, "_SUCCESS"))
            }
        matches = [re.fullmatch(_FOLDER, name) for name in sorted(self._complete)]
        return [
            (match[1], int(match[2]), files.join(self.path, match[0]))
            for match in matches
        ]

    def _write(self, df: DataFrame, kind: str, commit_id: int) -> None:
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        name = f"{kind}-{commit_id:012d}-{uuid.uuid4().hex}"
        # Invalidate the cached listing: if the write fails, only the file system shows whether it completed.
        self._is_writer = False
        writer.parquet(files.join(self.path, name), partitionBy=self.partition_by)
        self._complete.add(name)
        self._is_writer = True

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        return (
            union_all(map(reader.parquet, paths))
            if self.partition_by
            else reader.parquet(*paths)
        )


class KeyedTable(AppendTable):
    """A merge-on-read upsert table: a committed row replaces all earlier rows with the same key.

    A commit holds one row per changed, non-null key, so its cost scales with the changes alone. Reads
    apply the commits to the latest snapshot, and a new snapshot is written every ``compact_every``
    commits. Directories with a lower commit ID are never read again and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        compact_every: int = 32,
    ):
        super().__init__(spark, path, schema, compact_every=compact_every)
        self.keys = keys

    def is_new(self) -> bool:
        return not self._listing()

    def has_commit(self, commit_id: int) -> bool:
        start_id, _, recent_commits = self._layout()
        return commit_id <= max(recent_commits, default=start_id - 1)

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot if the table is new. It may contain duplicate and null keys."""
        if self.is_new():
            self._write(df, "snapshot", 0)

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Upsert ``df`` as commit ``commit_id``, which defaults to the next ID."""
        start_id, _, recent_commits = self._layout()
        next_id = max(recent_commits, default=start_id - 1) + 1
        commit_id = next_id if commit_id is None else commit_id
        if commit_id >= next_id:
            self._write(df, "changes", commit_id)
            if len(recent_commits) + 1 >= self.compact_every:
                self._write(self.read(), "snapshot", commit_id + 1)

    def read(self) -> DataFrame:
        _, snapshot, recent_commits = self._layout()
        if not recent_commits:
            return self._read(*snapshot)
        changes = self._read(*recent_commits.values())
        if len(recent_commits) > 1:
            commit_id = F.regexp_extract("_metadata.file_path", f"{_FOLDER}/[^/]*$", 2)
            changes = top_k(
                changes.withColumn("commit_no", commit_id),
                self.keys,
                [F.desc("commit_no")],
                1,
            )
        changes = changes.select(*self.schema.names)
        if not snapshot:
            return changes
        return changes.unionByName(
            skew_join(
                self._read(*snapshot), changes.select(*self.keys), self.keys, "anti"
            )
        )

    def _layout(self) -> tuple[int, list[str], dict[int, str]]:
        """Return the first commit ID after the latest snapshot, the snapshot's path if any, and the later commits."""
        listing = self._listing()
        snapshots = {
            commit_id: path for kind, commit_id, path in listing if kind == "snapshot"
        }
        start_id = max(snapshots, default=0)
        commits = {
            commit_id: path
            for kind, commit_id, path in listing
            if kind == "changes" and commit_id >= start_id
        }
        return start_id, [snapshots[start_id]] if snapshots else [], commits
