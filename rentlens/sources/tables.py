"""Parquet tables with explicit read schemas and atomic commits."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlens import schemas
from rentlens.sources import files
from rentlens.sources.small import create_small_dataframe

_COMMIT_MARKER = "_COMMITTED"
_REPLACE = "replace"
_APPEND = "append"
_FOLD = "fold"


class Commit(NamedTuple):
    """A committed write. The label identifies its contents so that writes can be idempotent."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def since(self) -> int:
        """The inclusive lower bound of the earlier commit numbers that this commit supersedes."""
        if self.kind.startswith(_FOLD):
            return int(self.kind.removeprefix(_FOLD))
        return self.number if self.kind == _APPEND else 0


def fingerprint(*inputs: object) -> str:
    """Hash the inputs into a commit label that changes whenever any input changes."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


class Table:
    """A single-writer table stored as one subdirectory per commit.

    A commit becomes visible only once its marker file exists, so a failed job leaves the table
    unchanged. A commit either overwrites the table, compacts the latest commits or appends.
    Commits never delete files, so active readers are unaffected until `expire` is called.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._removers: dict[int, Callable[[], None]] = {}

    def _started(self) -> list[Commit]:
        """List all write attempts, newest first. Callers check commit markers only as needed."""
        kind_glob = f"{{{_REPLACE},{_APPEND},{_FOLD}[0-9]*}}"
        attempts = []
        for commit_dir in files.glob_paths(
            self.spark, f"{self.path}/[0-9]*-{kind_glob}-*"
        ):
            number, kind, _, label = commit_dir.rpartition("/")[2].split("-", 3)
            attempts.append(Commit(int(number), kind, label, commit_dir))
        return sorted(attempts, reverse=True)

    def _is_finished(self, commit: Commit) -> bool:
        return files.exists(self.spark, f"{commit.path}/{_COMMIT_MARKER}")

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return sorted(filter(self._is_finished, self._started()))

    def current(self) -> list[Commit]:
        """Return the commits that make up the current table version."""
        commits = []
        for commit in self._started():
            if (not commits or commit.number < commits[-1].since) and self._is_finished(
                commit
            ):
                commits.append(commit)
        return commits[::-1]

    def superseded(self, keep: int = 0) -> list[Commit]:
        """Return superseded commits, excluding those needed by the previous `keep` versions."""
        if keep < 0:
            raise ValueError("the number of versions to keep cannot be negative")
        commits = self.commits()
        successors = [commit for commit in reversed(commits) if commit.kind != _APPEND][
            keep:
        ]
        return [
            c
            for c in commits
            if any(s.since <= c.number < s.number for s in successors)
        ]

    def expire(self, keep: int = 0) -> list[str]:
        """Delete this instance's `superseded` commits and return the other superseded paths.

        The library only deletes data it wrote in the same run. Clean up the rest externally.
        """
        expired = {commit.number: commit.path for commit in self.superseded(keep)}
        for number in expired.keys() & self._removers.keys():
            self._removers.pop(number)()
            del expired[number]
        return list(expired.values())

    def last(self, label: str | None = None) -> Commit | None:
        """Return the latest completed commit, if any, optionally filtered by label."""
        candidates = (
            commit for commit in self._started() if label in (None, commit.label)
        )
        return next(filter(self._is_finished, candidates), None)

    def folder(self) -> str:
        """Return the directory of the latest completed commit."""
        last_commit = self.last()
        if last_commit is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return last_commit.path

    def labels(self) -> set[str]:
        """Return the labels of all completed commits."""
        return {commit.label for commit in self.commits()}

    def is_at(self, label: str) -> bool:
        """Return whether the latest completed commit has this label."""
        last_commit = self.last()
        return last_commit is not None and last_commit.label == label

    @contextmanager
    def transaction(
        self, label: str = "full", append: bool = False, since: int = 0
    ) -> Iterator[Commit]:
        """Yield a pending commit with a new output path, and commit it if the block succeeds.

        Unless `append` is set, it supersedes all commits numbered `since` or higher.
        """
        last_commit = self.last()
        number = last_commit.number + 1 if last_commit else 1
        kind = _APPEND if append else f"{_FOLD}{since}" if since else _REPLACE
        commit_dir = f"{self.path}/{number:06d}-{kind}-{uuid.uuid4().hex[:8]}-{label}"
        cleanup = files.reserve_path(self.spark, commit_dir)
        yield Commit(number, kind, label, commit_dir)
        files.touch(self.spark, f"{commit_dir}/{_COMMIT_MARKER}")
        self._removers[number] = cleanup

    def replace(self, df: DataFrame, label: str = "full") -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        with self.transaction(label) as commit:
            df.write.parquet(commit.path)
        return self.spark.read.schema(df.schema).parquet(commit.path)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df` unless `label` is already committed, and return that commit's rows."""
        commit = self.last(label)
        if commit is None:
            with self.transaction(label, append=True) as commit:
                df.write.parquet(commit.path)
        return self.spark.read.schema(df.schema).parquet(commit.path)

    def read(self, commit_filter: Callable[[Commit], bool] | None = None) -> DataFrame:
        """Read the current commits, optionally filtered. Later commits do not affect the result."""
        schema = self.schema or self.spark.read.parquet(self.folder()).schema
        paths = [commit.path for commit in filter(commit_filter, self.current())]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by appending only the changed rows.

    Reads return the latest row per key, or combine its rows with `merge`. Once the table has
    `fold_after` active commits, the latest are compacted into one. An older commit is included
    only when the later ones together reach its size, so write amplification is logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 20,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.log = Table(spark, path, schemas.struct(*schema, revision=schemas.INT))
        self.key = key
        self.fold_after = fold_after
        self.merge = merge or self._newest

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Upsert `changes`, which must have one row per key unless a custom `merge` is set."""
        to_compact = self._parts_to_fold()
        since = to_compact[0].since if to_compact else 0
        with self.log.transaction(label, append=not to_compact, since=since) as commit:
            revision = {"revision": F.lit(commit.number)}
            df = changes.withColumns(revision)
            if to_compact:
                existing = self.log.read(lambda c: c in to_compact)
                df = self.merge(existing.unionByName(df)).withColumns(revision)
            df.write.parquet(commit.path)

    def _parts_to_fold(self) -> list[Commit]:
        if len(commits := self.log.current()) < self.fold_after:
            return []
        sizes = [sum(files.parquet_file_sizes(self.log.spark, c.path)) for c in commits]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return commits[next(start_indices, -1) :]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.log.read()).drop("revision")

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("revision"))
        )
        return df.withColumn("age", row_num).filter("age = 1").drop("age")


def read_table(
    spark: SparkSession, path: str, schema: StructType, allow_extra: bool = False
) -> DataFrame:
    """Read plain Parquet or a published `Table`, validating it against `schema`.

    Otherwise Spark would read missing columns as null, so a clean table could pass as a raw one.
    """
    paths = [commit.path for commit in Table(spark, path).current()] or [path]
    schemas.require_schema(spark.read.parquet(*paths).schema, schema, allow_extra)
    return spark.read.schema(schema).parquet(*paths)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        table_path(data_dir, name)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"
