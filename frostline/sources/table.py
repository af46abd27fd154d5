"""File-based tables with atomic commits.

Each write goes to a new numbered subdirectory, `<number>.<kind>[.<name>]`, and is committed once Spark writes
its `_SUCCESS` marker. Nothing is renamed, overwritten or deleted, so commits are also atomic on object stores
and readers get snapshot isolation. Each table supports only one writer at a time.
"""

import hashlib
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.functions.timestamps import month_start, timestamp_literal
from frostline.session import from_records
from frostline.sources.files import HadoopPath

_SUCCESS_MARKER = "_SUCCESS"
_LINK_FILE = "_LOCATION"
_MONTH_COL = "month"
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)\.(append|merge|replace|link)\.?([\w-]*)")


def make_commit_name(text: str) -> str:
    """Return `text` as a commit name if it is safe to use in a directory name, otherwise a hash of it."""
    return (
        text
        if re.fullmatch(r"[A-Za-z0-9_-]{1,120}", text)
        else hashlib.sha256(text.encode()).hexdigest()[:16]
    )


def collect_distinct_months(df: DataFrame, ts_col: str) -> list[date]:
    """Collect the start date of each distinct month in `ts_col`."""
    return [
        month
        for (month,) in df.select(month_start(ts_col)).dropna().distinct().collect()
    ]


class Commit(NamedTuple):
    """A single table write. A `merge` (compaction) supersedes earlier commits, starting at the number in `name`."""

    number: int
    kind: str
    name: str

    @property
    def folder(self) -> str:
        """The name of this commit's subdirectory."""
        return ".".join(filter(None, [f"{self.number:010d}", self.kind, self.name]))

    @property
    def covers_from(self) -> int:
        """The lowest commit number this commit supersedes, or its own number for an append."""
        if self.kind == "merge":
            return int(self.name)
        return self.number if self.kind == "append" else 0


@dataclass
class Table:
    """A table with an explicit schema. Named writes are idempotent: each name is committed at most once.

    If `month_of` is set, writes are partitioned by the month of that timestamp column. Files are sorted by `sort_by`
    so Parquet statistics enable data skipping. Recent commits are compacted once the count exceeds `compact_after`.
    """

    spark: SparkSession
    path: str
    ddl: str
    key: Sequence[str] = ()
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    month_of: str | None = None
    sort_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 32

    @cached_property
    def schema(self) -> StructType:
        """The table schema, parsed from `ddl`."""
        return StructType.fromDDL(self.ddl)

    @cached_property
    def _location(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def create(self) -> None:
        """Create the table directory if it does not exist, preserving any existing data."""
        self._location.make_folder()

    def commits(self) -> list[Commit]:
        """Return the completed commits in the current snapshot, oldest first."""
        active: list[Commit] = []
        for commit in reversed(self._attempts()):
            if (
                not active or commit.number < active[-1].covers_from
            ) and self._is_finished(commit):
                active.append(commit)
        return active[::-1]

    def find(self, commit_name: str) -> Commit | None:
        """Return the completed commit named `commit_name`, even if superseded, or None if there is none."""
        return next(
            (
                commit
                for commit in self.find_all(commit_name)
                if commit.name == commit_name
            ),
            None,
        )

    def find_all(self, prefix: str) -> list[Commit]:
        """Return the completed non-merge commits whose names start with `prefix`, including superseded ones."""
        return [
            c
            for c in self._attempts()
            if c.kind != "merge" and c.name.startswith(prefix) and self._is_finished(c)
        ]

    def superseded(self) -> list[str]:
        """Return the directories of superseded and aborted commits, for cleanup by a retention policy."""
        active = self.commits()
        return [
            f"{self.path}/{c.folder}"
            for c in self._attempts()
            if active and c < active[-1] and c not in active
        ]

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `months`. A table with no commits reads as empty."""
        return self._combine(self.commits(), months)

    def read_commits(
        self, commits: Sequence[Commit], months: Collection[date] | None = None
    ) -> DataFrame:
        """Read the rows in `commits`. If `months` is given, partitions for other months are pruned."""
        reader = self.spark.read.format(self.file_format).options(
            ignoreInvalidPartitionPaths=True, **self.options
        )
        dfs = []
        if linked_paths := [
            self._location.read_note(f"{c.folder}/{_LINK_FILE}")
            for c in commits
            if c.kind == "link"
        ]:
            df = reader.schema(self.schema).load(linked_paths)
            if months is not None:
                lower_bound_filter = F.col(self.month_of) >= timestamp_literal(
                    min(months, default=date.max)
                )
                df = df.filter(
                    lower_bound_filter & month_start(self.month_of).isin(*months)
                )
            dfs.append(df.selectExpr(*self.schema.names))
        if commit_paths := [
            f"{self.path}/{c.folder}" for c in commits if c.kind != "link"
        ]:
            df = reader.schema(
                f"{self.ddl}, {_MONTH_COL} date" if self.month_of else self.ddl
            ).load(commit_paths)
            df = df if months is None else df.filter(F.col(_MONTH_COL).isin(*months))
            dfs.append(df.selectExpr(*self.schema.names))
        if not dfs:
            return from_records(self.spark, [], self.ddl)
        return dfs[0].union(dfs[1]) if len(dfs) > 1 else dfs[0]

    def id_range(self, column: str) -> tuple[int, int]:
        """Return bounds covering 0 and all values of an integer `column`, cached on disk to avoid rescanning commits."""
        commits = self.commits()
        stats_file = f"_RANGE_{column}"
        bounds = [0]
        unscanned = []
        for commit in reversed(commits):
            path = f"{commit.folder}/{stats_file}"
            if self._location.exists(path) and (
                text := self._location.read_note(path)
            ).endswith("\n"):
                bounds = list(map(int, text.split()))
                break
            unscanned.append(commit)
        if unscanned:
            bounds += filter(
                None,
                self.read_commits(unscanned).agg(F.min(column), F.max(column)).first(),
            )
            if not self._location.exists(path := f"{commits[-1].folder}/{stats_file}"):
                self._location.write_note(path, f"{min(bounds)} {max(bounds)}\n")
        return min(bounds), max(bounds)

    def append(self, df: DataFrame, commit_name: str = "") -> Commit:
        """Append `df` atomically."""
        commit = self._write(df, "append", commit_name)
        if commit.number > self.compact_after:
            self._merge_small_writes()
        return commit

    def replace(self, df: DataFrame, commit_name: str = "") -> Commit:
        """Replace the table contents with `df`. Readers see the previous snapshot until the write commits."""
        return self._write(df, "replace", commit_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Anti-join `df` against the table on its key. If the key includes `month_of`, read only the months in `df`."""
        if not self.commits():
            return df
        months = (
            collect_distinct_months(df, self.month_of)
            if self.month_of in self.key
            else None
        )
        return df.join(self.read(months), list(self.key), "left_anti")

    def insert_new(self, df: DataFrame, commit_name: str = "") -> Commit:
        """Append the rows whose keys are not already in the table. `df` must be unique by key."""
        return (commit_name and self.find(commit_name)) or self.append(
            self.unseen(df), commit_name
        )

    def compact(self) -> Commit:
        """Rewrite the table as a single commit without changing its rows."""
        return self.replace(self.read())

    def start_from(self, source_path: str) -> None:
        """Initialize a new table by linking to the files at `source_path`, which are read in place and never modified."""
        if not self.commits():
            commit_dir = self._next_commit("link", "").folder
            self._location.write_note(f"{commit_dir}/{_LINK_FILE}", source_path)
            self._location.write_note(f"{commit_dir}/{_SUCCESS_MARKER}", "")

    def _combine(
        self, commits: Sequence[Commit], months: Collection[date] | None = None
    ) -> DataFrame:
        return self.read_commits(commits, months)

    def _merge_small_writes(self) -> None:
        """Compact recent commits, skipping the base commit and much larger merges to limit write amplification."""
        candidates = self.commits()[1:]
        if len(candidates) < max(2, self.compact_after):
            return
        spans = [commit.number - commit.covers_from + 1 for commit in candidates]
        start = min(
            sum(commit.kind == "merge" for commit in candidates), len(candidates) - 2
        )
        while start and spans[start - 1] < 2 * sum(spans[start:]):
            start -= 1
        self._write(
            self._combine(candidates[start:]),
            "merge",
            str(candidates[start].covers_from),
        )

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._location.names())
        )
        return sorted(Commit(int(match[1]), match[2], match[3]) for match in matches)

    def _is_finished(self, commit: Commit) -> bool:
        return self._location.exists(f"{commit.folder}/{_SUCCESS_MARKER}")

    def _next_commit(self, kind: str, commit_name: str) -> Commit:
        commit = Commit(
            max((c.number for c in self._attempts()), default=0) + 1, kind, commit_name
        )
        if not _COMMIT_FOLDER_PATTERN.fullmatch(commit.folder):
            raise ValueError(
                f"the name of a write may hold only letters, digits, '_' and '-': {commit_name!r}"
            )
        return commit

    def _write(self, df: DataFrame, kind: str, commit_name: str) -> Commit:
        if (
            commit_name
            and kind != "merge"
            and (existing_commit := self.find(commit_name))
        ):
            return existing_commit
        commit = self._next_commit(kind, commit_name)
        df = df.selectExpr(*self.schema.names).to(self.schema)
        partition_cols = list(self.partition_by)
        if self.month_of:
            df = df.withColumn(_MONTH_COL, month_start(self.month_of)).hint(
                "rebalance", _MONTH_COL
            )
            partition_cols = [_MONTH_COL]
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        (
            df.write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(f"{self.path}/{commit.folder}", partitionBy=partition_cols or None)
        )
        return commit


class UpsertTable(Table):
    """A merge-on-read table in which newer rows replace older rows with the same non-null key."""

    def upsert(self, df: DataFrame, commit_name: str = "") -> Commit:
        """Upsert `df`, which must be unique by key. Only the incoming rows are written."""
        return self.append(df, commit_name)

    def _combine(
        self, commits: Sequence[Commit], months: Collection[date] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, aggregating only the changes since the base commit."""
        base_df = self.read_commits(commits[:1], months)
        if len(commits) < 2:
            return base_df
        changes_df = self.read_commits(commits[1:], months)
        # Commit numbers are zero-padded, so file paths sort in commit order.
        latest_df = (
            changes_df.withColumn("_file", F.col("_metadata.file_path"))
            .groupBy(*self.key)
            .agg(F.max_by(F.struct(*self.schema.names), "_file").alias("row"))
            .select(
                *self.key,
                *(
                    f"row.{column}"
                    for column in self.schema.names
                    if column not in self.key
                ),
            )
        )
        return latest_df.unionByName(
            base_df.join(changes_df, list(self.key), "left_anti")
        ).select(self.schema.names)
