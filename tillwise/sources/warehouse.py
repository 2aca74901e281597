"""Versioned Parquet tables with atomic commits and incremental writes.

Every write goes to a new folder under `<root>/<table>` and ends by creating a small `_commit.json` manifest there,
listing the folders that make up the table. Readers use the latest commit, so an interrupted write changes nothing,
and a job may read the table it is about to replace. Files are never overwritten. Each table supports a single writer.

An append writes only the new rows. An upsert writes only the affected rows, as a *patch* that supersedes their older
versions at read time (merge-on-read). Small folders and patches are compacted before they degrade read performance.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import merge
from tillwise.sources.filesystem import Location, OwnedFolder
from tillwise.sources.scratch import create_scratch_folder

# Compaction runs when the folder or patch count exceeds its limit, or when patch rows reach this share of base rows.
MAX_FOLDERS = 32
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.25

_COMMIT_FILE = "_commit.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-\w+")


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for an upsert. `modified` counts the matched rows in which a value changed."""

    matched: int
    modified: int
    inserted: int


@dataclass(frozen=True)
class _Commit:
    """A table manifest. Rows in `patches` supersede rows in `folders` by `key`. Both lists are oldest first."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    batch_id: int | None = None


class Warehouse:
    """Manages the tables under `root`, which defaults to a scratch folder deleted when the application ends.

    Of the superseded folders written by this instance, the latest `kept_versions` per table are retained for
    long-running readers and older ones are deleted. No other folder is ever deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, kept_versions: int = 24
    ) -> None:
        self.spark = spark
        self.root = (
            Location(spark, root) if root else create_scratch_folder(spark, "warehouse")
        )
        self._kept_versions = kept_versions
        self._own_versions: dict[str, list[OwnedFolder]] = defaultdict(list)

    def tables(self) -> list[str]:
        return [name for name in self.root.child_names() if self.exists(name)]

    def exists(self, table: str) -> bool:
        return self._latest_commit(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not change the returned DataFrame."""
        return self._rows_of(table, self._required_commit(table))

    def has_batch(self, table: str, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed to the table, meaning the stream is replaying it."""
        commit = self._latest_commit(table)
        return (
            commit is not None
            and commit.batch_id is not None
            and commit.batch_id >= batch_id
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List folders from old versions and aborted writes, which can be deleted once no job is reading them."""
        commit = self._required_commit(table)
        active_folders = {*commit.folders, *commit.patches}
        return [
            str(self.root / table / name)
            for name in self._versions(table)
            if name not in active_folders
        ]

    def replace(
        self, table: str, df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        folder, stored_df = self._write(table, df)
        self._commit(table, folder, _Commit(df.schema.jsonValue(), [folder]), batch_id)
        return stored_df

    def append(
        self, table: str, df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Append rows without rewriting existing data and return them as stored. New columns are null in older rows."""
        commit = self._latest_commit(table)
        if commit is None:
            return self.replace(table, df, batch_id)
        if commit.patches:
            commit = self._compacted(table)
        folder, stored_df = self._write(table, self._aligned(table, commit, df))
        commit = _Commit(stored_df.schema.jsonValue(), [*commit.folders, folder])
        self._commit(table, folder, commit, batch_id)
        if len(commit.folders) > MAX_FOLDERS:
            self._merge_newest_folders(table, commit)
        return stored_df

    def not_stored(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        rising: str | None = None,
    ) -> DataFrame:
        """Return rows whose key (default: all columns) is not in the table. See `operators.merge.find_new_rows`."""
        return (
            merge.find_new_rows(self.read(table), df, key or df.columns, rising)
            if self.exists(table)
            else df
        )

    def insert_missing(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        rising: str | None = None,
    ) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. `df` must be unique by key."""
        return self.append(table, self.not_stored(table, df, key, rising))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        update: Sequence[str] | None = None,
        insert: bool = True,
        stamps: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> MergeCounts:
        """Upsert `df` using `operators.merge.merge`. If `insert` is set, create the table when it does not exist."""
        if insert and not self.exists(table):
            return MergeCounts(
                matched=0,
                modified=0,
                inserted=self.replace(table, df, batch_id).count(),
            )
        commit = self._required_commit(table)
        if commit.patches and commit.key != list(key):
            commit = self._compacted(table)
        merged_df = merge.merge(
            self._rows_of(table, commit), df, key, update, insert, stamps
        )
        # The change type is written with each row so it can be counted, but is excluded from the table schema.
        folder, stored_df = self._write(table, self._aligned(table, commit, merged_df))
        counts = dict(stored_df.groupBy(merge.CHANGE_COLUMN).count().collect())
        n_modified = counts.get(merge.MODIFIED, 0)
        metrics = MergeCounts(
            n_modified + counts.get(merge.UNCHANGED, 0),
            n_modified,
            counts.get(merge.INSERTED, 0),
        )

        schema = stored_df.drop(merge.CHANGE_COLUMN).schema.jsonValue()
        n_base_rows = self._scan(table, commit, commit.folders).count()
        if not commit.patches and metrics.matched == n_base_rows:
            self._commit(table, folder, _Commit(schema, [folder]), batch_id)
            return metrics
        commit = _Commit(schema, commit.folders, [*commit.patches, folder], list(key))
        self._commit(table, folder, commit, batch_id)
        if (
            self._scan(table, commit, commit.patches).count()
            >= MAX_PATCHED_SHARE * n_base_rows
        ):
            self._compacted(table)
        elif len(commit.patches) > MAX_PATCHES:
            folder, _ = self._write(table, self._patched_rows(table, commit))
            self._commit(table, folder, replace(commit, patches=[folder]), None)
        return metrics

    def _compacted(self, table: str) -> _Commit:
        """Compact the table into one folder without patches and return the new commit."""
        self.replace(table, self.read(table))
        return self._required_commit(table)

    def _merge_newest_folders(self, table: str, commit: _Commit) -> None:
        """Compact recent folders. To limit write amplification, skip old ones larger than all newer ones combined."""
        row_counts = [
            self._scan(table, commit, [name]).count() for name in commit.folders
        ]
        n_skipped = 0
        while n_skipped < MAX_FOLDERS // 2 and row_counts[n_skipped] > sum(
            row_counts[n_skipped + 1 :]
        ):
            n_skipped += 1
        folder, _ = self._write(
            table, self._scan(table, commit, commit.folders[n_skipped:])
        )
        self._commit(
            table,
            folder,
            replace(commit, folders=[*commit.folders[:n_skipped], folder]),
            None,
        )

    def _aligned(self, table: str, commit: _Commit, df: DataFrame) -> DataFrame:
        target_df = self._scan(table, commit, commit.folders)
        aligned_df = merge.with_missing_columns(df, target_df).select(
            *dict.fromkeys(target_df.columns + df.columns)
        )
        if aligned_df.dtypes[: len(target_df.dtypes)] != target_df.dtypes:
            raise ValueError(
                f"Cannot append {df.dtypes} to {table}, which has {target_df.dtypes}"
            )
        return aligned_df

    def _write(self, table: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write `df` to a new version folder and return the folder name and the stored rows."""
        next_version = (
            max(
                (
                    int(_VERSION_PATTERN.match(name)[1])
                    for name in self._versions(table)
                ),
                default=0,
            )
            + 1
        )
        folder = OwnedFolder(self.root / table, f"v{next_version:08d}")
        df.write.parquet(str(folder))
        self._own_versions[table].append(folder)
        return folder.name, self.spark.read.schema(df.schema).parquet(str(folder))

    def _commit(
        self, table: str, folder: str, commit: _Commit, batch_id: int | None
    ) -> None:
        if batch_id is None and (previous_commit := self._latest_commit(table)):
            batch_id = previous_commit.batch_id
        (self.root / table / folder / _COMMIT_FILE).create_text(
            json.dumps(vars(commit) | {"batch_id": batch_id})
        )
        active_folders = {*commit.folders, *commit.patches}
        superseded = [
            version
            for version in reversed(self._own_versions[table])
            if version.name not in active_folders
        ]
        for version in superseded[self._kept_versions :]:
            version.remove()
            self._own_versions[table].remove(version)

    def _rows_of(self, table: str, commit: _Commit) -> DataFrame:
        base_df = self._scan(table, commit, commit.folders)
        if not commit.patches:
            return base_df
        unpatched_df = merge.find_new_rows(
            self._scan(table, commit, commit.patches), base_df, commit.key
        )
        return unpatched_df.unionByName(self._patched_rows(table, commit))

    def _patched_rows(self, table: str, commit: _Commit) -> DataFrame:
        """Return the latest patch row for each key. Relies on folder names sorting in write order."""
        patches_df = self._scan(table, commit, commit.patches).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        return merge.first_per_key(patches_df, commit.key, [F.desc("_file")]).drop(
            "_file"
        )

    def _scan(self, table: str, commit: _Commit, folders: list[str]) -> DataFrame:
        paths = [str(self.root / table / name) for name in folders]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _versions(self, table: str) -> list[str]:
        return [
            name
            for name in (self.root / table).child_names()
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _latest_commit(self, table: str) -> _Commit | None:
        for version in reversed(self._versions(table)):
            commit_file = self.root / table / version / _COMMIT_FILE
            if commit_file.exists():
                return _Commit(**json.loads(commit_file.read_text()))
        return None

    def _required_commit(self, table: str) -> _Commit:
        commit = self._latest_commit(table)
        if commit is None:
            raise FileNotFoundError(f"No table {table} in {self.root}")
        return commit
