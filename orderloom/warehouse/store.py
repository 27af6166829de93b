"""A merge-on-read Parquet table whose upsert cost scales with batch size, not table size."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.dedup import keep_first
from orderloom.operators.skew import skew_join
from orderloom.warehouse.commits import CommitLog

# A partition is compacted once its ratio of change rows to snapshot rows reaches this value.
_COMPACTION_CHANGE_RATIO = 0.25
# An upsert compacts one eligible partition, and more within this multiple of its own row count.
_REWRITE_FACTOR = 10
# Every commit's metadata lists the partitions, so their default count is capped at this value.
_DEFAULT_PARTITIONS = 1024

_WriteKind = Literal["initial", "merged", "changes"]


@dataclass
class _DataFolder:
    """A folder of rows written together, with its live row count per partition."""

    path: str
    kind: _WriteKind
    rows: dict[str, int]


@dataclass
class _TableState:
    """Table metadata. ``folded`` holds the commit number that last rewrote each partition."""

    schema: dict
    folded: list[int]
    folders: list[_DataFolder]

    def of_kind(self, *kinds: _WriteKind) -> list[_DataFolder]:
        return [folder for folder in self.folders if folder.kind in kinds]

    def rows_by_partition(self, *kinds: _WriteKind) -> Counter:
        row_counts = Counter()
        for folder in self.of_kind(*kinds):
            row_counts.update(folder.rows)
        return row_counts


class KeyedTable:
    """A table that supports upserts by key, stored as a snapshot plus subsequent changes.

    An upsert writes only its own rows, which are merged with the snapshot on read. The snapshot is
    hash-partitioned by key, and a partition is compacted only when its changes are large relative
    to its size. Once there are more than ``most_changes`` change folders, small ones are combined.

    Args:
        keys: The columns that identify a row, compared with null-safe equality.
        precedence: The ordering that selects among upserted versions of a key. If empty or tied,
            the last write wins.
        present: A key whose selected version fails this condition is treated as deleted.
        partitions: The partition count of a new table; defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        present: Column | None = None,
        partitions: int | None = None,
        most_changes: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.log = CommitLog(spark, path)
        self._keys = keys
        self._precedence = precedence
        self._present = F.lit(True) if present is None else present
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._partitions = partitions or min(shuffle_partitions, _DEFAULT_PARTITIONS)
        self._most_changes = most_changes

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.log.latest() is not None

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Duplicate keys remain until an upsert replaces them."""
        self._create(df, "initial", label)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, which must have unique keys, creating the table if needed."""
        if not self.exists():
            self._create(df, "merged", label)
            return
        state = self._state()
        with self.log.commit(label) as commit:
            with_metadata = self._stamped(
                df, "merged", len(state.folded), commit.number
            )
            changes = self._write_changes(with_metadata, f"{commit.name}/changes")
            state.folders.append(changes)
            commit.state = asdict(state)
        to_compact = _select_partitions_to_compact(
            state, _REWRITE_FACTOR * sum(changes.rows.values())
        )
        if to_compact or len(state.of_kind("changes")) > self._most_changes:
            self._tidy(state, to_compact, label)

    def compact(self) -> None:
        """Compact all changes into their snapshot partitions to speed up reads."""
        state = self._state()
        self._tidy(state, state.rows_by_partition("changes"), self.log.current().label)

    def read(self) -> DataFrame:
        """Read the current version of the table; later writes do not affect the DataFrame."""
        current = self._current(self._state()).filter(self._present)
        return current.drop("_kind", "_partition", "_commit")

    def live_folders(self) -> list[str]:
        """Return the folders referenced by the current version of the table."""
        return [f"{self.path}/{folder.path}" for folder in self._state().folders]

    def expired_paths(self) -> list[str]:
        """Return the folders and log files a retention job may delete once readers are done."""
        _, *old_commits = self.log.history()
        old_folders = {
            f"{self.path}/{folder['path']}"
            for commit in old_commits
            for folder in commit.state["folders"]
        }
        log_files = [
            file for commit in old_commits for file in self.log.files_of(commit)
        ]
        return sorted(old_folders - set(self.live_folders())) + log_files

    def _state(self) -> _TableState:
        state = self.log.current().state
        folders = [_DataFolder(**folder) for folder in state["folders"]]
        return _TableState(state["schema"], state["folded"], folders)

    def _current(
        self, state: _TableState, change_filter: Column | str = "true"
    ) -> DataFrame:
        """Merge pending changes with the snapshot, scanning each snapshot file only once.

        A file's rows are either anti-joined against the changes or ranked with them by precedence.
        """
        if not state.of_kind("changes"):
            return self._scan(state, state.folders)
        changes = self._unfolded(state, state.of_kind("changes")).filter(change_filter)
        base_folders = state.of_kind("initial", "merged")
        candidates = changes
        if self._precedence:
            base_folders = state.of_kind("initial")
            candidates = changes.unionByName(self._scan(state, state.of_kind("merged")))
        deduplicated = keep_first(
            candidates, self._keys, [*self._precedence, F.desc("_commit")]
        )
        snapshot = self._scan(state, base_folders)
        changed_keys = changes.select(*self._keys)
        unchanged = skew_join(
            snapshot, changed_keys, self._keys, "left_anti", nulls_match=True
        )
        return unchanged.unionByName(deduplicated)

    def _unfolded(
        self, state: _TableState, change_folders: list[_DataFolder]
    ) -> DataFrame:
        last_rewrite = F.from_json(F.lit(str(state.folded)), "array<bigint>")[
            F.col("_partition")
        ]
        return self._scan(state, change_folders).filter(F.col("_commit") > last_rewrite)

    def _scan(self, state: _TableState, folders: list[_DataFolder]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state.schema))
        df = reader.parquet(*(f"{self.path}/{folder.path}" for folder in folders))
        return df if folders else df.limit(0)

    def _stamped(
        self, df: DataFrame, kind: _WriteKind, num_partitions: int, commit_number: int
    ) -> DataFrame:
        partition = F.pmod(F.xxhash64(*self._keys), num_partitions).cast("int")
        return df.withColumns(
            {
                "_kind": F.lit(kind),
                "_partition": partition,
                "_commit": F.lit(commit_number).cast("bigint"),
            }
        )

    def _create(self, df: DataFrame, kind: _WriteKind, label: str) -> None:
        with self.log.commit(label) as commit:
            with_metadata = self._stamped(df, kind, self._partitions, commit.number)
            folders = self._write_snapshot(with_metadata, commit.name)
            last_rewrites = [commit.number] * self._partitions
            commit.state = asdict(
                _TableState(with_metadata.schema.jsonValue(), last_rewrites, folders)
            )

    def _tidy(
        self, state: _TableState, partitions: Collection[str], last_label: str
    ) -> None:
        # Reuse the last label so that a replayed batch is still detected after its marker expires.
        with self.log.commit(last_label) as commit:
            self._rewrite(state, partitions, commit.name, commit.number)
            if len(state.of_kind("changes")) > self._most_changes:
                self._combine_changes(state, f"{commit.name}/changes")
            commit.state = asdict(state)

    def _rewrite(
        self,
        state: _TableState,
        partitions: Collection[str],
        commit_name: str,
        commit_number: int,
    ) -> None:
        """Write new snapshots of the given partitions with their pending changes applied."""
        affected = [
            folder
            for folder in state.folders
            if not folder.rows.keys().isdisjoint(partitions)
        ]
        if affected:
            in_partitions = F.col("_partition").isin([*map(int, partitions)])
            df = self._current(
                _TableState(state.schema, state.folded, affected), in_partitions
            )
            # With a precedence, keep tombstones so they override older versions that arrive late.
            df = df if self._precedence else df.filter(self._present)
            state.folders += self._write_snapshot(df, commit_name)
        for partition in partitions:
            state.folded[int(partition)] = commit_number
        for folder in affected:
            folder.rows = {
                part: n for part, n in folder.rows.items() if part not in partitions
            }
        state.folders = [folder for folder in state.folders if folder.rows]

    def _combine_changes(self, state: _TableState, path: str) -> None:
        """Combine the newest change folders, stopping at one larger than all newer ones in total."""
        small_folders, row_count = [], 0
        for folder in reversed(state.of_kind("changes")):
            if len(small_folders) >= 2 and sum(folder.rows.values()) > row_count:
                break
            small_folders.append(folder)
            row_count += sum(folder.rows.values())
        combined = self._write_changes(self._unfolded(state, small_folders), path)
        state.folders = [
            *(folder for folder in state.folders if folder not in small_folders),
            combined,
        ]

    def _write_changes(self, df: DataFrame, path: str) -> _DataFolder:
        df.sortWithinPartitions("_partition").write.parquet(f"{self.path}/{path}")
        return _DataFolder(
            path, "changes", {str(part): n for part, _, n in self._count_rows(path)}
        )

    def _write_snapshot(self, df: DataFrame, commit_name: str) -> list[_DataFolder]:
        path = f"{commit_name}/snapshot"
        partition_key = F.concat_ws("-", "_partition", "_kind")
        rebalanced = df.withColumn("table_part", partition_key).hint(
            "rebalance", "table_part"
        )
        # Sort by key so that a key range filter can skip most of each file.
        sorted_df = rebalanced.sortWithinPartitions("table_part", *self._keys)
        sorted_df.write.parquet(f"{self.path}/{path}", partitionBy="table_part")
        return [
            _DataFolder(
                f"{path}/table_part={partition}-{kind}", kind, {str(partition): count}
            )
            for partition, kind, count in self._count_rows(path)
        ]

    def _count_rows(self, path: str) -> list[tuple[int, _WriteKind, int]]:
        """Count rows by partition and kind, collecting at most two rows per table partition."""
        df = self.spark.read.schema("_partition int, _kind string").parquet(
            f"{self.path}/{path}"
        )
        return sorted(df.groupBy("_partition", "_kind").count().collect())


def _select_partitions_to_compact(state: _TableState, row_budget: int) -> set[str]:
    """Select eligible partitions, highest change ratio first, until the row budget runs out."""
    snapshot_counts = state.rows_by_partition("initial", "merged")
    change_counts = state.rows_by_partition("changes")
    selected = set()
    for partition in sorted(
        change_counts, key=lambda part: snapshot_counts[part] / change_counts[part]
    ):
        row_budget -= snapshot_counts[partition] + change_counts[partition]
        if (
            change_counts[partition]
            < _COMPACTION_CHANGE_RATIO * snapshot_counts[partition]
            or selected
            and row_budget < 0
        ):
            break
        selected.add(partition)
    return selected
