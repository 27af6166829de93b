"""Atomic writes to plain Parquet folders.

Each write uses its own folders and becomes visible only once its empty commit marker exists.
Nothing is renamed, overwritten or deleted, so an interrupted job leaves the table unchanged, even
on object stores. Concurrent writers to a table are not supported.

No operation scans the full commit history. Markers are stored in a tree with at most 100 entries
per folder, and the latest commit's metadata contains everything a reader needs.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import chain
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.workspace import (
    create_file,
    create_marker,
    exists,
    list_names,
    read_file,
)

_TREE_DEPTH = 4


@dataclass
class Commit:
    """Metadata for one commit. Names sort in commit order.

    ``abandoned`` lists earlier attempts that never committed; ``state`` is table-specific metadata.
    ``merged`` maps each append-only subfolder to the commit that compacted all its earlier rows.
    """

    name: str
    label: str
    abandoned: list[str]
    state: dict = field(default_factory=dict)
    merged: dict[str, str] = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The commit's zero-based sequence number."""
        return int(self.name.split("-")[0])


class CommitLog:
    """The log of committed writes to the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the log is empty."""
        return next(self.history(), None)

    def current(self) -> Commit:
        """Return the latest commit, raising ``FileNotFoundError`` if the log is empty."""
        if latest := self.latest():
            return latest
        raise FileNotFoundError(f"No table has been written at {self.path}.")

    def history(self) -> Iterator[Commit]:
        """Lazily yield completed commits, newest first."""
        for name in self._names_under(f"{self.path}/_commits", _TREE_DEPTH):
            yield Commit(**json.loads(read_file(self.spark, self._note(name))))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has committed, so that a retry can be skipped."""
        attempts = list_names(self.spark, self._label_folder(label))
        return any(exists(self.spark, self._marker(name)) for name in attempts)

    @contextmanager
    def commit(self, label: str = "") -> Iterator[Commit]:
        """Yield a commit with a unique name to write under, and publish it if the block succeeds."""
        latest = self.latest()
        sequence_number = f"{latest.number + 1 if latest else 0:010d}"
        attempts_dir = f"{self.path}/_attempts/{sequence_number}"
        abandoned = [
            *(latest.abandoned if latest else ()),
            *list_names(self.spark, attempts_dir),
        ]
        commit = Commit(f"{sequence_number}-{uuid.uuid4().hex[:12]}", label, abandoned)
        commit.merged.update(latest.merged if latest else {})
        for pointer in self._pointers(commit):
            create_file(self.spark, pointer, b"")
        yield commit
        create_file(
            self.spark, self._note(commit.name), json.dumps(asdict(commit)).encode()
        )
        create_marker(self.spark, self._marker(commit.name))

    def read_appended(
        self, folder: str, schema: str, part: Column | None = None
    ) -> DataFrame:
        """Read the committed rows from the ``commit=<name>`` partitions under ``folder``.

        Tables that compact their writes must pass ``part``, each row's key in `Commit.merged`.
        """
        latest = self.current()
        df = self.spark.read.schema(f"{schema}, commit string").parquet(folder)
        commit_name = F.col("commit")
        if latest.merged:
            compaction_commits = F.create_map(
                *map(F.lit, chain(*latest.merged.items()))
            )
            df = df.filter(
                commit_name >= F.coalesce(compaction_commits[part], F.lit(""))
            )
        return df.filter(
            (commit_name <= latest.name) & ~commit_name.isin(latest.abandoned)
        ).drop("commit")

    def appended_folders(self, part: str) -> dict[str, bool]:
        """Map the folder of each past write under ``part`` to whether it is still active."""
        latest = self.current()
        folder = f"{self.path}/{part}"
        first_active_commit = latest.merged.get(part, "")
        names = [
            name.removeprefix("commit=") for name in list_names(self.spark, folder)
        ]
        return {
            f"{folder}/commit={name}": name >= first_active_commit
            and name not in latest.abandoned
            for name in names
            if name[0].isdigit() and (name <= latest.name or name in latest.abandoned)
        }

    def expired_folders(self, parts: Iterable[str]) -> list[str]:
        """List the folders under ``parts`` that were superseded by compaction or never committed."""
        folders = chain.from_iterable(
            self.appended_folders(part).items() for part in parts
        )
        return [folder for folder, is_active in folders if not is_active]

    def files_of(self, commit: Commit) -> list[str]:
        """Return the paths of a commit's marker, metadata and pointer files."""
        return [
            self._marker(commit.name),
            self._note(commit.name),
            *self._pointers(commit),
        ]

    def _names_under(self, folder: str, depth: int) -> Iterator[str]:
        for name in reversed(list_names(self.spark, folder)):
            yield from (
                self._names_under(f"{folder}/{name}", depth - 1) if depth else [name]
            )

    def _marker(self, name: str) -> str:
        prefix_dirs = (name[2 * level : 2 * level + 2] for level in range(_TREE_DEPTH))
        return "/".join([self.path, "_commits", *prefix_dirs, name])

    def _note(self, name: str) -> str:
        return f"{self.path}/_notes/{name}.json"

    def _label_folder(self, label: str) -> str:
        return f"{self.path}/_labels/label-{quote(label, safe='')}"

    def _pointers(self, commit: Commit) -> list[str]:
        """Return the paths of the pointer files that index a commit by sequence number and label."""
        folders = [f"{self.path}/_attempts/{commit.number:010d}"]
        if commit.label:
            folders.append(self._label_folder(commit.label))
        return [f"{folder}/{commit.name}" for folder in folders]
