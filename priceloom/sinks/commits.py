"""A commit log that provides optimistic concurrency control for jobs sharing only a directory.

A writer reads the latest commit, stages its change in a hidden directory and renames it to the next
commit number. Only one writer can claim a number; the others read the winning commit and retry.
There are no locks, so a failed job blocks no other writer. Readers never see staged files.
"""

import json
from bisect import bisect_left
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import SparkSession

from priceloom.workspace import HadoopFileSystem


class Commit(NamedTuple):
    """A log entry. ``note`` is metadata for readers and later writers; commit 0 is an empty log."""

    number: int
    note: dict


class CommitLog:
    """A directory of numbered commits. Requires a file system with atomic directory renames."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = HadoopFileSystem(spark)

    def path(self, number: int) -> str:
        """Return the commit's directory, which contains the files staged for it."""
        return f"{self.folder}/commit={number}"

    def read(self, number: int) -> Commit:
        """Read a commit by number, raising ``LookupError`` if it does not exist."""
        metadata_json = (
            self._files.read_text(f"{self.path(number)}/_note") if number else "{}"
        )
        if not metadata_json:
            raise LookupError(f"{self.folder} has no commit {number}")
        return Commit(number, json.loads(metadata_json))

    def latest(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(self.path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return self.read(
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def draft(self) -> AbstractContextManager[str]:
        """Return a context manager for a staging directory that is deleted unless published."""
        return self._files.draft_folder(self.folder)

    def publish(self, staging_dir: str, commit: Commit) -> bool:
        """Publish ``staging_dir`` as ``commit``; return False if another job claimed its number."""
        self._files.write_text(f"{staging_dir}/_note", json.dumps(commit.note))
        try:
            self._files.rename(staging_dir, self.path(commit.number))
        except FileExistsError:
            if not self._files.exists(self.path(commit.number)):
                raise
            return False
        return True
