"""Track which writes to a table's folder are committed.

Files appear one at a time while Spark commits them. To make writes atomic, each is a numbered *revision* in
its own folders, and becomes visible only once an empty marker file records it as finished.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chicane.sources.folders import Folder

REVISION_COLUMN = "revision"
_BEGUN = "begun"
_FINISHED = "finished"
_SNAPSHOT = "snapshot"


def revision_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class Revisions:
    """The commit log of the table at ``path``, stored as marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self._markers = Folder(spark, f"{path}/_revisions")

    def live(self) -> list[int]:
        """Return the committed revisions in order, starting from the latest snapshot if there is one."""
        markers = self._marks()
        latest_snapshot = max(
            (revision for revision, state in markers if state == _SNAPSHOT), default=0
        )
        return sorted(
            revision
            for revision, state in markers
            if state != _BEGUN and revision >= latest_snapshot
        )

    @contextmanager
    def writing(self, snapshot: bool = False) -> Iterator[int]:
        """Reserve a revision and commit it if the block succeeds. A snapshot supersedes all earlier revisions."""
        revision = max((revision for revision, _ in self._marks()), default=0) + 1
        self._markers.mark(f"{revision}.{_BEGUN}")
        yield revision
        self._markers.mark(f"{revision}.{_SNAPSHOT if snapshot else _FINISHED}")

    def _marks(self) -> list[tuple[int, str]]:
        return [
            (int(revision), state)
            for revision, state in (name.split(".") for name in self._markers.names())
        ]
