"""Atomic commits of staged files to a table directory, with optimistic concurrency control.

1. New files are written once, in their final layout, under ``_staged``, which readers ignore. A manifest next to
   them lists the table entries they replace.
2. The table's single *token* file is renamed after the staging directory, which commits the change. The rename
   fails if another writer has renamed the token since the transaction began. A killed writer leaves no stale lock.
3. The replaced entries are archived under ``_replaced``, and the staged files are moved into the table.

A crash before step 2 leaves the table unchanged. After step 2, ``TableCommitter.places`` tells readers where the
table's files are, and the next writer recovers by completing step 3 first.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from duskline.folders import Folder, OwnedFolder

_TOKEN_PREFIX = "_token-"
_STAGING_DIR = "_staged"
_REPLACED_DIR = "_replaced"
_MANIFEST_FILE = "_replaces"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the table first. Nothing was written, so the job is safe to retry."""


class TableCommitter:
    """Commits staged changes to a single table directory."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self._token: str | None = None

    def places(self) -> list[tuple[Folder, set[str]]]:
        """Return ``(folder, entries)`` for the table directory and any unfinished commit's staging directory."""
        published_entries = set(self.folder.names())
        commit_id = self._last_change(published_entries)
        if (replaced_entries := self._still_to_replace(commit_id)) is None:
            return [(self.folder, published_entries)]
        staging = self._staged(commit_id)
        return [
            (self.folder, published_entries - replaced_entries),
            (staging, set(staging.names())),
        ]

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Open an optimistic read-modify-write transaction. Commits based on stale table state are rejected."""
        if self._token:
            yield
            return
        if self._last_change(self.folder.names()) is None:
            self.folder.write_text(f"{_TOKEN_PREFIX}first", "")
        commit_id = self._last_change(self.folder.names())
        self._complete(commit_id)
        self._token = _TOKEN_PREFIX + commit_id
        try:
            yield
        finally:
            self._token = None

    def new_staging(self) -> OwnedFolder:
        """Return an empty staging directory to hold the subdirectories of one commit."""
        return OwnedFolder(self.spark, self.folder.child(_STAGING_DIR), "change")

    def publish(self, staging: OwnedFolder, replaced_entries: Collection[str]) -> None:
        """Commit the staged files in place of ``replaced_entries``. Must be called inside ``turn``."""
        staging.write_text(_MANIFEST_FILE, json.dumps(sorted(replaced_entries)))
        try:
            self.folder.move(
                self._token, self.folder.child(_TOKEN_PREFIX + staging.name)
            )
        except OSError as error:
            staging.remove()
            raise ConcurrentWriteError(
                f"Another job changed {self.folder.path} while this one ran"
            ) from error
        self._token = _TOKEN_PREFIX + staging.name
        self._complete(staging.name)
        staging.remove()

    def _complete(self, commit_id: str) -> None:
        if (replaced_entries := self._still_to_replace(commit_id)) is None:
            return
        for entry in replaced_entries:
            self.folder.move(
                entry, self.folder.child(f"{_REPLACED_DIR}/{commit_id}/{entry}")
            )
        staging = self._staged(commit_id)
        for subfolder in sorted(set(staging.names()) - {_MANIFEST_FILE, "_SUCCESS"}):
            self._move_in(staging, subfolder)
        staging.write_text(_MANIFEST_FILE, "")

    def _move_in(self, staging: Folder, subfolder: str) -> None:
        files = (f"{subfolder}/{name}" for name in staging.names(subfolder))
        for entry in files if self.folder.exists(subfolder) else [subfolder]:
            staging.move(entry, self.folder.child(entry))

    def _still_to_replace(self, commit_id: str | None) -> set[str] | None:
        """Return the entries the commit has yet to replace, or None if the commit is complete."""
        manifest = (
            self._staged(commit_id).read_text(_MANIFEST_FILE) if commit_id else ""
        )
        return (
            set(json.loads(manifest))
            - set(self.folder.names(f"{_REPLACED_DIR}/{commit_id}"))
            if manifest
            else None
        )

    def _staged(self, commit_id: str) -> Folder:
        return Folder(self.spark, self.folder.child(f"{_STAGING_DIR}/{commit_id}"))

    @staticmethod
    def _last_change(entries: Collection[str]) -> str | None:
        return min(
            (
                name.removeprefix(_TOKEN_PREFIX)
                for name in entries
                if name.startswith(_TOKEN_PREFIX)
            ),
            default=None,
        )
