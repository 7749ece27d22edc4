"""The commit log that tracks which folders make up a stored table, and its atomic commit protocol.

Each write puts its files in its own folder, then records that folder in ``.log/<version>``. The entry is created
under a temporary name and renamed into place, which only one writer can do per version. Partial writes are therefore
never visible, and when two writers start from the same version, the second to commit detects the conflict.
"""

from __future__ import annotations

import re
import uuid
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote

from gaugespark.sources.folders import Folder

_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})(-[0-9a-f]+)?\.(?P<kind>rows|snapshot)\.(?P<label>[^/]*)"
)


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one read it. The failed write had no effect."""


class Commit(NamedTuple):
    """The data folder for version ``number``. A snapshot replaces all earlier commits from version ``since`` onward."""

    number: int
    since: int
    name: str

    @classmethod
    def of_rows(cls, version: int, label: str | None) -> Commit:
        return cls(
            version,
            version,
            f"{version:08d}-{uuid.uuid4().hex[:12]}{_build_folder_suffix(label)}",
        )

    @classmethod
    def of_snapshot(cls, version: int, start_version: int) -> Commit:
        return cls(
            version,
            start_version,
            f"{version:08d}-{uuid.uuid4().hex[:12]}.snapshot.{start_version}",
        )


class CommitHistory(NamedTuple):
    """A table's commits at a point in time, oldest first."""

    writes: list[Commit]

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        return self.writes[-1].number if self.writes else 0

    def has(self, label: str) -> bool:
        """Return whether the history contains a commit with this label."""
        return any(
            commit.name.partition(".")[2] == _build_folder_suffix(label)[1:]
            for commit in self.writes
        )

    def live(self, version: int | None = None) -> list[Commit]:
        """Return the commits needed to read the latest or an earlier ``version``."""
        live_commits = []
        max_version = self.version if version is None else version
        for commit in reversed(self.writes):
            if commit.number <= max_version:
                live_commits.append(commit)
                max_version = commit.since - 1
        return live_commits[::-1]


class CommitLog:
    """The commit log of the table stored in a folder."""

    def __init__(self, table_folder: Folder) -> None:
        self._table = table_folder
        self._entries = table_folder / ".log"

    def history(self) -> CommitHistory:
        """Read the current commit history."""
        logged_folders = (
            entry.partition("/")[2] for entry in self._entries.find("????????/*")
        )
        # Tables that predate the log have no attempt ID in their folder names, and mark completed writes with _SUCCESS.
        legacy_markers = self._table.find("????????.*/_SUCCESS")
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.match, [*legacy_markers, *logged_folders])
        )
        return CommitHistory(
            [
                Commit(int(match["number"]), _parse_start_version(match), match[0])
                for match in matches
            ]
        )

    def commit(self, commit: Commit) -> None:
        """Commit a fully written folder as the next version, or raise :class:`ConcurrentWriteError` if that is taken."""
        temp_entry = self._entries / f"draft-{uuid.uuid4().hex}"
        entry = self._entries / f"{commit.number:08d}"
        temp_entry.mark(commit.name)
        with suppress(FileExistsError):
            temp_entry.publish_as(entry)
        # In a race, the losing rename does not fail but moves its folder inside the winner's entry.
        if entry.find("[0-9]*") != [commit.name]:
            raise ConcurrentWriteError(
                f"another writer has made version {commit.number} of {self._table}"
            )


def _build_folder_suffix(label: str | None) -> str:
    return ".rows." + quote(label or "", safe="").replace("%", "+")


def _parse_start_version(name: re.Match) -> int:
    return int(name["number"] if name["kind"] == "rows" else name["label"] or 0)
