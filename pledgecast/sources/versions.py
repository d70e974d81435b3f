"""Atomic folder versioning: data is written to new subfolders and tracked in a commit log.

Each version is a small, numbered manifest of its active parts. A job that fails before committing
leaves the previous version readable and can be retried. Nothing is deleted here;
``superseded_paths`` lists what is safe to clean up. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from pledgecast.sources import folders

_LOG_FOLDER = "_versions"
_NUMBER_WIDTH = 10

# Glob that matches any part name by its version prefix.
PART_PATTERN = f"v{'[0-9]' * _NUMBER_WIDTH}-*"


@dataclass(frozen=True)
class Part:
    """A data subfolder. Tables record its ``schema``, compaction ``level`` and bucket count."""

    name: str
    schema: dict | None = None
    level: int = 0
    n_buckets: int = 0


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder after ``n_commits`` commits: its active ``parts``, oldest first."""

    folder: str
    n_commits: int = 0
    parts: Sequence[Part] = ()

    @property
    def paths(self) -> list[str]:
        """The paths of the active parts."""
        return [self.path_of(part.name) for part in self.parts]

    def path_of(self, name: str) -> str:
        """Return the path of the named part, which may not exist yet."""
        return f"{self.folder}/{name}"

    def new_name(self) -> str:
        """Generate a unique part name for the next version."""
        return f"v{self.n_commits:0{_NUMBER_WIDTH}}-{uuid4().hex[:8]}"

    def attempts_at(self, spark: SparkSession, number: int) -> list[str]:
        """List the paths of all parts for a version number, including uncommitted ones."""
        names = folders.child_names(spark, self.folder, f"v{number:0{_NUMBER_WIDTH}}-*")
        return list(map(self.path_of, names))

    def commit(self, spark: SparkSession, parts: Sequence[Part]) -> "Version":
        """Commit ``parts`` as the folder's next version. They must already be fully written."""
        manifest = json.dumps([asdict(part) for part in parts])
        folders.write_text(
            spark, _log_entry_path(self.folder, self.n_commits), manifest
        )
        return Version(self.folder, self.n_commits + 1, parts)


def get_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest version, using binary search to avoid listing a long commit log."""
    folder = folder.rstrip("/")

    def is_missing(number: int) -> bool:
        return not folders.exists(spark, _log_entry_path(folder, number))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    n_commits = bisect_left(
        range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
    )
    if not n_commits:
        return Version(folder)
    manifest = json.loads(
        folders.read_text(spark, _log_entry_path(folder, n_commits - 1))
    )
    return Version(folder, n_commits, [Part(**part) for part in manifest])


def superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of superseded and orphaned parts, excluding possible in-progress writes."""
    version = get_latest_version(spark, folder)
    names = set(folders.child_names(spark, folder, PART_PATTERN))
    inactive = sorted(names - {part.name for part in version.parts})
    obsolete = (
        name
        for name in inactive
        if int(name[1 : 1 + _NUMBER_WIDTH]) < version.n_commits
    )
    return list(map(version.path_of, obsolete))


def _log_entry_path(folder: str, number: int) -> str:
    return f"{folder}/{_LOG_FOLDER}/{number:0{_NUMBER_WIDTH}}.json"
