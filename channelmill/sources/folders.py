"""A rename-based commit protocol for plain data directories that any tool can read.

A standard Spark overwrite deletes the old data before writing the new data, and an interrupted append
leaves partial output. To avoid this, new files are first written in full to a staging directory::

    comments/part-*.parquet
    _work/comments/staged-<id>/          in-progress or uncommitted writes
    _work/comments/versions/<n>.json     commit log entry for version n
    _work/comments/retired/<n>/          data replaced by version n

Opening the directory completes any interrupted commit. No data is ever deleted.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from channelmill.sources.filesystem import Location, TempFolder

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the directory after this job opened it. The job is safe to retry."""


class StagedFolder:
    """A directory updated by appending or swapping in staged files. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Location(spark, path).uri
        self._work = "/_work/".join(self.path.rsplit("/", 1))
        latest_commit = Location(spark, f"{self._work}/versions").last_name("*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        if latest_commit:
            self._complete(
                **json.loads(
                    Location(
                        spark, f"{self._work}/versions/{latest_commit}"
                    ).read_text()
                )
            )

    def stage(self) -> TempFolder:
        """Return a new staging directory that is not visible to readers."""
        return TempFolder(self.spark, self._work, "staged")

    def add(self, staged: TempFolder) -> None:
        """Append the staged files by moving them into this directory."""
        self._claim(staged=staged.name, swapped=None)
        self._complete(staged.name, None)
        staged.remove()

    def swap(self, staged: TempFolder, subdirs: Sequence[str] = ("",)) -> None:
        """Fully replace this directory, or each of the given subdirectories, with its staged version."""
        for subdir in subdirs:
            Location(self.spark, f"{staged.path}/{subdir}").make_folder()
        self._claim(staged=staged.name, swapped=subdirs)
        for subdir in subdirs:
            if (old_dir := Location(self.spark, f"{self.path}/{subdir}")).exists():
                old_dir.move_to(f"{self._work}/retired/{self.version:08d}/{subdir}")
            self._complete(staged.name, [subdir])
        staged.remove()

    def retired_paths(self) -> list[str]:
        """Return the paths of replaced data that is no longer read. Cleanup is left to the owner's retention policy."""
        return [
            f"{self._work}/retired/{name}"
            for name in Location(self.spark, f"{self._work}/retired").names()
        ]

    def _claim(self, **commit_info) -> None:
        commit_file = Location(
            self.spark, f"{self._work}/versions/{self.version + 1:08d}.json"
        )
        if not commit_file.publish_text(json.dumps(commit_info)):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version} was read."
            )
        self.version += 1
        log.info("Committed version %d of %s", self.version, self.path)

    def _complete(self, staged: str, swapped: Sequence[str] | None) -> None:
        """Move staged data into place unless its target exists. A swap that never retired the old data is a no-op."""
        staging_dir = Location(self.spark, f"{self._work}/{staged}")
        if not staging_dir.exists():
            return
        for relative_path in (
            staging_dir.visible_files() if swapped is None else swapped
        ):
            if not Location(self.spark, f"{self.path}/{relative_path}").exists():
                Location(self.spark, f"{staging_dir.uri}/{relative_path}").move_to(
                    f"{self.path}/{relative_path}"
                )
