"""Scratch space for operators whose intermediate results are about as large as the corpus."""

from typing import Self

from channelmill.sources.scratch import Scratch

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A ``Scratch`` context that deletes each step's shuffle files as soon as its table is written.

    Otherwise Spark keeps them until the next garbage collection, and shuffle files from all steps
    accumulate on executor disks. Recovery does not need them because it reads the written table.
    """

    def __enter__(self) -> Self:
        self._setting_before = self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, self._setting_before)
        super().__exit__(*exc_info)
