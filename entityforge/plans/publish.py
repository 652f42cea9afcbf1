"""Publishing the folders of a run together, in place of those of the run before.

A run writes its folders to ``<folder>/_staging/<run>``. Once all are complete, one rename to
``<folder>/_ready/<run>`` decides that they will be published. From there each is moved to its
final name, after the folder that had this name has been moved to ``<folder>/_replaced/<run>``.

- A run that fails or stops before that rename leaves the published folders as they were.
- The run after one that stopped later finishes its moves first, so the folders are always those of whole runs.

Replaced folders are kept, since jobs may still read them; nothing that an earlier run made is
removed. :func:`restore` brings back those that the last run replaced. One run at a time may write to a folder. The file system has to rename folders
atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import os
import time
import uuid
from types import TracebackType

from pyspark.sql import SparkSession

from entityforge.errors import DefinitionError

STAGING, READY, REPLACED = "_staging", "_ready", "_replaced"


class _FileSystem:
    """The few Hadoop file-system calls that publishing needs."""

    def __init__(self, spark: SparkSession, some_path: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(some_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def names(self, path: str) -> list[str]:
        """What a folder holds, in order; nothing if it isn't there."""
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path))) if self.exists(path) else []

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        # A folder that is moved to one that exists would end up inside it.
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


class Publication:
    """The folders that one run publishes under ``folder``, all or none of them.

    Use it as a context: folders written to :meth:`path` are published at its end, or removed if it fails.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        # Runs sort by the time they began, so the last one is known by its name.
        self._run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        self._files = _FileSystem(spark, folder)

    def path(self, name: str) -> str:
        """Where to write the folder ``name`` for now."""
        return os.path.join(self.folder, STAGING, self._run, name)

    def final(self, name: str) -> str:
        """Where it will be."""
        return os.path.join(self.folder, name)

    def __enter__(self) -> Publication:
        for run in self._files.names(os.path.join(self.folder, READY)):
            self._publish(run)
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        staged, ready = (os.path.join(self.folder, part, self._run) for part in (STAGING, READY))
        if not self._files.exists(staged):
            return
        if kind is not None:
            self._files.delete(staged)
            return
        self._files.move(staged, ready)
        self._publish(self._run)
        self._files.delete(ready)

    def restore(self) -> list[str]:
        """Publish the folders again that the last run replaced, and return their names.

        As in any run, one rename decides, and the folders that they replace are kept.
        """
        replaced = os.path.join(self.folder, REPLACED)
        runs = self._files.names(replaced)
        if not runs:
            raise DefinitionError(f"no folder in {self.folder} has been replaced")
        ready = os.path.join(self.folder, READY, self._run)
        names = self._files.names(os.path.join(replaced, runs[-1]))
        self._files.move(os.path.join(replaced, runs[-1]), ready)
        self._publish(self._run)
        self._files.delete(ready)
        return names

    def _publish(self, run: str) -> None:
        """Move the folders of a complete run to their final names; it can be repeated at any point."""
        ready = os.path.join(self.folder, READY, run)
        for name in self._files.names(ready):
            if self._files.exists(self.final(name)):
                self._files.move(self.final(name), os.path.join(self.folder, REPLACED, run, name))
            self._files.move(os.path.join(ready, name), self.final(name))


def restore(spark: SparkSession, folder: str) -> list[str]:
    """Bring back the folders under ``folder`` that were replaced last, all those of one run, and return their names.

    Folders that replaced none stay. Restoring again brings back what the
    first restoration replaced.
    """
    with Publication(spark, folder) as publication:
        return publication.restore()
