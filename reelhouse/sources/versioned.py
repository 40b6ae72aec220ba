"""Tables published as whole versions, for loads that must be all or nothing.

Parquet tables cannot be updated in place, so a load writes the finished
table into a new version folder next to the old ones and marks it complete
only after every file is written. Readers take the newest complete version,
so they see one whole version at any moment; a failed or stopped write leaves
an unmarked folder that no reader picks and no later version number reuses.
Dropping a table publishes an empty tombstone version instead of deleting
anything that another run wrote. One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources import files
from reelhouse.sources.tables import conform, empty, read_declared

COMPLETE = "_PUBLISHED"
DROPPED = "_DROPPED"
# Markers whose names start like this pass on to every later version.
CARRIED = "_EPOCH_"
_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    complete: bool
    dropped: bool


class VersionedTable:
    """A folder of numbered table versions; ``initial`` is read while none is published."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, initial: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial = initial

    def versions(self) -> list[Version]:
        found = []
        for name in files.list_names(self.spark, self.root):
            m = _VERSION.match(name)
            if not m:
                continue
            path = f"{self.root}/{name}"
            markers = set(files.list_names(self.spark, path))
            found.append(Version(int(m.group(1)), path, COMPLETE in markers, DROPPED in markers))
        return sorted(found, key=lambda v: v.number)

    def current(self) -> Version | None:
        """The newest complete version, or None when none is published or the newest is a tombstone."""
        complete = [v for v in self.versions() if v.complete]
        if not complete or complete[-1].dropped:
            return None
        return complete[-1]

    def exists(self) -> bool:
        if self.current() is not None:
            return True
        published = [v for v in self.versions() if v.complete]
        return not published and self.initial is not None and files.exists(self.spark, self.initial)

    def current_path(self) -> str | None:
        version = self.current()
        if version is not None:
            return version.path
        if not [v for v in self.versions() if v.complete] and self.initial is not None:
            return self.initial if files.exists(self.spark, self.initial) else None
        return None

    def read(self) -> DataFrame:
        """The current version with the declared schema; fails when the table does not exist."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"table {self.root} has no published version")
        return read_declared(self.spark, path, self.schema)

    def read_or_empty(self) -> DataFrame:
        path = self.current_path()
        return empty(self.spark, self.schema) if path is None else read_declared(self.spark, path, self.schema)

    def _next_path(self) -> tuple[int, str]:
        numbers = [v.number for v in self.versions()]
        number = (max(numbers) if numbers else 0) + 1
        return number, files.mark_own(f"{self.root}/v{number:08d}-{uuid.uuid4().hex[:12]}")

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as a new version and mark it complete after all rows are written.

        Any failure while writing (a guard raising, a lost job) leaves the
        folder unmarked, so the previous version stays the current one.
        """
        return self.publish_marked(df)

    def publish_marked(self, df: DataFrame, *markers: str) -> str:
        """Like :meth:`publish`, also leaving the named marker files in the version before it is complete."""
        _, path = self._next_path()
        with files.small_scans(self.spark):
            conform(df, self.schema).write.mode("errorifexists").parquet(path)
        for marker in {*markers, *self.carried()}:
            files.touch(self.spark, f"{path}/{marker}")
        files.touch(self.spark, f"{path}/{COMPLETE}")
        return path

    def carried(self) -> list[str]:
        """The newest complete version's markers that later versions take over."""
        complete = [v for v in self.versions() if v.complete]
        return [n for n in files.list_names(self.spark, complete[-1].path) if n.startswith(CARRIED)] if complete else []

    def drop(self) -> None:
        """Publish a tombstone: afterwards the table no longer exists for readers."""
        _, path = self._next_path()
        files.make_dirs(self.spark, path)
        for marker in {DROPPED, *self.carried()}:
            files.touch(self.spark, f"{path}/{marker}")
        files.touch(self.spark, f"{path}/{COMPLETE}")

    def history(self) -> DataFrame:
        """All rows of every complete version, with the version's number in ``version``."""
        found = empty(self.spark, T.StructType([T.StructField("version", T.IntegerType()), *self.schema.fields]))
        for v in self.versions():
            if v.complete and not v.dropped:
                rows = read_declared(self.spark, v.path, self.schema)
                found = found.unionByName(rows.withColumn("version", F.lit(v.number)))
        return found

    def retire(self, keep: int) -> list[str]:
        """Remove unfinished versions and all but the ``keep`` newest complete ones, oldest first.

        Versions that another run wrote stay, and their folders are returned.
        """
        if keep < 1:
            raise ValueError("at least one complete version must stay")
        versions = self.versions()
        kept = {v.path for v in [v for v in versions if v.complete][-keep:]}
        gone = [v.path for v in versions if v.path not in kept]
        for path in gone:
            if files.is_own(path):
                files.remove_own(self.spark, path)
        return [path for path in gone if not files.is_own(path)]

    def remove_version(self, path: str) -> None:
        """Remove a version folder that this run wrote itself."""
        files.remove_own(self.spark, path)
