"""Versioned Parquet tables with atomic commits."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark.sources.folders import (
    UniqueFolder,
    glob_paths,
    read_bytes,
    write_bytes,
)

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_facts.json"
_MIN_RETAINED_VERSIONS = 2


class VersionedTable:
    """A single-writer table stored as numbered Parquet folders under one root.

    Each write goes to a new folder and becomes visible only once its commit marker exists, so an
    interrupted job leaves the table unchanged and is safe to retry. A version is either a full
    snapshot (use :meth:`latest`) or an increment (use :meth:`combined`).

    Args:
        root: Folder on any Hadoop file system.
        keep: For snapshots, the number of versions written by this instance to retain.
            Pre-existing folders are never deleted; :meth:`superseded` lists them.
        partition_by: Partition columns. Filters on them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keep: int | None = None,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self.root = root.rstrip("/")
        self._keep = keep
        self._partition_by = list(partition_by)
        self._written: dict[int, UniqueFolder] = {}

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions, oldest first, optionally only those below ``before``."""
        return [
            version for version in self._folders() if before is None or version < before
        ]

    def next_version(self) -> int:
        """Return the version number after the latest committed one."""
        return max(self._folders(), default=0) + 1

    def commit(self, df: DataFrame, version: int, **metadata: int) -> None:
        """Commit ``df`` and its metadata as ``version``. No-op if it is already committed."""
        if version in self._folders():
            return
        folder = UniqueFolder(self._spark, f"{self.root}/v{version:08d}")
        df.write.parquet(folder.location, partitionBy=self._partition_by)
        metadata_json = json.dumps({**metadata, "schema": df.schema.jsonValue()})
        write_bytes(
            self._spark, f"{folder.location}/{_METADATA_FILE}", metadata_json.encode()
        )
        write_bytes(self._spark, f"{folder.location}/{_COMMIT_MARKER}", b"")
        self._written[version] = folder
        if self._keep and len(self._written) > self._keep:
            self._written.pop(min(self._written)).remove()

    def facts(self, version: int) -> dict:
        """Return a version's commit metadata, including its ``schema``."""
        return json.loads(
            read_bytes(self._spark, f"{self._folders()[version]}/{_METADATA_FILE}")
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given committed versions."""
        folders = self._folders()
        if not versions or not folders.keys() >= set(versions):
            raise FileNotFoundError(
                f"{self.root} has versions {list(folders)}, not {versions}"
            )
        reader = self._spark.read.schema(
            StructType.fromJson(self.facts(versions[-1])["schema"])
        )
        # Each version folder is a separate base path for partition discovery.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*[folders[version] for version in versions])

    def superseded(self, keep: int) -> list[str]:
        """List the folders of all but the latest ``keep`` snapshots, oldest first."""
        if keep < _MIN_RETAINED_VERSIONS:
            raise ValueError(
                f"Keep {_MIN_RETAINED_VERSIONS} at least: a replay reads the last but one"
            )
        return list(self._folders().values())[:-keep]

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version (below ``before``, if given), or return None if there is none."""
        versions = self.versions(before)
        return self.read(versions[-1:]) if versions else None

    def combined(self, before: int | None = None) -> DataFrame | None:
        """Read all versions (below ``before``, if given), or return None if there are none."""
        versions = self.versions(before)
        return self.read(versions) if versions else None

    def _folders(self) -> dict[int, str]:
        markers = glob_paths(self._spark, f"{self.root}/v*-*/{_COMMIT_MARKER}")
        names = [marker.split("/")[-2] for marker in markers]
        version_folders = sorted((int(name[1:].split("-")[0]), name) for name in names)
        return {version: f"{self.root}/{name}" for version, name in version_folders}
