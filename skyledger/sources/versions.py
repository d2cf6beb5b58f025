"""Versioned storage for outputs that are replaced in full, such as dashboard tables or a model."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skyledger.files import OwnFolder, SharedPath


class VersionedFolder:
    """A directory of versions `v000001`, `v000002`, ..., each published by a single rename.

    Removing old versions is left to a retention policy.
    """

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.root = SharedPath(spark, str(path))

    def __str__(self) -> str:
        return self.root.uri

    def versions(self) -> list[str]:
        """Return the names of the published versions, oldest first."""
        return self.root.names(r"v\d{6}")

    def current(self) -> SharedPath:
        """Return the path of the latest published version."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"nothing has been published in {self}")
        return self.root / versions[-1]

    @contextmanager
    def new_version(self) -> Iterator[SharedPath]:
        """Yield a staging directory and publish it as the next version unless the block raises."""
        with OwnFolder(self.root, "_staging") as staging:
            yield staging
            latest_version = max((int(name[1:]) for name in self.versions()), default=0)
            staging.rename(self.root / f"v{latest_version + 1:06d}")
