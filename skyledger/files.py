"""Path utilities for any file system accessible through the Spark session's Hadoop client."""

import re
import time
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_PARTITION_DIR_PATTERN = r"[^_.][^=]*=.*"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible at the same URI from every node in the cluster."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists. Errors other than "not found" are raised."""
        fs, path = self._hadoop
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        fs, path = self._hadoop
        return fs.isFile(path)

    def file_size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._hadoop
        return fs.getFileStatus(path).getLen()

    def names(self, pattern: str = r"[^_.].*") -> list[str]:
        """Return the sorted entry names that match a regex, by default all non-hidden entries."""
        fs, path = self._hadoop
        if not fs.isDirectory(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in entry_names if re.fullmatch(pattern, name))

    def entries(self) -> int:
        """Return the number of direct children of this directory, or 0 if it does not exist."""
        fs, path = self._hadoop
        return len(fs.listStatus(path)) if fs.isDirectory(path) else 0

    def data_files(self) -> list[str]:
        """Return the relative paths of non-hidden files, recursing into partition directories."""
        relative_paths = []
        for name in self.names():
            if re.fullmatch(_PARTITION_DIR_PATTERN, name):
                relative_paths += [
                    f"{name}/{file}" for file in (self / name).data_files()
                ]
            else:
                relative_paths.append(name)
        return relative_paths

    def partition_columns(self) -> list[str]:
        """Infer partition columns from `column=value` directories with data, outermost first."""
        for name in self.names(_PARTITION_DIR_PATTERN):
            if (self / name).data_files():
                return [name.partition("=")[0], *(self / name).partition_columns()]
        return []

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or directory. The target must not already exist."""
        fs, path = self._hadoop
        _, target_path = target._hadoop
        if fs.exists(target_path):
            raise FileExistsError(target.uri)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._hadoop
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        fs, path = self._hadoop
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())


class OwnFolder(SharedPath):
    """A unique temporary directory owned by this run. The library deletes no other kind of path."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid4().hex}").uri)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Delete anything that the `with` block has not moved to another path."""
        self.discard()

    def date_files_by_name(self) -> None:
        """Set modification times one second apart so a stream reads the files in name order."""
        now = int(time.time())
        for age_seconds, name in enumerate(reversed(self.names())):
            fs, path = (self / name)._hadoop
            fs.setTimes(path, 1000 * (now - age_seconds), -1)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, path = self._hadoop
        fs.delete(path, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        fs, path = self._hadoop
        fs.deleteOnExit(path)


def rebalance_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance and sort partitions by key to avoid writing small files after a filter."""
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys)


def write_and_read(df: DataFrame, path: str | SharedPath) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
