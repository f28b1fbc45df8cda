"""Helpers for small files, scratch space and checkpoints on the cluster's shared file system."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, for listings and small text files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, as sorted paths relative to this folder."""
        split_paths = (
            status.getPath().toString().split("/")
            for status in self._files.globStatus(self._child(pattern)) or ()
        )
        return sorted(
            "/".join(parts[-pattern.count("/") - 1 :]) for parts in split_paths
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> str:
        """Create a text file atomically and return its path."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        return f"{self.path}/{name}"

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files ending in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.names(f"*{old_suffix}"):
            if not self._files.rename(
                self._child(name),
                self._child(name.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"{self.path}/{name} could not be renamed")

    def new_temporary(self) -> str:
        """Create a temporary subfolder that is deleted when this Spark application exits."""
        name = f"revspan-{uuid4().hex}"
        if not self._files.mkdirs(self._child(name)):
            raise PermissionError(f"cannot make a folder in {self.path}")
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"


def _local_mode_folder(spark: SparkSession) -> str:
    """Create a temporary folder in the session's warehouse, or in ``hadoop.tmp.dir`` if the warehouse is read-only."""
    try:
        return Folder(spark, spark.conf.get("spark.sql.warehouse.dir")).new_temporary()
    except PermissionError:
        return Folder(
            spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        ).new_temporary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = _local_mode_folder(spark)
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty, application-scoped temporary folder under the shared folder."""
    return Folder(spark, shared_folder(spark)).new_temporary()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so that it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
