"""Directory helpers for the cluster's file system, and scratch space shared by all executors."""

from __future__ import annotations

import copy
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_GLOB_METACHAR_PATTERN = re.compile(r"[\[\]{}*?\\]")


class Folder:
    """A path on a Hadoop-compatible file system. Pass ``str(folder)`` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str | Folder) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child._text, child._path = f"{self}/{name}", self._path.suffix(f"/{name}")
        return child

    def is_local(self) -> bool:
        """Return whether this path is on the local file system rather than a distributed one."""
        return self._files.getUri().getScheme() == "file"

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, or an empty list if the folder does not exist."""
        java = self.spark._jvm.java
        hadoop = self.spark._jvm.org.apache.hadoop
        escaped_path = _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", self._text)
        statuses = self._files.globStatus(hadoop.fs.Path(f"{escaped_path}/{pattern}"))
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching thousands of entries one by one over Py4J would take seconds.
        paths = self.spark.sparkContext._gateway.new_array(
            java.lang.Object, len(statuses)
        )
        java.lang.System.arraycopy(
            hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, len(statuses)
        )
        listing = hadoop.util.StringUtils.join("\n", java.util.Arrays.asList(paths))
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in listing.splitlines()
        )

    def size(self) -> int:
        """Return the size in bytes of the file at this path."""
        return self._files.getFileStatus(self._path).getLen()

    def mark(self, name: str) -> None:
        """Create an empty marker file in this folder, creating the folder if needed."""
        self._files.createNewFile((self / name)._path)

    def publish_as(self, target: Folder) -> None:
        """Publish a completed folder as ``target`` with a single rename. Never overwrites an existing target."""
        if self._files.exists(target._path):
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_folder._path)
        self._files.deleteOnExit(temp_folder._path)
        return temp_folder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    On a cluster, a local directory would be inaccessible to other executors and lost if its node failed.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        local_temp_dir = f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(
            configured_dir or str(Folder(spark, local_temp_dir).temporary("gaugespark"))
        )
    return sc.getCheckpointDir()


def get_persistent_root(spark: SparkSession) -> str:
    """Return a shared directory for this application whose contents persist after it exits."""
    root = get_checkpoint_root(spark)
    if (
        spark.conf.get("spark.checkpoint.dir", None) is not None
        or not Folder(spark, root).is_local()
    ):
        return root
    return f"file:{tempfile.gettempdir()}/gaugespark-{spark.sparkContext.applicationId}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    return str(Folder(spark, get_checkpoint_root(spark)).temporary(prefix))
