"""Directory and marker file operations on any file system that Spark can write to."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|\..*\.crc$|_temporary$|\.spark-staging-|\w+="
)
_LINE_BYTES = 4096


class HadoopPath:
    """A path on the Hadoop file system for its URI scheme: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def contains(self, other: HadoopPath) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified()}/")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write_text(self, text: str = "") -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first non-blank line of a text file, decompressing it if needed."""
        hadoop = self.spark._jvm.org.apache.hadoop
        codec_factory = hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        )
        codec = codec_factory.getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            head = (codec.createInputStream(stream) if codec else stream).readNBytes(
                _LINE_BYTES
            )
        finally:
            stream.close()
        return next(
            filter(str.strip, head.decode("utf-8-sig", "replace").splitlines()), ""
        )

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by this process."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on exit. Use only on directories created by this process."""
        self._files.deleteOnExit(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the output could overwrite the input, or be read as input by a later run."""
    input_path = HadoopPath(spark, source)
    output_path = HadoopPath(spark, output)
    if output_path.contains(input_path) or input_path.contains(output_path):
        raise ValueError(f"The input {source} and the output {output} must not overlap")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but a table or partial output of an interrupted write."""
    directory = HadoopPath(spark, path)
    if directory.is_complete():
        return
    for name in directory.names():
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(f"{path} holds {name}, which is not part of a table")
