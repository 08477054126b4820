"""Lightweight metadata operations on any file system that Spark supports."""

import re
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for readers that expand them."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, encoded the same way as Spark's input file paths."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def children(self, reverse: bool = False) -> Iterator["Location"]:
        """Yield the non-hidden entries sorted by name, or nothing if the directory does not exist."""
        glob_path = self._java("org.apache.hadoop.fs.Path")(f"{self.pattern}/*")
        entries = self._file_system.globStatus(glob_path)
        indices = range(len(entries))
        for index in reversed(indices) if reverse else indices:
            name = entries[index].getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                yield self / name

    def first_line(self) -> str | None:
        """Return the first non-blank line without its line feed, or None. Supports compressed files."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._configuration).getCodec(self._hadoop_path)
        raw_stream = self._file_system.open(self._hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            scanner = self._java("java.util.Scanner")(reader).useDelimiter("\n")
            while scanner.hasNext():
                if (line := scanner.next()).strip():
                    return line
        return None

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file. Each is read by a single task."""
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(
                input_file_cls.fromPath(self._hadoop_path, self._configuration)
            )
        ) as reader:
            return reader.getRowGroups().size()

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, content: str | bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it.

        Raises:
            FileExistsError: If the file already exists. Existing files are never overwritten.
        """
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0]) / f".draft-{uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} has been written by someone else")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _configuration(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self._configuration)


class ScratchFolder(Location):
    """A uniquely named temporary directory, deleted when the application exits.

    When used as a context manager, it is deleted at the end of the block instead. The library
    never deletes anything other than these directories.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/tillhouse-{purpose}-{uuid4().hex}"
        )
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._hadoop_path, True)
