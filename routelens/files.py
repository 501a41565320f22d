"""Directory operations built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Writer options that disable .crc sidecar files (`file:` paths only), since Parquet pages already have
# their own checksums. This halves the number of files that a partitioned write creates.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}" if relative_path else self.path

    def qualified(self, relative_path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._at(relative_path)).toString()

    def exists(self, relative_path: str = "") -> bool:
        return self._file_system.exists(self._at(relative_path))

    def make(self, relative_path: str = "") -> None:
        self._file_system.mkdirs(self._at(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a Hadoop glob."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def has_match(self, pattern: str) -> bool:
        return bool(self._file_system.globStatus(self._at(pattern)))

    def count_entries(self) -> tuple[int, int]:
        """Count subdirectories and files recursively."""
        summary = self._file_system.getContentSummary(self._at(""))
        return summary.getDirectoryCount() - 1, summary.getFileCount()

    def read_json(self, relative_path: str) -> dict:
        """Read a JSON file written by `replace_json`, or return an empty dict if it doesn't exist."""
        if not self.exists(relative_path):
            return {}
        stream = self._file_system.open(self._at(relative_path))
        try:
            return json.loads(
                self._java("org.apache.hadoop.io.IOUtils").readFullyToByteArray(stream)
            )
        finally:
            stream.close()

    def replace_json(self, relative_path: str, content: Mapping) -> None:
        """Replace a small JSON file via a temp file and rename, so a partial write is never visible, even on a crash."""
        temp_path = f"{relative_path}.draft"
        self.write_text(temp_path, json.dumps(content, indent=2))
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(
            self._at(temp_path), self._at(relative_path), rename_options
        )

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small marker or metadata file."""
        stream = self._file_system.create(self._at(relative_path), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._file_system.rename(self._at(source), self._at(target)):
            raise OSError(f"can't move {self.join(source)} to {self.join(target)}")

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _at(self, relative_path: str):
        return self._hadoop_path(self.join(relative_path))


class TempFolder(Folder):
    """A temporary directory, created on construction and deleted by `discard` or, with `until_exit`, at application exit."""

    def __init__(self, spark: SparkSession, path: str, until_exit: bool = True):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already and can't serve as a scratch folder"
            )
        self.make()
        if until_exit:
            self._file_system.deleteOnExit(self._at(""))

    def discard(self) -> None:
        self._file_system.delete(self._at(""), True)
        self._file_system.cancelDeleteOnExit(self._at(""))

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()
