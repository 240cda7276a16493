"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from rosterfeed.errors import PathError


class FileSystemClient:
    """Thin Hadoop FileSystem wrapper for operations other than DataFrame reads and writes."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = sc._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    @staticmethod
    def path_of(uri: str) -> str:
        """Decode a percent-encoded file URI from Spark into a readable path."""
        return unquote(uri)

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.isFile(path)

    def names(self, folder: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding those Spark treats as hidden."""
        fs, path = self._resolve(folder)
        statuses = fs.listStatus(path) if fs.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_file(self, location: str) -> str | None:
        """Return the first data file found at or under `location`, without a full listing."""
        fs, path = self._resolve(location)
        root = fs.makeQualified(path).toString()
        file_iter = fs.listFiles(path, True)
        while file_iter.hasNext():
            file_path = file_iter.next().getPath().toString()
            if not re.search(r"/[_.]", file_path.removeprefix(root)):
                return file_path
        return None

    def make_folder(self, folder: str) -> None:
        """Create a directory if it does not exist; on failure, raise `PathError` with the path."""
        try:
            fs, path = self._resolve(folder)
            created = fs.mkdirs(path)
        except (Py4JJavaError, PySparkException) as error:
            raise PathError(f"cannot write to folder '{folder}'") from error
        if not created:
            raise PathError(f"cannot write to folder '{folder}'")

    def check_replaceable(self, folder: str, extension: str) -> None:
        """Raise if an overwrite would delete anything but `part-*<extension>` and hidden files."""
        fs, path = self._resolve(folder)
        if fs.exists(path):
            expected_files = fs.globStatus(
                self._path(path, f"{{part-*{extension},_*,.*}}")
            )
            if len(fs.listStatus(path)) != len(expected_files):
                raise PathError(f"'{folder}' holds files that no earlier run wrote")

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named directory under `parent` and return its path."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._made.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a directory created by this instance's `new_folder`. Other paths are ignored."""
        if folder in self._made:
            fs, path = self._resolve(folder)
            fs.delete(path, True)
            self._made.remove(folder)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str = "") -> Iterator[str]:
        """Yield a temporary directory under `parent` and delete it on exit."""
        folder = self.new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.discard(folder)

    def read_bytes(self, location: str, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or up to the first `max_bytes` bytes of any file."""
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )

    def write_new(self, location: str, content: bytes) -> None:
        """Create a small file atomically via a temporary file; fail if it already exists."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        self.rename(temp_path.toString(), location)

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a file or directory; fail if `target` exists, unless `replace` is set."""
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        fs, path = self._resolve(source)
        file_context = self._hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self._conf
        )
        file_context.rename(path, self._path(target), options)

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self._path(location)
        return path.getFileSystem(self._conf), path
