"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import threading
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but the local filesystem would overwrite it.
_RENAME_LOCK = threading.Lock()


class FileSystemClient:
    """File operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def paths(self, pattern: str) -> list[str]:
        """List the files and directories matching a glob pattern, in alphabetical order."""
        fs, hadoop_path = self._locate(pattern)
        return [
            match.getPath().toString() for match in fs.globStatus(hadoop_path) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the alphabetically last file matching a glob pattern, if any."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        try:
            with closing(fs.open(hadoop_path)) as stream:
                return json.loads(stream.readAllBytes())
        except Py4JJavaError as error:
            raise OSError(f"Cannot read {path}.") from error

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if the path already exists."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def publish_json(self, path: str, document: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
        self.create(temp_path, json.dumps(document, ensure_ascii=False).encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, target_path = self._locate(target)
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        with _RENAME_LOCK:
            if fs.exists(target_path) or not fs.rename(
                self._path_class(source), target_path
            ):
                raise FileExistsError(target)

    def new_scratch_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a unique temporary directory that is deleted when the application exits.

        Returns its path and a cleanup callback that deletes it earlier.
        """
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path, lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(
            hadoop_path
        )


class Journal:
    """An append-only log of JSON documents in a directory, with versions starting at 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = FileSystemClient(spark)
        latest_file = self._files.last_name(f"{folder}/[0-9]*.json")
        self._seen = int(latest_file.removesuffix(".json")) if latest_file else 0

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty, without relisting the directory."""
        version = self._seen
        while self._files.exists(self._path(version + 1)):
            version += 1
        self._seen = version
        return version

    def read(self, version: int) -> Any:
        return self._files.read_json(self._path(version))

    def write(self, version: int, document: Any) -> None:
        """Append a document. Raises ``FileExistsError`` if another writer committed the version."""
        self._files.publish_json(self._path(version), document)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
