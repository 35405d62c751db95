"""Small-file I/O and directory listings via the Hadoop FileSystem API, so that any Spark path works."""

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """File system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Resolve `path` to an absolute path."""
        fs, hadoop_path = self._locate(path)
        return (
            path
            if hadoop_path.isAbsolute()
            else fs.makeQualified(hadoop_path).toUri().getPath()
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> dict[str, Any]:
        """Fingerprint the files at `path` by path, size and modification time, for change detection."""
        fs, hadoop_path = self._locate(path)
        listing = fs.listFiles(hadoop_path, True)
        files = []
        while listing.hasNext():
            status = listing.next()
            files.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return {
            "path": fs.makeQualified(hadoop_path).toString(),
            "files": len(files),
            "digest": hashlib.sha256(json.dumps(sorted(files)).encode()).hexdigest(),
        }

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a new JSON file atomically by renaming a temporary file."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(json_round_trip(content), indent=2).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not write {path}")


def json_round_trip(content: Any) -> Any:
    """Serialize `content` to JSON and parse it back, converting dates to strings and tuples to lists."""
    return json.loads(json.dumps(content, default=str))
