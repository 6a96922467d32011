"""Read and write small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

_RECORD_FILE = "record.json"


class HadoopFileSystem:
    """A thin wrapper around Hadoop file operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def absolute(self, location: str) -> str:
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def names(self, directory: str) -> list[str]:
        fs, path = self._resolve(directory)
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_record(self, directory: str) -> dict | None:
        """Return the record that :meth:`claim` wrote to ``directory``, or None if it is missing."""
        location = f"{directory}/{_RECORD_FILE}"
        return json.loads(self.read_text(location)) if self.exists(location) else None

    def claim(self, directory: str, record: dict) -> bool:
        """Atomically create ``directory`` containing ``record``. Return False if already claimed.

        This renames a staging directory rather than a file because no file system overwrites a
        non-empty directory, so exactly one concurrent writer succeeds.
        """
        fs, target = self._resolve(directory)
        token = uuid.uuid4().hex
        staging_dir = self._path(target.getParent(), f"_draft-{token}")
        stream = fs.create(self._path(staging_dir, _RECORD_FILE), False)
        try:
            stream.write(json.dumps({**record, "token": token}, indent=1).encode())
        finally:
            stream.close()
        if not fs.exists(target):
            fs.rename(staging_dir, target)
        committed_record = self.read_record(directory)
        if committed_record is None:
            raise OSError(f"could not create {directory}")
        return committed_record["token"] == token

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
