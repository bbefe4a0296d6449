"""Path utilities for Hadoop-compatible file systems, such as HDFS, object stores and mounted disks."""

from pyspark.sql import SparkSession

# Metadata log directory of Spark's file sink. When it exists, readers see only the files listed in the log.
STREAM_METADATA_DIR = "_spark_metadata"


class HadoopPath:
    """File system operations missing from the DataFrame API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every application."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern under this directory, or an empty list if it is missing."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(match.getPath().toString() for match in matches)

    def size(self) -> int:
        """Return the size of this file or directory in bytes, excluding file sink metadata, or 0 if it is missing."""
        if self.is_file():
            return self._files.getFileStatus(self._path).getLen()
        total_bytes, metadata_bytes = (
            (
                self._files.getContentSummary(path).getLength()
                if self._files.exists(path)
                else 0
            )
            for path in (self._path, self._path.suffix(f"/{STREAM_METADATA_DIR}"))
        )
        return total_bytes - metadata_bytes

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
