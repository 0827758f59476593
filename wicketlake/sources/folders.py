"""Small files and folder listings on any file system that the cluster can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedFolder:
    """Listings and marker files under ``root``, through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Names of the folders directly inside ``path`` (none if it is missing)."""
        if not self.exists(path):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(self._path(path)) if st.isDirectory()]

    def numbered(self, path: str, prefix: str) -> list[int]:
        """The numbers n of the folders ``<prefix>=<n>`` in ``path``, in order."""
        names = [name.split("=", 1) for name in self.subfolders(path)]
        return sorted(int(name[1]) for name in names if name[0] == prefix and len(name) == 2)

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small file, replacing what it held."""
        out = self._fs.create(self._path(path), True)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, path: str) -> str | None:
        """The text of a small file, or None if there is none."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text
