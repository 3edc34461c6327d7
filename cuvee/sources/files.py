"""Small files and folders in whatever store a path names, through Hadoop's file systems."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Hadoop file system calls through the session's JVM gateway."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return bool(self.fs(p).exists(self._path(p)))

    def rename(self, src: str, dst: str) -> bool:
        fs = self.fs(dst)
        fs.mkdirs(self._path(dst).getParent())
        return bool(fs.rename(self._path(src), self._path(dst)))

    def names(self, p: str) -> list[str]:
        """What a folder holds; nothing if there is none."""
        return [x.getPath().getName() for x in self.fs(p).listStatus(self._path(p))] if self.exists(p) else []

    def size(self, p: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        return self.fs(p).getContentSummary(self._path(p)).getLength()

    def mkdirs(self, p: str) -> None:
        self.fs(p).mkdirs(self._path(p))

    def remove(self, p: str) -> None:
        self.fs(p).delete(self._path(p), True)

    def write_text(self, p: str, text: str) -> None:
        """Write a small file whole: it is only there under its name once all is written."""
        self.write_bytes(p, text.encode(), f"{p}.{uuid.uuid4().hex}.part")

    def write_bytes(self, p: str, data: bytes, part: str) -> None:
        """As ``write_text``; ``part`` is where the file is until all is written."""
        stream = self.fs(part).create(self._path(part))
        try:
            stream.write(bytearray(data))
        finally:
            stream.close()
        if not self.rename(part, p):
            raise RuntimeError(f"could not write {p}")

    def read_text(self, p: str) -> str:
        stream = self.fs(p).open(self._path(p))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""
        finally:
            stream.close()

    def claim(self, p: str) -> bool:
        """Create an empty file; False if it is there already. Of several that try at once, one succeeds.

        HDFS and local disks promise that; object stores do not.
        """
        target = self._path(p)
        self.fs(p).mkdirs(target.getParent())
        if self.fs(p).getScheme() == "file":  # whose Hadoop client looks first and creates after
            try:
                open(target.toUri().getPath(), "x").close()
            except FileExistsError:
                return False
            return True
        try:
            self.fs(p).create(target, False).close()
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            return False
        return True
