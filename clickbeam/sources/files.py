"""Files and folders of stored tables, on any file system that Spark can reach."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Minimal file-system operations through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def names(self, p: str) -> list[str]:
        """Names of all that lies in a folder; none if it doesn't exist."""
        fs = self._fs(p)
        return sorted(s.getPath().getName() for s in fs.listStatus(self._path(p))) if fs.exists(self._path(p)) else []

    def size(self, p: str) -> int:
        return int(self._fs(p).getContentSummary(self._path(p)).getLength())

    def count(self, p: str) -> int:
        """Data files in a folder."""
        return sum(name.startswith("part-") for name in self.names(p))

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, p: str, text: str) -> bool:
        """Create a whole file in one step; False if another writer has created it before."""
        draft = f"{p}.{uuid.uuid4().hex}.tmp"
        stream = self._fs(p).create(self._path(draft), False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(p).toUri(), self.conf)
        options = self.jvm.java.lang.reflect.Array.newInstance(self.jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 0)
        try:
            context.rename(self._path(draft), self._path(p), options)
        except Py4JJavaError as error:
            self._fs(p).delete(self._path(draft), False)  # written above
            if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True
