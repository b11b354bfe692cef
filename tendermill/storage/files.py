"""File operations that DataFrame readers and writers don't provide, for any file system Spark supports."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self.path, f".{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self.path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class UniqueFolder(Folder):
    """A folder with a unique random name. It can contain only this run's output, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._hadoop_path(self.path), True)


def count_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM to Python."""
    return len(df._jdf.inputFiles())


def list_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones, without transferring the names to Python."""
    spark = df.sparkSession
    uris = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    return spark.range(1, numPartitions=1).select(F.explode(uris).alias("uri"))
