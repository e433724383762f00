"""File system utilities for Hadoop-compatible URIs."""

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode
from pyspark.sql.types import StructType

from yieldlab.session import temporary_settings
from yieldlab.sources.literals import create_empty_df

# Dictionary encoding slows writes and saves no space for these high-cardinality columns.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary#event_id": False,
    "parquet.enable.dictionary#timestamp": False,
    "parquet.enable.dictionary#event_ts": False,
}

# For intermediate data read only by the job itself, where size matters more than the format.
WORKING_COPY_OPTIONS = {**PARQUET_OPTIONS, "compression": "zstd"}


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        hadoop = self.spark._jvm.org.apache.hadoop
        statuses = self._fs.globStatus(
            hadoop.fs.Path(f"{escape_glob(self.uri())}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        paths = self.spark._jvm.scala.Predef.genericWrapArray(
            hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return paths.mkString("\0").split("\0")

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def commit_leftovers(self) -> None:
        """Commit completed task output left in ``_temporary`` by a killed application.

        Readers do not see those rows, but the next append would commit them along with its own.
        To avoid duplicates, a job must run this empty append before checking for missing rows.
        """
        if (self / "_temporary").exists():
            # An empty partitioned write creates no data files, so it is safe for any file format.
            empty_df = self.spark.range(0).withColumn("part", col("id"))
            empty_df.write.partitionBy("part").save(self.path, mode="append")

    def touch(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._path)

    def new_folder_until_exit(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def new_folder_until_done(self) -> Iterator["Location"]:
        """Create a uniquely named subdirectory that is deleted only if the block succeeds."""
        temp_dir = self / uuid4().hex
        self._fs.mkdirs(temp_dir._path)
        yield temp_dir
        self._fs.delete(temp_dir._path, True)

    @contextmanager
    def new_marker_until_done(self) -> Iterator[None]:
        """Create a marker file at this path that is deleted only if the block succeeds."""
        if not self.touch():
            raise FileExistsError(self.path)
        yield
        self._fs.delete(self._path, False)

    def relative(self, file_uri: Column) -> Column:
        """Convert a ``_metadata.file_path`` URI to a decoded path relative to this directory."""
        root = self._fs.makeQualified(self._path).toUri().getRawPath().rstrip("/")
        uri_path = regexp_replace(file_uri, "^[^/]*(//[^/]*)?", "")
        return percent_decode(substr(uri_path, lit(len(root) + 2)))

    def quick_listing(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes partition discovery for many partitions.

        By default Spark runs one listing task per partition, whose overhead exceeds the listing
        time. One task per core is enough, and local file systems are listed fastest on the driver.
        """
        conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        settings = {
            f"{conf_prefix}.parallelism": self.spark.sparkContext.defaultParallelism
        }
        if self._fs.getUri().getScheme() == "file":
            settings[f"{conf_prefix}.threshold"] = 1024
        return temporary_settings(self.spark, settings)

    def read_parquet(
        self, schema: StructType, partition_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read this directory, or only ``partition_paths``, with columns in schema order.

        Returns an empty DataFrame if the directory does not exist.
        """
        paths = [
            escape_glob(path)
            for path in ([self.path] if partition_paths is None else partition_paths)
        ]
        if not paths or not self.exists():
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        with self.quick_listing():
            return reader.parquet(*paths).select(*schema.names)


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
