"""Metadata helpers for Hadoop-compatible file systems, and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import permutations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SettingsError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Reject identical or nested paths, since overwriting a parent would delete its child."""
    for parent, child in permutations(
        [qualify_path(spark, path).rstrip("/") for path in paths], 2
    ):
        if f"{child}/".startswith(f"{parent}/"):
            raise SettingsError(f"{child} and {parent} must be separate folders")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, using its existing file listings."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        leaf.relation().sizeInBytes()
        for leaf in sources
        if leaf.nodeName() == "LogicalRelation"
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order. Only that name is fetched from the JVM."""
    fs, glob = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(glob)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    fs, glob = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(glob) or []]


def list_scanned_files(df: DataFrame) -> DataFrame | None:
    """Return a DataFrame with the `path` of each input file, or None if there are none.

    The list stays in the JVM, because PySpark's `inputFiles` would make one Py4J call per file.
    """
    return _paths_to_dataframe(df.sparkSession, df._jdf.inputFiles())


def glob_paths(spark: SparkSession, pattern: str) -> DataFrame | None:
    """Return the files and folders matching a glob, in the same format as `list_scanned_files`."""
    fs, glob = _get_fs_and_path(spark, pattern)
    if not (matches := fs.globStatus(glob)):
        return None
    # Copy into an Object[], because Py4J requires an array to match the parameter type exactly.
    jvm, count = spark._jvm, len(matches)
    paths = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, count)
    jvm.java.lang.System.arraycopy(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches), 0, paths, 0, count
    )
    return _paths_to_dataframe(
        spark, jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(paths)
    )


def _paths_to_dataframe(spark: SparkSession, paths) -> DataFrame | None:
    if not len(paths):
        return None
    java_dataset = spark._jsparkSession.createDataset(
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths),
        spark._jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Create a small file atomically by renaming a temp file. Return False if it already exists."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{unique_name()}")
    _, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    created = not fs.exists(target_path) and fs.rename(temp_path, target_path)
    if not created:
        fs.delete(temp_path, False)
    return created


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="ordermill-")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise SettingsError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_temp_root()
    return f"{root.rstrip('/')}/{prefix}-{unique_name()}"


class ScratchStorage:
    """Materializes intermediate DataFrames to a dedicated folder in shared storage.

    Unlike a cache, a materialized copy survives executor loss, keeps generated row IDs stable and
    gives the optimizer accurate size statistics.
    """

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        self.spark = spark
        self.folder = new_temp_path(spark, prefix)
        self._paths: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{unique_name()}"
        self._write(rows, path)
        materialized_df = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df

    def _write(self, rows: DataFrame, path: str) -> None:
        # Dictionary encoding slows the write and makes a large dataset look small enough to broadcast.
        rows.write.option("parquet.enable.dictionary", False).parquet(path)

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files of a DataFrame materialized by this instance. It must not be read again."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self._paths.pop(materialized_df))
        fs.delete(hadoop_path, True)

    def keep_and_count(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize and count rows in one pass. If `condition` is given, count only matching rows."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        materialized_df = self.keep(rows.observe(observation, count_expr.alias("rows")))
        return materialized_df, observation.get.get("rows", 0)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchStorage]:
    """Yield scratch storage that is deleted on exit. Its DataFrames cannot be read after the block."""
    scratch = ScratchStorage(spark)
    try:
        yield scratch
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch.folder)
        fs.delete(hadoop_path, True)
