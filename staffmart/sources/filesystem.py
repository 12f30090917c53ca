"""Filesystem helpers for any path Spark can read: local, HDFS or an object store."""

import re
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if ``path`` is not on the local filesystem."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. Raise ``OSError`` if the target exists or the move fails."""
    fs, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, new_path)
    try:
        fs.mkdirs(target_path.getParent())
        moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    except Py4JJavaError as error:
        raise OSError(f"could not move {path} to {new_path}") from error
    if not moved:
        raise OSError(f"could not move {path} to {new_path}")


def delete_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def contains_only(spark: SparkSession, directory: str, names: Collection[str]) -> bool:
    """Return True if the directory is missing or all its direct children are in ``names``."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return True
    return all(
        status.getPath().getName() in names for status in fs.listStatus(hadoop_path)
    )


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def list_dirs_containing(spark: SparkSession, parent: str, file_name: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent`` containing ``file_name``."""
    fs, pattern = _resolve_path(spark, f"{parent}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def count_parquet_files(spark: SparkSession, directory: str) -> int:
    """Count the Parquet files under a directory, ignoring uncommitted temporary files."""
    files_df = spark.read.load(
        directory,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    return len(files_df._jdf.inputFiles())


def input_files(source: DataFrame) -> DataFrame:
    """Return the input paths of ``source`` as a ``value`` column, keeping them in the JVM."""
    spark = source.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(source._jdf.inputFiles())
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def first_input_file(source: DataFrame) -> str | None:
    """Return the first input path of ``source``, if any. Spark file names are unique per write."""
    paths = source._jdf.inputFiles()
    return paths[0] if len(paths) else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)
