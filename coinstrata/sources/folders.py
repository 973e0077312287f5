"""File and folder operations on the session's configured Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(path)
    # Fetch all paths from the JVM as one string; a Py4J call per path is slow for large folders.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    file_system, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, path) and not file_system.exists(path):
        raise OSError(f"could not write {location}")


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_sql_literal(location: str) -> str:
    """Quote and escape ``location`` as a Spark SQL string literal."""
    return "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is shared by all executors and deleted on application exit."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/coinstrata-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coinstrata-"))
    return context.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _jvm_class(spark: SparkSession, class_name: str):
    """Look up a JVM class by its fully qualified name, avoiding a JAR scan per package segment."""
    return getattr(spark._jvm, class_name)
