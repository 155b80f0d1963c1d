"""Folders on any file system that Spark reaches: one form for their paths, checks, and moving reports into place."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _open(spark: SparkSession, location: str):
    """The Hadoop path of `location` and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def require_new(spark: SparkSession, *locations: str) -> None:
    """Raises FileExistsError when one of the locations exists."""
    for location in locations:
        path, files = _open(spark, location)
        if files.exists(path):
            raise FileExistsError(f"{location} already exists")


def working_folder(spark: SparkSession) -> str:
    """The folder from which Spark resolves relative paths, without its file system's name."""
    return _open(spark, ".")[1].getWorkingDirectory().toUri().getPath()


def absolute_path(path: Column | str, start: str) -> Column:
    """`path` from the root on, without its file system's name; relative paths begin at the folder `start`."""
    plain = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rooted = F.when(plain.startswith("/"), plain).otherwise(F.concat(F.lit(f"{start}/"), plain))
    return F.regexp_replace(rooted, r"(/\.?)+(?=/|\z)", "")


def finish_report(spark: SparkSession, written: str, target: str) -> None:
    """Moves the files of the folder `written`, if it exists, into `target` and adds the success marker."""
    source, files = _open(spark, written)
    goal, _ = _open(spark, target)
    files.mkdirs(goal)
    for file in files.listStatus(source) if files.exists(source) else ():
        moved, _ = _open(spark, f"{goal}/{file.getPath().getName()}")
        if not files.rename(file.getPath(), moved):
            raise OSError(f"cannot move {file.getPath()} to {moved}")
    files.create(_open(spark, f"{goal}/_SUCCESS")[0]).close()


def folder_names(spark: SparkSession, location: str) -> list[str]:
    """The names of what lies in a folder; none when it does not exist."""
    path, files = _open(spark, location)
    return [file.getPath().getName() for file in files.listStatus(path)] if files.exists(path) else []


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Gives the folder `written` its final name, under which it appears whole; `target` must not exist."""
    require_new(spark, target)
    if not _open(spark, written)[1].rename(_open(spark, written)[0], _open(spark, target)[0]):
        raise OSError(f"cannot move {written} to {target}")


def remove_folder(spark: SparkSession, location: str) -> None:
    """Removes a folder that the caller made itself."""
    path, files = _open(spark, location)
    files.delete(path, True)
