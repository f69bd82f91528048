"""Single files and folders on any Hadoop filesystem, for what DataFrames cannot express."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _open(spark, path)
    return fs.exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its store."""
    fs, p = _open(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if it is on a disk that tasks can open themselves; else None."""
    fs, p = _open(spark, path)
    return fs.makeQualified(p).toUri().getPath().rstrip("/") if fs.getScheme() == "file" else None


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, p = _open(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _open(spark, path)
    fs.mkdirs(p)


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Of several callers, also on other machines, only one gets True."""
    fs, p = _open(spark, path)
    fs.mkdirs(p.getParent())
    if fs.getScheme() == "file":  # Hadoop's own check for local files is not atomic
        try:
            open(p.toUri().getPath(), "x").close()
            return True
        except FileExistsError:
            return False
    try:
        # Object stores create only if absent when asked to; other stores ignore the option.
        fs.createFile(p).opt("fs.option.create.conditional.overwrite", True).overwrite(False).build().close()
        return True
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file."""
    fs, p = _open(spark, path)
    out = fs.create(p, True)
    out.writeBytes(text)
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's text; None while it does not exist."""
    fs, p = _open(spark, path)
    if not fs.exists(p):
        return None
    try:
        stream = fs.open(p)
    except Py4JJavaError:
        return None  # replaced at this moment
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
