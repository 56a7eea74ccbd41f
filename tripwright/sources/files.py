"""Moving, dating and removing files on any file system that Spark reaches."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, uri: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, without hidden ones; none if it does not exist."""
    fs, path = _located(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if n[0] not in "._")


def list_files(spark: SparkSession, pattern: str, whole: bool = False) -> list:
    """(folder name, name, bytes, modification time in ms) of the visible files that match a pattern; whole: their paths alone."""
    fs, path = _located(spark, pattern)
    found = [s for s in fs.globStatus(path) or () if s.isFile() and s.getPath().getName()[0] not in "._"]
    if whole:
        return sorted(s.getPath().toString() for s in found)
    return sorted((s.getPath().getParent().getName(), s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found)


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _located(spark, uri)
    return bool(fs.exists(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; folders above the target are made. An existing target is an error."""
    fs, old = _located(spark, source)
    new = _located(spark, target)[1]
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def set_modified(spark: SparkSession, uri: str, millis: int) -> None:
    fs, path = _located(spark, uri)
    fs.setTimes(path, millis, -1)


def remove(spark: SparkSession, uri: str) -> None:
    """Remove a file or folder with all it holds. Only for what the caller wrote itself."""
    fs, path = _located(spark, uri)
    fs.delete(path, True)


def read_text(spark: SparkSession, uri: str) -> str:
    """The text of a small file."""
    fs, path = _located(spark, uri)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, uri: str, text: str) -> bool:
    """Write a small file, whole or not at all; False if it exists, also if another writer was a moment faster."""
    fs, target = _located(spark, uri)
    jvm = spark.sparkContext._jvm
    draft = _located(spark, f"{uri.rpartition('/')[0]}/.{uuid.uuid4().hex}")[1]
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    located = fs.makeQualified(target).toUri()
    try:
        if located.getScheme() != "file":
            return bool(fs.rename(draft, target))
        # Renaming replaces files on a local disk, a second name for the draft does not.
        jvm.java.nio.file.Files.createLink(jvm.java.io.File(located).toPath(), jvm.java.io.File(fs.makeQualified(draft).toUri()).toPath())
        return True
    except Py4JJavaError as error:
        if "AlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False
    finally:
        fs.delete(draft, False)
