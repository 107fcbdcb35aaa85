"""Small file-system helpers over Hadoop's FileSystem, so any Spark URI works.

Used for listing run folders and writing commit markers; all table data goes
through DataFrame readers and writers.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                  if (s.isDirectory() or not dirs_only))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; an existing file is replaced."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, complete from the start; False, and nothing changed, if there is one already."""
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(source), fs.makeQualified(hadoop.Path(path)), no_options)
        return True
    except Py4JJavaError:
        fs.delete(source, False)
        if exists(spark, path):
            return False
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Relative path -> size of every file under ``path``, recursively."""
    fs, p = _fs(spark, path)
    out = {}
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    root = str(fs.makeQualified(p).toString()).rstrip("/")
    while it.hasNext():
        st = it.next()
        full = str(st.getPath().toString())
        out[full[len(root) + 1:]] = int(st.getLen())
    return out
