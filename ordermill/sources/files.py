"""Small-file operations through the Hadoop FileSystem API.

Used for commit markers and manifests, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under `path`, sorted by name."""
    fs, p = _fs(spark, path)
    return sorted(f"{path}/{s.getPath().getName()}" for s in fs.listStatus(p) if s.isDirectory())


def members(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under `path`, or of `path` itself if it is a file."""
    fs, p = _fs(spark, path)
    return [s.getPath().toUri().toString() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def replace_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a side file, then rename it over `path` so readers see old or new, never half.

    Uses FileContext's overwriting rename, one atomic step on HDFS and local
    disk; a file system without it falls back to delete then rename.
    """
    tmp = path + ".tmp"
    write_text(spark, tmp, text)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(tmp), jvm.org.apache.hadoop.fs.Path(path)
    try:
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf).rename(src, dst, options)
        return
    except Py4JJavaError as e:
        if "Unsupported" not in e.java_exception.getClass().getSimpleName():
            raise
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(src, p):
        raise OSError(f"could not publish {path}")
