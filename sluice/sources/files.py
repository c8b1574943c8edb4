"""Small file-system helpers on the Hadoop FileSystem of the session.

They go through Hadoop's API rather than ``os`` so the same code works on
local disks, HDFS and object stores. Only Spark's driver calls them, and
only for metadata (existence checks, folder listings, markers).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark reports file paths (scheme included, e.g. ``file:/x``)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path`` (empty when it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())


def write_marker(spark: SparkSession, path: str, name: str = "_SUCCESS") -> None:
    fs, p = _fs_and_path(spark, path.rstrip("/") + "/" + name)
    fs.create(p, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file as a whole: it appears under its name once it is complete."""
    fs, p = _fs_and_path(spark, path)
    unfinished = p.suffix("._unfinished")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote themselves."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged data, stream checkpoints and lineage cuts.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    the session names none, a folder below ``spark.sql.warehouse.dir`` - the
    shared table storage of a cluster - is used and registered as the
    checkpoint folder, so jobs never fall back to a machine-local temporary
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = qualified(spark, warehouse.rstrip("/") + "/_sluice_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sluice/{label}-{uuid.uuid4().hex[:12]}"
