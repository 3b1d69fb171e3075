"""Session-level helpers: where jobs keep their state, and file-system checks.

Jobs that cut lineage or must resume after a stop write their intermediate
tables under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session and never invented here, so a job never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for job state (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job``."""
    return f"{state_root(spark)}/tradeflow/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly distributed) file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file (not a folder) on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, replacing nothing: ``path`` must be new."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by :func:`write_text_file`."""
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def content_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30,
          "t": 1 << 40, "tb": 1 << 40}


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; -1 when broadcasting is off."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")).strip().lower()
    digits = text.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = text[len(digits):] or "b"
    value = int(digits)
    return -1 if value < 0 else value * _UNITS[unit]
