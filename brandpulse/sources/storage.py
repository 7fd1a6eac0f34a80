"""Where jobs store tables: below the cluster's shared checkpoint folder.

The folder comes from the session setting ``spark.checkpoint.dir`` (a
shared file system on a cluster). Stored datasets are keyed by the input
folder they were built from, so reruns over the same input replace their
own output and never touch another input's.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables.

    A local session that names none gets a fresh temporary folder, since its
    driver and executors are one process. On a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="brandpulse-"))
    return spark.sparkContext.getCheckpointDir()


def dataset_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """Stable folder for tables derived from input folder ``source``."""
    key = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "brandpulse", key, *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run's intermediate files."""
    return os.path.join(shared_root(spark), "brandpulse", "runs", uuid.uuid4().hex, *parts)


_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


@contextmanager
def job_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that :func:`materialize` writes inside the block are removed at its end.

    So nothing that still reads them may leave the block. Other jobs' tables, running
    or finished, are never touched.
    """
    folder = run_dir(spark)
    outer = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(outer)
        path, files = _file_system(spark, folder)
        files.delete(path, True)


def finished(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows of ``build()`` as a table; what it materialized on the way is removed."""
    target = run_dir(spark, "result")
    with job_tables(spark):
        df = build()
        df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


_made: set[str] = set()


def made_here(path: str) -> str:
    """Note that this process makes ``path``, so that :func:`remove_made` may remove it."""
    _made.add(path)
    return path


def remove_made(spark: SparkSession, path: str, inside: str = "") -> bool:
    """Remove what this process made at ``path``, or only the folder ``inside`` it; leave what others made."""
    if path not in _made:
        return False
    found, files = _file_system(spark, os.path.join(path, inside) if inside else path)
    return files.delete(found, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several branches of a plan
    read (report rows feeding the channel steps, session tables feeding
    several reports). The rows are written as a parquet table in a fresh
    folder under ``spark.checkpoint.dir`` and read back: one computation
    (an eager ``checkpoint()`` of an unpersisted plan computes it twice),
    columnar storage with statistics, and it survives executor loss.
    """
    spark = df.sparkSession
    folder = os.path.join(_job_folder.get() or run_dir(spark), uuid.uuid4().hex)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``, hidden ones left out; empty if there is no such folder."""
    path, files = _file_system(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return [n for n in names if not n.startswith((".", "_"))]


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Make a small file that readers see whole or not at all; it must not exist yet."""
    final, files = _file_system(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if files.exists(final) or not files.rename(draft, final):
        raise FileExistsError(f"{path} was written by another run")
