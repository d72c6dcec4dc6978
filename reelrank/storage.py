"""Writing and reading the tables jobs produce.

Every write goes to a new folder under :func:`reelrank.session.output_root`
and is published by a small marker file once it is complete.  A published
folder never changes, so jobs that run at the same time, retrains and runs over
other inputs do not disturb anyone who still reads an earlier version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelrank.session import output_root

MARKERS = "_published"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               path: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of table ``name`` and return the written rows.

    Reading the table back cuts the lineage, so later steps start from the
    stored rows instead of recomputing the plan.  With ``path``, the rows go to
    exactly that new folder and are not published.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    target = path or f"{table_path(spark, name)}/{version}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if path is None:
        write_marker(spark, f"{table_path(spark, name)}/{MARKERS}/{version}", target)
    return spark.read.parquet(target).select(*df.columns)


def read_saved(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest published version of table ``name``; None before the first."""
    versions = read_markers(spark, f"{table_path(spark, name)}/{MARKERS}", newest=True)
    return spark.read.parquet(versions[0]) if versions else None


def built_once(spark: SparkSession, root: str, build: Callable[[str], None]) -> str:
    """The published folder under ``root``; when there is none, ``build`` fills a new one first.

    When two jobs build at the same time, the first to finish is published and
    both use it.
    """
    marker = f"{root}/{MARKERS}"
    if not read_markers(spark, marker):
        own = f"{root}/{uuid.uuid4().hex}"
        build(own)
        write_marker(spark, f"{marker}/folder", own)
    return read_markers(spark, marker)[0]


def write_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path`` holding ``text``; False when it exists, and then it is left as it is.

    A job that writes its output to a folder of its own and names that folder
    in a marker publishes all of it at once, and only once.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        out = files.create(target, False)
    except Py4JJavaError as error:
        if files.exists(target):
            return False
        raise error
    out.write(text.encode())
    out.close()
    return True


def _markers(spark: SparkSession, folder: str) -> tuple:
    """The file system of ``folder`` and the paths of its markers, in the order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return files, []
    found = [f.getPath() for f in files.listStatus(path) if f.getLen() and not f.getPath().getName().startswith(".")]
    return files, sorted(found, key=lambda p: p.getName())


def marker_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of all markers in ``folder``, in order."""
    return [p.getName() for p in _markers(spark, folder)[1]]


def read_markers(spark: SparkSession, folder: str, newest: bool = False) -> list[str]:
    """The texts of all markers in ``folder``, in the order of their names, or only that of the last name."""
    files, found = _markers(spark, folder)
    texts = []
    for marker in found[-1:] if newest else found:
        stream = files.open(marker)
        texts.append(bytes(stream.readAllBytes()).decode())
        stream.close()
    return texts
