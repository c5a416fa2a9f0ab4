"""Where jobs put intermediate data, and how they cut long lineages.

Intermediate data goes under the shared folder that the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so
that it survives the loss of the executor that wrote it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session that names none gets one in its warehouse folder. On a
    cluster that would be a folder of one machine, so the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/kwtally/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes df once into the checkpoint folder and reads it from there.

    Later actions reuse the saved rows instead of recomputing them, and a lost
    executor costs no recomputation of the steps before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the shuffle files of every query set up meanwhile as soon as it has run.

    Otherwise they stay until the driver happens to collect its garbage, and jobs
    of many steps pile them up.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something exists at path, on whatever file system it names."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def add_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file, by which a writer can tell its own folders from others."""
    hadoop_path, fs = _fs(spark, path)
    fs.create(hadoop_path, False).close()


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Makes the complete folder written stand at path.

    What stood there is kept under a name of its own beside it. Readers find
    either the whole earlier folder or the whole new one, but for the moment
    between two renames.
    """
    source, fs = _fs(spark, written)
    target, _ = _fs(spark, path)
    if fs.exists(target):
        kept, _ = _fs(spark, f"{path.rstrip('/')}_replaced-{time.time_ns()}")
        if not fs.rename(target, kept):
            raise OSError(f"cannot set aside the earlier {path}")
    if not fs.rename(source, target):
        raise OSError(f"cannot put {written} in the place of {path}")
