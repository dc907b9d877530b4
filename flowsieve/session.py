"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or persist intermediate tables (staged splits,
saved models, quarantines, stream checkpoints) write below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "flowsieve", memory: str = "8g") -> SparkSession:
    """A local session configured the way the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a new temporary folder; any other master is an error, because a
    machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="flowsieve-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


#: The folders named since ``temporary_dirs`` was entered, if it was.
_named: ContextVar[list[tuple[str, bool]] | None] = ContextVar("named", default=None)


def run_dir(spark: SparkSession, name: str, lasting: bool = False) -> str:
    """A new, unique folder below the shared folder for one job run.

    ``temporary_dirs`` leaves a ``lasting`` one to the ``temporary_dirs`` around it, if there is one.
    """
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if (named := _named.get()) is not None:
        named.append((path, lasting))
    return path


@contextmanager
def temporary_dirs(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the folders that ``run_dir`` named for this thread meanwhile.

    Tables that were written there can't be read afterwards.
    """
    token = _named.set([])
    try:
        yield
    finally:
        named = _named.get()
        _named.reset(token)
        if (outer := _named.get()) is not None:
            outer += [(path, False) for path, lasting in named if lasting]
        for path in (path for path, lasting in named if not lasting):
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Like a checkpoint, but in compressed columns, which take a fraction of the disk.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
