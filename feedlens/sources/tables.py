"""Where jobs put their tables and checkpoints, and how they publish them.

All job output lives under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster). Each run writes into a
folder of its own, so a retried run never deletes or appends to another run's
files; the catalog entry is what gets replaced.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Taken from ``spark.checkpoint.dir``, or else from the checkpoint folder set
    on the running context. When neither is set, a session on a single machine
    uses a ``checkpoints`` folder under its warehouse; on a cluster this is an
    error, because machines may not share that folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/") + "/feedlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of ``job`` over ``data_dir``, where a later run finds its tables and checkpoints."""
    return f"{work_root(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, name: str, path: str, fmt: str = "parquet", partition_by=()) -> DataFrame:
    """Write ``df`` to the new folder ``path``, then point table ``name`` at it.

    With ``partition_by``, the rows of each value of these columns get a folder of their own.

    The old table answers until all files are written, also if the write fails.
    Its files are left to the retention policy of the storage. Returns the table
    as read back, which cuts the lineage so later steps never recompute the input.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    df.write.format(fmt).partitionBy(*partition_by).save(path)
    return point_table_at(df.sparkSession, name, path, df.schema, fmt)


def write_bucketed_table(df: DataFrame, name: str, path: str, key: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as table ``name``, one file per hash bucket of ``key``.

    Later joins and groupings on ``key`` between such tables need no shuffle. There
    are as many buckets as the session has shuffle partitions. The old table answers
    until all files are written.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = f"{name}_{uuid.uuid4().hex[:10]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(new)
    forget_table(spark, name)
    spark.sql(f"ALTER TABLE `{new}` RENAME TO `{name}`")
    return spark.table(f"`{name}`")


def point_table_at(spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Make ``name`` the table stored at ``path``, which may still be empty."""
    forget_table(spark, name)
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    return spark.table(f"`{name}`")


def forget_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of an external table; refuse to touch a managed one."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "TEMPORARY":
        spark.catalog.dropTempView(name)
        return
    if kind != "EXTERNAL":
        raise RuntimeError(f"table {name} exists and is {kind}; not replacing it")
    spark.sql(f"DROP TABLE `{name}`")


def publish_views(frames: dict[str, DataFrame]) -> None:
    """Register or replace each frame as a global temporary view."""
    for name, df in frames.items():
        df.createOrReplaceGlobalTempView(name)


def scan_view(spark: SparkSession, name: str) -> DataFrame:
    """Resolve a view published by :func:`publish_views`."""
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return spark.table(f"{db}.{name}")


def scan_table_path(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Load a stored table by path in any supported format."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(path)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return scan_table_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
