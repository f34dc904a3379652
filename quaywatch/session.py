"""Session-level settings the jobs rely on.

Jobs that cut lineage or keep streaming state write under the shared folder
named by ``spark.checkpoint.dir``.  It is read from the session; only a local
session without it gets a fresh private folder, so tests and single-machine
runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Order: the ``spark.checkpoint.dir`` setting, then a checkpoint folder already
    set on the SparkContext.  A local-mode session with neither gets a new
    folder, which is also registered as the context's checkpoint folder.  A
    cluster session with neither is an error: state kept on one machine would
    not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="quaywatch-")
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not ctx_dir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bucketed(df: DataFrame, keys, buckets: int, name: str) -> DataFrame:
    """Write ``df`` once as a table bucketed and sorted on ``keys`` in a new run folder, and read it back.

    Scans of the table report the hash partitioning of ``keys``, so joins and
    aggregations on ``keys`` over it (or over filters of it) need no shuffle.
    Rows are first hash-partitioned into ``buckets`` partitions, so each
    writer task produces exactly one file per bucket.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    out = spark.table(table)
    # The frame keeps the resolved relation (files and bucket spec); the catalog
    # entry of this external, run-private table is not needed any more.
    spark.sql(f"DROP TABLE {table}")
    return out


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet into a new run folder and return a frame reading it.

    Used where a plan would otherwise evaluate an expensive input (parsed
    JSON documents) more than once, and to cut the lineage of iterative jobs:
    every consumer reads the written files, and a lost executor re-reads them
    instead of repeating the work.  One job writes the data (a reliable RDD
    checkpoint would compute it twice, once to count and once to write).
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_derived: dict[tuple[str, ...], str] = {}


def derived_folder(spark: SparkSession, source: str, name: str, write: Callable[[str], None]) -> str:
    """The folder that ``write(folder)`` filled from the files now under ``source``.

    A session writes it once; it is written anew when a file of ``source`` was
    added, removed or changed, or when the folder is gone.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    version = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    key = (checkpoint_root(spark), source, name, *map(str, version))
    if key in _derived:
        try:
            spark.read.text(_derived[key])
            return _derived[key]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    folder = run_folder(spark, name)
    write(folder)
    _derived[key] = folder
    return folder
