"""Where a run keeps its tables, and a session builder for the command line.

Tables written by the engine live in a shared warehouse folder. It is taken
from the session setting ``churnwise.warehouse.dir`` or, failing that, from
a folder inside ``spark.checkpoint.dir``, the shared folder the cluster
names for reliable checkpoints. Only a local session with neither setting
gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import __version__

WAREHOUSE_CONF = "spark.churnwise.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="churnwise-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """The folder under which the engine keeps its tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        checkpoint_dir(spark)
        return root.rstrip("/")
    # Versioned, so a newer table layout never mixes with an older one.
    return f"{checkpoint_dir(spark).rstrip('/')}/churnwise-warehouse/v{__version__}"


def warehouse_for(spark: SparkSession, feeds_dir: str) -> str:
    """A warehouse folder of its own for each input folder, so runs over
    different inputs never mix their tables. A path with a scheme means the
    same folder wherever the job is started."""
    where = feeds_dir.rstrip("/") if ":/" in feeds_dir else os.path.abspath(feeds_dir)
    digest = hashlib.sha1(where.encode()).hexdigest()[:10]
    return f"{warehouse_root(spark)}/{os.path.basename(where) or 'feeds'}-{digest}"


def delivery_id(spark: SparkSession, feeds_dir: str) -> str:
    """Identity of what now lies in ``feeds_dir``: it changes with any file's
    name, size or modification time. Only the listing is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(feeds_dir)
             .select(F.xxhash64(F.regexp_extract("path", "[^/]*$", 0), "length", "modificationTime").alias("file")))
    total = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("file").alias("files")).first()
    return hashlib.sha1(f"{total['n']}-{total['files']}".encode()).hexdigest()[:12]


def build_session(app_name: str = "churnwise", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on (skew-join splitting, partition
    coalescing), UTC time and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the checkpoint folder and read it
    back, cutting the lineage.

    A reliable ``checkpoint()`` computes its input twice (once to count,
    once to save); this computes it once. The folder is unique per call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/churnwise-materialized/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
