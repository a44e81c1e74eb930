"""Warehouse tables on plain Parquet: snapshots, idempotent appends and the
monthly payment store.

Parquet folders have no transactions, so each table kind gets a write
pattern that keeps reruns harmless and readers consistent:

* a snapshot write goes to a fresh ``version=`` folder, is checked, and
  only then recorded in the table's ``_commits`` log; readers open the last
  committed version, so they never see a half-written table, and a reader
  still holding an older version keeps working because no file it lists is
  ever rewritten;
* an append writes one ``batch_id=`` partition and records the batch in the
  table's ``_batches`` log; a batch already recorded is skipped, a batch that
  failed part-way is replaced on retry (dynamic partition overwrite), and
  readers only see recorded batches;
* what one run writes to several tables is published together: one entry in the
  warehouse's ``_published`` log, written last, names all of its versions and
  batches, so a run stopped anywhere before it changes nothing for readers;
* payments are a snapshot split by ``month=`` partition, so a date-range read
  lists only the months it overlaps.

The logs hold one small row per write, so they grow with the number of
runs and batches, never with the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import month_of

#: Ids are long random texts, which take a third less room than with Spark's default.
_COMPRESSION = {"compression": "zstd"}

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)
_BATCH_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("committed_at", T.TimestampNTZType())]
)

_PUBLISHED_SCHEMA = T.StructType([T.StructField("table", T.StringType()), *_COMMIT_SCHEMA.fields])


@dataclass(frozen=True)
class Staged:
    """Rows written to a table but not published: a snapshot's version or a batch."""

    table_path: str
    run_id: str
    version: str
    rows: DataFrame


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def try_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def replace_snapshot(
    df: DataFrame,
    table_path: str,
    run_id: str,
    validate: Callable[[DataFrame], None] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as the new current version of a snapshot table.

    ``validate`` sees the written rows before they are published and raises
    to stop the run; the previous version then stays current. Returns the
    written rows, read back (lineage cut at the write).
    """
    staged = stage_snapshot(df, table_path, run_id, validate, options)
    commit = df.sparkSession.createDataFrame([(run_id, staged.version, _now())], _COMMIT_SCHEMA)
    commit.write.mode("append").parquet(f"{table_path}/_commits")
    return staged.rows


def stage_snapshot(
    df: DataFrame,
    table_path: str,
    run_id: str,
    validate: Callable[[DataFrame], None] | None = None,
    options: dict[str, str] | None = None,
) -> Staged:
    """``replace_snapshot`` up to the point of publishing."""
    spark = df.sparkSession
    version = f"{run_id}-{uuid.uuid4().hex[:12]}"
    target = f"{table_path}/version={version}"
    df.write.mode("errorifexists").options(**_COMPRESSION, **(options or {})).parquet(target)
    written = spark.read.schema(df.schema).parquet(target)
    if validate is not None:
        validate(written)
    return Staged(table_path, run_id, version, written)


def publish(spark: SparkSession, warehouse: str, staged: list[Staged]) -> None:
    """Publish staged tables of one warehouse folder together, by one file."""
    now = _now()
    entries = [(s.table_path.rsplit("/", 1)[1], s.run_id, s.version, now) for s in staged]
    entry = spark.createDataFrame(entries, _PUBLISHED_SCHEMA).coalesce(1)
    entry.write.mode("append").parquet(f"{warehouse}/_published")


def _published(spark: SparkSession, table_path: str) -> DataFrame | None:
    """What ``publish`` recorded for one table."""
    warehouse, table = table_path.rsplit("/", 1)
    log = try_read(spark, f"{warehouse}/_published", _PUBLISHED_SCHEMA)
    return None if log is None else log.where(F.col("table") == table).drop("table")


def _both(first: DataFrame | None, second: DataFrame | None) -> DataFrame | None:
    return first if second is None else second if first is None else first.unionByName(second)


def current_version(spark: SparkSession, table_path: str, until_run: str | None = None) -> str | None:
    """The last committed version of a snapshot table, or the last one of the runs
    up to ``until_run`` where run ids sort by time (one small read)."""
    commits = _both(try_read(spark, f"{table_path}/_commits", _COMMIT_SCHEMA), _published(spark, table_path))
    if commits is None:
        return None
    if until_run is not None:
        commits = commits.where(F.col("run_id") <= until_run)
    last = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    return None if last is None else last["version"]


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The last committed version of a snapshot table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {table_path}")
    return spark.read.parquet(f"{table_path}/version={version}")


def _committed(spark: SparkSession, log_path: str) -> DataFrame | None:
    published = _published(spark, log_path.removesuffix("/_batches"))
    if published is not None:
        published = published.select(F.col("version").alias("batch_id"), "committed_at")
    return _both(try_read(spark, log_path, _BATCH_SCHEMA), published)


def is_committed(spark: SparkSession, log_path: str, batch_id: str) -> bool:
    """Whether a batch id is recorded in a commit log."""
    log = _committed(spark, log_path)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def has_batches(spark: SparkSession, table_path: str, exclude_batch: str) -> bool:
    """Whether an append-only table holds recorded batches other than one."""
    log = _committed(spark, f"{table_path}/_batches")
    return log is not None and not log.where(F.col("batch_id") != exclude_batch).isEmpty()


def record_batch(spark: SparkSession, table_path: str, batch_id: str) -> None:
    """Let readers see a batch that ``stage_batch`` wrote."""
    _commit(spark, f"{table_path}/_batches", batch_id)


def _commit(spark: SparkSession, log_path: str, batch_id: str) -> None:
    spark.createDataFrame([(batch_id, _now())], _BATCH_SCHEMA).write.mode("append").parquet(log_path)


def append_once(
    df: DataFrame, table_path: str, batch_id: str,
    partition_by: tuple[str, ...] = (), bloom_filter: str | None = None,
) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch is already
    recorded; returns whether it wrote. A retry after a failed attempt
    replaces the partial batch. ``bloom_filter`` names a column to look rows
    up by."""
    log = f"{table_path}/_batches"
    if is_committed(df.sparkSession, log, batch_id):
        return False
    stage_batch(df, table_path, batch_id, partition_by, bloom_filter)
    _commit(df.sparkSession, log, batch_id)
    return True


def stage_batch(
    df: DataFrame, table_path: str, batch_id: str,
    partition_by: tuple[str, ...] = (), bloom_filter: str | None = None,
) -> Staged:
    """``append_once`` up to the point of recording the batch."""
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**_COMPRESSION)
    if bloom_filter:
        writer = writer.option(f"parquet.bloom.filter.enabled#{bloom_filter}", "true")
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")  # no larger than the file's rows need
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(table_path)
    return Staged(table_path, batch_id, batch_id, df)


def append_unseen(df: DataFrame, table_path: str, key: str, batch_id: str, ignoring: tuple[str, ...] = ()) -> bool:
    """``append_once`` for the rows that no other batch has stored as they are,
    whatever the columns ``ignoring`` say. Only stored rows of the batch's own keys
    are compared."""
    stored = read_appended(df.sparkSession, table_path, df.schema, exclude_batch=batch_id)
    compared = [c for c in df.columns if c not in ignoring]
    digest = F.xxhash64(*compared)
    seen = stored.select(key, digest.alias("_row")).join(df.select(key).distinct(), key, "left_semi").select("_row").distinct()
    new = df.withColumn("_row", digest).join(seen, "_row", "left_anti").select(*df.columns)
    return append_once(new, table_path, batch_id)


def withdraw(keys: DataFrame, table_path: str, batch_id: str) -> bool:
    """Record that the stored rows with these keys no longer stand."""
    return append_once(keys, f"{table_path}/_withdrawn", batch_id)


def read_standing(
    spark: SparkSession, table_path: str, schema: T.StructType, keys: list[str], **batches: str | None
) -> DataFrame:
    """``read_appended`` without the rows whose ``keys`` were withdrawn."""
    rows = read_appended(spark, table_path, schema, **batches)
    gone = read_appended(spark, f"{table_path}/_withdrawn", T.StructType([schema[k] for k in keys]))
    return rows.join(gone.distinct(), keys, "left_anti").select(*schema.names)


def read_appended(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    exclude_batch: str | None = None,
    batch_prefix: str | None = None,
) -> DataFrame:
    """The recorded batches of an append-only table (empty if none), without
    ``batch_id``.

    ``exclude_batch`` leaves out one batch, so a job can compare against the
    table as it stood before its own batch; ``batch_prefix`` keeps only the
    batches of one writer.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])
    df = try_read(spark, table_path, full)
    log = _committed(spark, f"{table_path}/_batches")
    if df is None or log is None:
        # The filter lets Spark see that there are no rows, and drop joins with them.
        return spark.createDataFrame([], schema).where(F.lit(False))
    df = df.join(log.select("batch_id"), "batch_id", "left_semi")
    if exclude_batch is not None:
        df = df.where(F.col("batch_id") != exclude_batch)
    if batch_prefix is not None:
        df = df.where(F.col("batch_id").startswith(batch_prefix))
    return df.drop("batch_id")


def read_batch(spark: SparkSession, table_path: str, schema: T.StructType, batch_id: str) -> DataFrame:
    """The rows of one batch of an append-only table, recorded or not."""
    df = try_read(spark, table_path, T.StructType([*schema.fields, T.StructField("batch_id", T.StringType())]))
    if df is None:
        return spark.createDataFrame([], schema).where(F.lit(False))
    return df.where(F.col("batch_id") == batch_id).select(*schema.names)


def write_monthly(df: DataFrame, table_path: str, date_col: str, load_id: str) -> bool:
    """Publish ``df`` as the store's rows, split by the month of ``date_col``
    (``month=YYYY-MM-01``); returns whether it wrote.

    All months appear together, once the whole version is written. The load
    that is current already is not written again. Callers reject dates
    outside the store's calendar first. The rebalance hint clusters rows by
    month, so each task writes few files, while adaptive execution splits a
    month too large for one task.
    """
    spark = df.sparkSession
    if (current_version(spark, table_path) or "").startswith(f"{load_id}-"):
        return False
    version = f"{load_id}-{uuid.uuid4().hex[:12]}"
    (
        df.withColumn("month", month_of(date_col))
        .hint("rebalance", "month")
        .write.options(**_COMPRESSION).partitionBy("month")
        .parquet(f"{table_path}/version={version}")
    )
    commit = spark.createDataFrame([(load_id, version, _now())], _COMMIT_SCHEMA)
    commit.write.mode("append").parquet(f"{table_path}/_commits")
    return True


def _read_months(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The current version of a monthly store, ``month`` last (empty if it
    holds no rows)."""
    full = T.StructType([f for f in schema.fields if f.name != "month"] + [T.StructField("month", T.DateType())])
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed load under {table_path}")
    return spark.read.schema(full).parquet(f"{table_path}/version={version}")


def read_monthly(
    spark: SparkSession, table_path: str, schema: T.StructType
) -> DataFrame:
    """Every stored row of a monthly store, with ``month`` as stored."""
    return _read_months(spark, table_path, schema).select(*schema.names)


def scan_date_range(
    spark: SparkSession, table_path: str, schema: T.StructType, date_col: str,
    lo: dt.date, hi: dt.date,
) -> DataFrame:
    """Rows with ``lo <= date <= hi`` (inclusive) from a monthly store.

    The filter on the ``month`` partition column lets Spark list only the
    overlapping months; the date filter alone would scan every month.
    """
    first_month = dt.date(lo.year, lo.month, 1)
    return (
        _read_months(spark, table_path, schema)
        .where(F.col("month").between(F.lit(first_month), F.lit(hi)))
        .where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV into a new folder; timestamps to the microsecond. Row order
    is kept when the frame is sorted, as part files follow the sort."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
