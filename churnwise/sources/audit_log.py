"""The customer audit log that batch jobs and streams share.

The log is only ever appended to. A row with ``sign`` 1 logs a change; one
with ``sign`` -1 withdraws it, when a change that arrived late shows that it
never applied. The rows that stand are those logged more often than
withdrawn. Every writer appends only the difference between what it found and
what stands, so a change met by several jobs is logged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.sources import store

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("changed_by", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("record_reference", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType([*AUDIT_SCHEMA.fields, T.StructField("sign", T.IntegerType())])


def log_path(warehouse: str) -> str:
    """Where a warehouse keeps its audit log."""
    return f"{warehouse}/audit_log"


def landings(spark: SparkSession, warehouse: str, exclude_batch: str | None = None) -> DataFrame:
    """The logged landings of customers (they have no ``seq``)."""
    log = store.read_appended(spark, log_path(warehouse), LOG_SCHEMA, exclude_batch=exclude_batch)
    return log.where("seq IS NULL").select(*AUDIT_SCHEMA.names)


def standing_changes(spark: SparkSession, warehouse: str, exclude_batch: str | None = None) -> DataFrame:
    """The logged changes that no later entry withdrew, one row per ``seq``."""
    log = store.read_appended(spark, log_path(warehouse), LOG_SCHEMA, exclude_batch=exclude_batch)
    row = F.struct(*[c for c in AUDIT_SCHEMA.names if c != "seq"])
    return (
        log.where("seq IS NOT NULL")
        .groupBy("seq")
        .agg(F.sum("sign").alias("_net"), F.max(F.when(F.col("sign") > 0, row)).alias("_row"))
        .where("_net > 0")
        .select(*[F.col("seq") if c == "seq" else F.col(f"_row.{c}").alias(c) for c in AUDIT_SCHEMA.names])
    )


def append_landings(rows: DataFrame, warehouse: str, batch_id: str) -> None:
    """Log landed customers once per batch."""
    store.append_once(
        rows.select(*AUDIT_SCHEMA.names).withColumn("sign", F.lit(1)), log_path(warehouse), batch_id
    )


def append_changes(applied: DataFrame, examined: DataFrame, warehouse: str, batch_id: str) -> None:
    """Bring the log in line with ``applied``, the audit rows that hold among
    the ``examined`` changes (a ``seq`` column). Other changes stay as logged."""
    logged = standing_changes(applied.sparkSession, warehouse, exclude_batch=batch_id).join(
        examined.select("seq").distinct(), "seq", "left_semi"
    )
    added = applied.join(logged, "seq", "left_anti").withColumn("sign", F.lit(1))
    withdrawn = logged.join(applied, "seq", "left_anti").withColumn("sign", F.lit(-1))
    store.append_once(
        added.unionByName(withdrawn).select(*LOG_SCHEMA.names), log_path(warehouse), batch_id
    )


def customer_trail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per customer record: logged operations of each kind and the last one.

    A landing comes before every change; ``last_seq``, ``last_changed_by`` and
    ``last_changed_at`` stay NULL where only the landing is logged.
    """
    rows = landings(spark, warehouse).unionByName(standing_changes(spark, warehouse))
    operation = F.col("operation_type")
    last = F.struct(
        operation.alias("operation"), "seq", *[F.when(F.col("seq").isNotNull(), F.col(c)).alias(c)
                                             for c in ("changed_by", "changed_at")]
    )
    return rows.groupBy("record_reference").agg(
        F.count_if(operation == "INSERT").alias("inserts"),
        F.count_if(operation == "UPDATE").alias("updates"),
        F.count_if(operation == "DELETE").alias("deletes"),
        F.max_by(last, F.struct(F.col("seq").isNotNull(), "seq")).alias("_last"),
    ).select(
        "record_reference", "inserts", "updates", "deletes",
        F.col("_last.operation").alias("last_operation"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.changed_by").alias("last_changed_by"),
        F.col("_last.changed_at").alias("last_changed_at"),
    )
