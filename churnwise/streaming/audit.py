"""Writing the customer audit log continuously from the change feed.

Changes may arrive out of ``seq`` order, and a late change can alter the
outcome of a later one that was already audited (a late INSERT makes a
later INSERT of the same key a conflict). So each micro-batch adds its
changes to the stream's change store and recomputes the outcomes of the
changes whose keys it touches: a change's outcome depends only on the
earlier changes of its keys and of keys linked to them by key-changing
updates, so every other outcome stands. Only the difference from what is
already logged goes to the audit log, which the batch jobs share: rows for
newly applied changes and withdrawals of any that no longer apply. The rows
that stand equal the batch audit once the stream is drained. Audit ids are
change seqs, so a replayed epoch reproduces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import changes as ch
from churnwise.sources import audit_log, store
from churnwise.sources.schemas import CUSTOMER_CHANGES
from churnwise.streaming.common import run_to_end, stream_feed
from churnwise.session import materialize


def _tables(warehouse: str) -> dict[str, str]:
    return {
        "changes": f"{warehouse}/stream/customer_changes",
        "checkpoint": f"{warehouse}/stream/checkpoints/customer_audit",
    }


def _keys(changes: DataFrame) -> DataFrame:
    old = changes.select(F.lower("old_customer_id").alias("key"))
    new = changes.select(F.lower("customer_id").alias("key"))
    return old.unionByName(new).where(F.col("key").isNotNull()).distinct()


def affected_changes(received: DataFrame, batch: DataFrame) -> DataFrame:
    """Every received change on a key the batch touches, or on a key linked
    to one through key-changing updates (found by widening the key set until
    it stops growing)."""
    moves = materialize(
        received.where(
            (F.col("op") == "UPDATE")
            & (F.lower("old_customer_id") != F.lower("customer_id"))
        ).select(F.lower("old_customer_id").alias("a"), F.lower("customer_id").alias("b"))
    )
    keys = materialize(_keys(batch))
    size = keys.count()
    while True:
        linked = moves.join(keys.withColumnRenamed("key", "a"), "a", "left_semi").select(
            F.col("b").alias("key")
        ).unionByName(
            moves.join(keys.withColumnRenamed("key", "b"), "b", "left_semi").select(
                F.col("a").alias("key")
            )
        )
        wider = materialize(keys.unionByName(linked).distinct())
        grown = wider.count()
        keys = wider
        if grown == size:
            break
        size = grown
    by_old = received.join(keys, F.lower(received["old_customer_id"]) == keys["key"], "left_semi")
    by_new = received.join(keys, F.lower(received["customer_id"]) == keys["key"], "left_semi")
    return by_old.unionByName(by_new).distinct()


def audit_batch(batch: DataFrame, epoch: int, dimension: DataFrame, warehouse: str) -> None:
    """One micro-batch: store the changes, recompute what they affect, log the difference."""
    spark = batch.sparkSession
    t = _tables(warehouse)
    tag = f"epoch-{epoch}"
    store.append_once(batch, t["changes"], tag)
    received = store.read_appended(spark, t["changes"], CUSTOMER_CHANGES)
    touched = materialize(affected_changes(received, batch))
    current = materialize(ch.audit_changes(ch.change_outcomes(dimension, touched)))
    audit_log.append_changes(current, touched, warehouse, f"stream-{tag}")


def stream_customer_audit(
    spark: SparkSession,
    feeds_dir: str,
    dimension: DataFrame,
    warehouse: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain the change stream into the audit log; returns the changes that stand.

    ``dimension`` is the customer dimension the changes apply to.
    """
    dimension = materialize(dimension)
    changes = stream_feed(spark, feeds_dir, "customer_changes", max_files_per_trigger)
    run_to_end(
        changes,
        lambda batch, epoch: audit_batch(batch, epoch, dimension, warehouse),
        _tables(warehouse)["checkpoint"],
    )
    return audit_log.standing_changes(spark, warehouse)
