"""Keys and defaults: surrogate ids, unique-key conflicts and column defaults.

Surrogate ids are dense and reproducible without a global sort in one task:
rows are hashed into a fixed number of buckets, each bucket is numbered by a
window sorted on the business key, and a tiny table of per-bucket offsets
(one row per bucket, so its size is bounded by the bucket count, not by the
data) is broadcast to shift every bucket into its own id range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions import timestamp_ntz

DEFAULT_ID_BUCKETS = 1024


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    start: int | Column = 0,
    buckets: int = DEFAULT_ID_BUCKETS,
) -> DataFrame:
    """Add ``id_col`` holding exactly ``start+1 .. start+n``.

    ``order_by`` must be unique per row; then every row gets the same id on
    every run, whatever the input partitioning. ``start`` may be a column
    (for example a one-row maximum joined in) or a plain integer.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(buckets)).cast("int")
    with_bucket = df.withColumn("_id_bucket", bucket)
    sizes = with_bucket.groupBy("_id_bucket").agg(F.count(F.lit(1)).alias("_id_rows"))
    # At most `buckets` rows: a single-partition window here is bounded.
    offsets = sizes.select(
        "_id_bucket",
        F.coalesce(
            F.sum("_id_rows").over(
                Window.orderBy("_id_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_id_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    rank = F.row_number().over(Window.partitionBy("_id_bucket").orderBy(*order_by))
    numbered = with_bucket.withColumn("_id_rank", rank)
    return (
        numbered.join(F.broadcast(offsets), "_id_bucket")
        .withColumn(id_col, (start_col + F.col("_id_offset") + F.col("_id_rank")).cast("bigint"))
        .drop("_id_bucket", "_id_offset", "_id_rank")
    )


def check_unique_keys(
    batch: DataFrame, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Keys of an incoming batch that would break a unique constraint.

    A key conflicts when two or more *different* rows hold it (exact copies
    count as one version) or when the stored table already has it. NULL keys
    never conflict. Returns ``key_value, distinct_versions, copies,
    already_stored``; key values compare as text exactly as given.
    """
    keyed = batch.where(F.col(key).isNotNull())
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("distinct_versions"), F.sum("_copies").alias("copies")
    )
    if existing is None:
        return per_key.where("distinct_versions >= 2").withColumn("already_stored", F.lit(False))
    stored = existing.select(F.col(key).cast("string").alias("key_value")).where(
        "key_value IS NOT NULL"
    ).distinct().withColumn("already_stored", F.lit(True))
    return (
        per_key.join(stored, "key_value", "left")
        .withColumn("already_stored", F.coalesce("already_stored", F.lit(False)))
        .where("distinct_versions >= 2 OR already_stored")
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill *omitted* columns with their table default.

    A column that the input carries keeps its value, NULL included, as with
    an INSERT that names the column.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def dimension_defaults(run_ts: dt.datetime) -> dict[str, Column]:
    """Defaults of the customer dimension: status ``ACTIVE`` and the load time."""
    return {
        "customer_status": F.lit("ACTIVE"),
        "created_at": timestamp_ntz(run_ts),
    }


def queue_defaults(run_ts: dt.datetime) -> dict[str, Column]:
    """Defaults of the action queue: status ``PENDING`` and the run time."""
    return {
        "intervention_status": F.lit("PENDING"),
        "created_at": timestamp_ntz(run_ts),
    }
