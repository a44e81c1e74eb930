"""Applying the customer change feed in place, and the audit trail it leaves.

Changes apply in ascending ``seq`` (copies of a seq count once); keys match
case-insensitively and are stored in lower case.

* INSERT adds its key unless the key exists (``key_conflict``);
* UPDATE needs its old key (else ``missing_key``), moves the row to the new
  key and replaces every attribute, NULLs included, unless the new key
  belongs to another row (``key_conflict``);
* DELETE removes its old key's row (else ``missing_key``).

A change whose needed key is NULL cannot touch a row and counts as
``missing_key``.

The outcome of a change depends only on the existence of its keys just
before it. For a key that never takes part in a key-changing UPDATE that
existence is the effect of the last INSERT or DELETE before it (an INSERT
always leaves the key present, a DELETE absent, whatever their outcome), so
a running window per key decides every outcome in one pass. Keys linked by
key-changing updates form small connected components (found by iterative
label propagation); each component is replayed in order by a grouped
pandas function, since its keys' histories interleave. The final
dimension is derived from the applied changes with an aggregate: per key,
the last applied change touching it decides whether the row is present and
which attributes it holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions import norm_id
from churnwise.sources.schemas import CUSTOMER_ATTRIBUTES
from churnwise.operators.components import connected_components
from churnwise.session import materialize

APPLIED, MISSING_KEY, KEY_CONFLICT = "applied", "missing_key", "key_conflict"
DIMENSION_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq, with lower-case keys ``_old`` and ``_new``."""
    return (
        changes.dropDuplicates(["seq"])
        .withColumn("_old", norm_id("old_customer_id"))
        .withColumn("_new", norm_id("customer_id"))
    )


def _target_key() -> Column:
    """The key a change must find or claim: the new key of an INSERT, the old
    key of an UPDATE or DELETE."""
    return F.when(F.col("op") == "INSERT", F.col("_new")).otherwise(F.col("_old"))


def _moves_key() -> Column:
    return (
        (F.col("op") == "UPDATE") & F.col("_old").isNotNull() & F.col("_new").isNotNull()
        & (F.col("_old") != F.col("_new"))
    )


def _linked_components(moves: DataFrame) -> DataFrame:
    """``key, component`` for keys joined by key-changing updates; the
    component is the smallest key reachable."""
    return connected_components(moves.select("_old", "_new")).toDF("key", "component")


def _window_outcomes(changes: DataFrame, present: DataFrame) -> DataFrame:
    """Outcomes of changes whose keys never move, by a running window per key."""
    keyed = changes.withColumn("_key", _target_key()).join(
        present.select(F.col("customer_id").alias("_key"), F.lit(True).alias("_initially")),
        "_key",
        "left",
    )
    sets = (
        F.when((F.col("op") == "INSERT") & F.col("_key").isNotNull(), F.lit(True))
        .when((F.col("op") == "DELETE") & F.col("_key").isNotNull(), F.lit(False))
    )
    before = Window.partitionBy("_key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(sets, ignorenulls=True).over(before), F.col("_initially"), F.lit(False))
    outcome = (
        F.when(F.col("_key").isNull() | ~F.col("op").isin("INSERT", "UPDATE", "DELETE"), F.lit(MISSING_KEY))
        .when(F.col("op") == "INSERT", F.when(F.col("_exists"), F.lit(KEY_CONFLICT)).otherwise(F.lit(APPLIED)))
        .when(~F.col("_exists"), F.lit(MISSING_KEY))
        .when((F.col("op") == "UPDATE") & F.col("_new").isNull(), F.lit(MISSING_KEY))
        .otherwise(F.lit(APPLIED))
    )
    return keyed.withColumn("_exists", exists).select("seq", outcome.alias("outcome"))


_OUTCOME_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("outcome", T.StringType())]
)


def component_replayer():
    """The grouped-pandas function that replays one component's changes in
    seq order against its keys.

    It is built inside this factory so that Spark ships it to the Python
    workers by value: executors need pandas, not this package.
    """
    applied, missing, conflict = APPLIED, MISSING_KEY, KEY_CONFLICT

    def replay(changes: pd.DataFrame, present: pd.DataFrame) -> pd.DataFrame:
        exists = {k: True for k in present["customer_id"]}
        out = []
        for row in changes.sort_values("seq").itertuples(index=False):
            op, old, new = row.op, row.old_key, row.new_key
            if op == "INSERT":
                if new is None:
                    result = missing
                elif exists.get(new, False):
                    result = conflict
                else:
                    result, exists[new] = applied, True
            elif op in ("UPDATE", "DELETE"):
                if old is None or not exists.get(old, False):
                    result = missing
                elif op == "DELETE":
                    result, exists[old] = applied, False
                elif new is None:
                    result = missing
                elif new != old and exists.get(new, False):
                    result = conflict
                else:
                    exists[old] = False
                    result, exists[new] = applied, True
            else:
                result = missing
            out.append((row.seq, result))
        return pd.DataFrame(out, columns=["seq", "outcome"])

    return replay


def change_outcomes(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct change with its ``outcome`` (applied, missing_key or
    key_conflict) and lower-case keys ``_old``/``_new``."""
    distinct = materialize(distinct_changes(changes))
    present = dimension.select(norm_id("customer_id").alias("customer_id")).distinct()
    moves = distinct.where(_moves_key())
    if moves.limit(1).count() == 0:
        outcomes = _window_outcomes(distinct, present)
        return distinct.join(outcomes, "seq")
    components = _linked_components(moves)
    comp_of = components.withColumnRenamed("key", "_k")
    with_comp = distinct.join(
        comp_of.withColumnRenamed("_k", "_old").withColumnRenamed("component", "_c_old"), "_old", "left"
    ).join(
        comp_of.withColumnRenamed("_k", "_new").withColumnRenamed("component", "_c_new"), "_new", "left"
    ).withColumn("_component", F.coalesce("_c_old", "_c_new")).drop("_c_old", "_c_new")
    linked = with_comp.where(F.col("_component").isNotNull())
    simple = with_comp.where(F.col("_component").isNull()).drop("_component")
    linked_present = present.join(
        components.withColumnRenamed("key", "customer_id"), "customer_id"
    ).withColumnRenamed("component", "_component")
    replayed = (
        linked.select(
            "_component", "seq", "op", F.col("_old").alias("old_key"), F.col("_new").alias("new_key")
        )
        .groupBy("_component")
        .cogroup(linked_present.groupBy("_component"))
        .applyInPandas(component_replayer(), schema=_OUTCOME_SCHEMA)
    )
    outcomes = _window_outcomes(simple, present).unionByName(replayed)
    return distinct.join(outcomes, "seq")


def apply_customer_changes(dimension: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The dimension after every applied change: ``customer_id`` and the
    attributes, one row per customer present at the end."""
    applied = outcomes.where(F.col("outcome") == APPLIED)
    attrs = [F.col(c) for c in CUSTOMER_ATTRIBUTES]
    sets = applied.where(F.col("op") != "DELETE").select(
        F.col("_new").alias("customer_id"), "seq", F.lit(True).alias("present"), *attrs
    )
    removes = applied.where(
        (F.col("op") == "DELETE") | ((F.col("op") == "UPDATE") & (F.col("_old") != F.col("_new")))
    ).select(
        F.col("_old").alias("customer_id"), "seq", F.lit(False).alias("present"),
        *[F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in CUSTOMER_ATTRIBUTES],
    )
    events = sets.unionByName(removes)
    last = events.groupBy("customer_id").agg(
        F.max_by(F.struct("present", *CUSTOMER_ATTRIBUTES), "seq").alias("_last")
    )
    untouched = dimension.select(
        norm_id("customer_id").alias("customer_id"), *CUSTOMER_ATTRIBUTES
    ).join(last.select("customer_id"), "customer_id", "left_anti")
    changed = last.where("_last.present").select(
        "customer_id", *[F.col(f"_last.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES]
    )
    return untouched.unionByName(changed).select(*DIMENSION_COLUMNS)


def dimension_history(dimension: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every version of every customer record with its period of validity.

    A version starts with the landed customer (``from_seq`` NULL) or with an
    applied INSERT or UPDATE, and ends with the next applied change that finds
    the record under its key. Versions without an end are the rows of
    ``apply_customer_changes``.
    """
    applied = outcomes.where(F.col("outcome") == APPLIED)
    landed = dimension.select(
        norm_id("customer_id").alias("customer_id"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(True).alias("_starts"),
        *CUSTOMER_ATTRIBUTES,
    )
    started = applied.where(F.col("op") != "DELETE").select(
        F.col("_new").alias("customer_id"), "seq", "changed_at", F.lit(True).alias("_starts"), *CUSTOMER_ATTRIBUTES
    )
    # An UPDATE that keeps its key ends a version with the row that starts the next.
    ended = applied.where((F.col("op") == "DELETE") | _moves_key()).select(
        F.col("_old").alias("customer_id"), "seq", "changed_at", F.lit(False).alias("_starts")
    )
    events = landed.unionByName(started).unionByName(ended, allowMissingColumns=True)
    later = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("seq").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = F.when(F.col("seq").isNotNull(), F.struct("seq", "changed_at"))
    return (
        events.withColumn("_end", F.last(change, ignorenulls=True).over(later))
        .where("_starts")
        .select(
            "customer_id",
            F.col("seq").alias("from_seq"),
            F.col("_end.seq").alias("to_seq"),
            F.col("changed_at").alias("valid_from"),
            F.col("_end.changed_at").alias("valid_to"),
            *CUSTOMER_ATTRIBUTES,
        )
    )


def audit_changes(outcomes: DataFrame, table: str = "dim_customers") -> DataFrame:
    """One audit row per applied change: the unqualified table name, the
    operation, who and when, and the customer key (the old key of a DELETE,
    else the new key). No attribute values are kept. ``audit_id`` is the
    change's seq, so every writer of the same change agrees on it."""
    return outcomes.where(F.col("outcome") == APPLIED).select(
        F.col("seq").alias("audit_id"),
        "seq",
        F.lit(table).alias("table_name"),
        F.col("op").alias("operation_type"),
        "changed_by",
        "changed_at",
        F.when(F.col("op") == "DELETE", F.col("_old")).otherwise(F.col("_new")).alias(
            "record_reference"
        ),
    )


def change_capture_report(outcomes: DataFrame) -> DataFrame:
    """``seq, op, old_customer_id, customer_id, outcome`` per distinct change."""
    return outcomes.select("seq", "op", "old_customer_id", "customer_id", "outcome")
