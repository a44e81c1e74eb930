"""Declared-rule checks and the ten data-quality checks of a nightly run.

Every quality check returns one row ``check_id, passed, violations,
detail`` built from a single aggregate, so a check costs one pass over its
table and never brings rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import PRIORITIES, RISK_LEVELS, STATUSES
from churnwise.functions import norm_id
from churnwise.operators.calendar import month_calendar
from churnwise.operators.conform import CALENDAR_FIRST_DAY, CALENDAR_LAST_DAY
from churnwise.sources.schemas import FEED_KEYS, LENGTH_LIMITS, NOT_NULL, UNIQUE_KEYS
from churnwise.session import materialize


class QualityCheckFailed(RuntimeError):
    pass


def assert_in_range(df: DataFrame, col: str, lo: float, hi: float) -> None:
    """Raise when a non-NULL value of ``col`` lies outside [lo, hi]."""
    c = F.col(col)
    bad = df.agg(F.count_if((c < lo) | (c > hi)).alias("bad")).first()["bad"]
    if bad:
        raise QualityCheckFailed(f"{bad} values of {col} lie outside [{lo}, {hi}]")


def check_constraints(feeds: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """One row per distinct offending row and broken rule of the landed feeds.

    Rules are the warehouse's NOT NULL columns and string length limits in
    Unicode characters; a NULL value passes a length rule. Columns:
    ``table_name, row_key, rule`` with rule ``<column>:not_null`` or
    ``<column>:max_length``. In strict mode the call raises when any
    violation exists.
    """
    parts = []
    for table, df in feeds.items():
        rules = [
            F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")) for c in NOT_NULL.get(table, ())
        ] + [
            F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}:max_length"))
            for c, n in LENGTH_LIMITS.get(table, ())
        ]
        if not rules:
            continue
        broken = df.distinct().select(
            F.lit(table).alias("table_name"),
            F.col(FEED_KEYS[table]).cast("string").alias("row_key"),
            F.explode(F.array_compact(F.array(*rules))).alias("rule"),
        )
        parts.append(broken)
    result = reduce(DataFrame.unionByName, parts)
    if strict:
        found = result.limit(1).count()
        if found:
            raise QualityCheckFailed("landed rows break declared column rules")
    return result


def breaks_rule(table: str) -> Column:
    """Whether a row breaks a declared rule of its table on its own: a NULL or
    over-long column, a payment outside the store's calendar, or an unknown
    priority or status in the action queue. NULL passes all but the first."""
    broken = [F.col(c).isNull() for c in NOT_NULL.get(table, ())]
    broken += [F.char_length(F.col(c)) > n for c, n in LENGTH_LIMITS.get(table, ())]
    if table == "raw_transactions":
        broken.append(~F.col("transaction_date").between(F.lit(CALENDAR_FIRST_DAY), F.lit(CALENDAR_LAST_DAY)))
    if table == "retention_interventions":
        broken.append(~F.col("intervention_priority").isin(*PRIORITIES))
        broken.append(~F.col("intervention_status").isin(*STATUSES))
    return reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in broken], F.lit(False))


def count_breaking_rows(rows: DataFrame, table: str) -> tuple[int, int]:
    """Rows of a load, and those that break a rule of ``table``. Where the
    table's key is unique, every row of a repeated key breaks it."""
    key = UNIQUE_KEYS.get(table)
    checked = rows.select(F.col(key) if key else F.lit(None).alias("_none"), breaks_rule(table).alias("_breaks"))
    totals = (F.count(F.lit(1)).alias("offered"), F.count_if("_breaks").alias("breaking"))
    if key:
        repeated = F.col(key).isNotNull() & (F.col("offered") > 1)
        checked = checked.groupBy(key).agg(*totals)
        totals = (
            F.coalesce(F.sum("offered"), F.lit(0)),
            F.coalesce(F.sum(F.when(repeated, F.col("offered")).otherwise(F.col("breaking"))), F.lit(0)),
        )
    offered, breaking = checked.agg(*totals).first()
    return offered, breaking


def _result(agg: DataFrame, check_id: str, passed: Column, violations: Column, detail: Column) -> DataFrame:
    return agg.select(
        F.lit(check_id).alias("check_id"),
        passed.alias("passed"),
        violations.cast("bigint").alias("violations"),
        detail.alias("detail"),
    )


def _count_check(df: DataFrame, check_id: str, bad: Column, what: str) -> DataFrame:
    agg = df.agg(F.count_if(bad).alias("v"))
    v = F.col("v")
    return _result(agg, check_id, v == 0, v, F.format_string(f"%d {what}", v))


def dq_feature_coverage(dimension: DataFrame, features: DataFrame) -> DataFrame:
    """Dimension customers without a feature row (ids case-insensitive)."""
    missing = dimension.select(norm_id("customer_id").alias("customer_id")).join(
        features.select(norm_id("customer_id").alias("customer_id")), "customer_id", "left_anti"
    )
    return _count_check(missing, "feature_coverage", F.lit(True), "customers without features")


def _range_check(df: DataFrame, col: str, lo: int, hi: int, check_id: str) -> DataFrame:
    c = F.col(col)
    agg = df.agg(
        F.count_if((c < lo) | (c > hi)).alias("v"), F.count(c).alias("n"),
        F.min(c).alias("lo"), F.max(c).alias("hi"),
    )
    v = F.col("v")
    detail = F.format_string(
        "%d of %d values outside [%d, %d]; min %s, max %s", v, F.col("n"), F.lit(lo), F.lit(hi),
        F.col("lo").cast("string"), F.col("hi").cast("string"),
    )
    return _result(agg, check_id, (v == 0) & (F.col("n") > 0), v, detail)


def dq_score_range(features: DataFrame) -> DataFrame:
    """Scores outside [0, 100]; also fails when no score exists."""
    return _range_check(features, "churn_risk_score", 0, 100, "score_range")


def dq_probability_range(revenue: DataFrame) -> DataFrame:
    """Probabilities outside [0, 1]; also fails when none exists."""
    return _range_check(revenue, "predicted_churn_probability", 0, 1, "probability_range")


def dq_risk_level_domain(features: DataFrame) -> DataFrame:
    """Feature rows whose band is not one of the three labels; NULL passes."""
    level = F.col("risk_level")
    return _count_check(
        features, "risk_level_domain", level.isNotNull() & ~level.isin(*RISK_LEVELS),
        "rows with an unknown risk level",
    )


def dq_priority_domain(queue: DataFrame) -> DataFrame:
    """Queued actions whose priority is not CRITICAL, HIGH or NORMAL exactly; NULL passes."""
    p = F.col("intervention_priority")
    return _count_check(
        queue, "priority_domain", p.isNotNull() & ~p.isin(*PRIORITIES),
        "actions with an unknown priority",
    )


def dq_unique_customer(features: DataFrame) -> DataFrame:
    """Customer ids held by two or more feature rows (keys, not surplus rows)."""
    repeated = features.groupBy("customer_id").count().where("count > 1")
    return _count_check(repeated, "unique_customer", F.lit(True), "customers with repeated rows")


def dq_orphan_transactions(raw_transactions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct incoming payments whose customer is unknown; NULL counts."""
    known = raw_customers.select(norm_id("customer_id").alias("_cid")).distinct()
    payments = raw_transactions.distinct().withColumn("_cid", norm_id("customer_id"))
    orphans = payments.join(known, "_cid", "left_anti")
    return _count_check(orphans, "orphan_transactions", F.lit(True), "payments of unknown customers")


def dq_negative_amounts(raw_transactions: DataFrame) -> DataFrame:
    """Distinct incoming payments with an amount below zero; zero and NULL pass."""
    return _count_check(
        raw_transactions.distinct(), "negative_amounts", F.col("amount") < 0,
        "payments with a negative amount",
    )


def dq_audit_coverage(audit: DataFrame, dimension: DataFrame) -> DataFrame:
    """The audit log must hold at least as many rows as the dimension (totals)."""
    counts = audit.agg(F.count(F.lit(1)).alias("audit_rows")).crossJoin(
        dimension.agg(F.count(F.lit(1)).alias("dimension_rows"))
    )
    gap = F.greatest(F.col("dimension_rows") - F.col("audit_rows"), F.lit(0))
    detail = F.format_string(
        "%d audit rows for %d dimension rows", F.col("audit_rows"), F.col("dimension_rows")
    )
    return _result(counts, "audit_coverage", gap == 0, gap, detail)


def dq_month_coverage(payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected months (``first``..``last`` inclusive) with no stored payment."""
    held = payments.select(F.trunc("transaction_date", "month").alias("month_start")).distinct()
    empty = month_calendar(payments.sparkSession, first, last).join(held, "month_start", "left_anti")
    return _count_check(empty, "month_coverage", F.lit(True), "expected months without payments")


def quality_report(checks: list[DataFrame], strict: bool = False) -> DataFrame:
    """Number the checks 1..n in the order given and report all of them.

    In strict mode, after the report is computed, raise naming the lowest
    failing ordinal.
    """
    numbered = [c.withColumn("ordinal", F.lit(i).cast("int")) for i, c in enumerate(checks, 1)]
    report = reduce(DataFrame.unionByName, numbered).select(
        "ordinal", "check_id", "passed", "violations", "detail"
    )
    if strict:
        report = materialize(report)
        failed = report.where("NOT passed").agg(F.min("ordinal")).first()[0]
        if failed is not None:
            raise QualityCheckFailed(f"quality check {failed} failed")
    return report
