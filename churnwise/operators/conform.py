"""Conformance: promote landed feeds to the warehouse under the table rules.

The ``conform_*`` functions return every distinct landed row annotated with
``accepted`` and ``reasons`` (the broken rules, in a fixed order). Writing
accepted rows to the warehouse and rejected rows to quarantine is the
caller's job, so the same annotation serves batch runs, streams and
data-quality reports. The ``accepted_*`` functions plan only the accepted
rows, for jobs that never look at the rejected ones; they apply the same
rules with one shuffle fewer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import STORE_FIRST_MONTH, STORE_LAST_MONTH
from churnwise.functions import month_of, norm_id, reasons, too_long
from churnwise.operators.keys import assign_surrogate_keys
from churnwise.sources.schemas import LENGTH_LIMITS

CALENDAR_FIRST_DAY = STORE_FIRST_MONTH
CALENDAR_LAST_DAY = dt.date(STORE_LAST_MONTH.year, 12, 31)
#: Tells the versions of an id apart, also across deliveries.
VERSION = "version"
#: Parts of an index of versions; a batch of few ids reads few of them.
INDEX_PARTS = 64


def _annotate(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    r = reasons(*checks)
    return df.withColumn("reasons", r).withColumn("accepted", F.size("reasons") == 0)


def _version(kept: bool) -> list[str]:
    return [VERSION] if kept else []


def index_part(key: str) -> Column:
    """The part of an index that holds the versions of an id."""
    return F.pmod(F.xxhash64(key), F.lit(INDEX_PARTS)).cast("int")


def mark_versions(raw: DataFrame, key: str, for_index: bool = False) -> DataFrame:
    """Collapse exact re-deliveries and flag later versions of a key.

    Per key, the version with the earliest ``created_at`` is the original;
    every other version gets ``_duplicate = true``, and when differing
    versions tie for earliest all of them do. ``version`` is a hash of the row
    as delivered. Rows move once, to the task of their key, where exact copies
    collapse before versions are compared. ``for_index`` keeps the ids of an index part
    together too, so that rows can be written to an index without moving again.
    """
    if for_index:
        moved, by = raw.withColumn("_part", index_part(key)).repartitionByRange("_part", key), ["_part", key]
    else:
        moved, by = raw.repartition(F.col(key)), [key]
    versions = moved.distinct().withColumn(VERSION, F.xxhash64(*raw.columns))
    w = Window.partitionBy(*by)
    first = versions.withColumn("_first_at", F.min("created_at").over(w))
    counted = first.withColumn(
        "_at_first", F.count(F.when(F.col("created_at") == F.col("_first_at"), 1)).over(w)
    )
    original = (F.col("created_at") == F.col("_first_at")) & (F.col("_at_first") == 1)
    return counted.withColumn("_duplicate", ~F.coalesce(original, F.lit(False))).drop(
        "_first_at", "_at_first", "_part"
    )


def wall_clock_micros(col: str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, read from its
    calendar fields so that no time-zone conversion can create ties."""
    ts = F.col(col)
    days = F.unix_date(F.to_date(ts)).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return days * 86_400_000_000 + clock * 1_000_000 + (seconds * 1_000_000).cast("long")


def first_versions(raw: DataFrame, key: str) -> DataFrame:
    """The original version of every key, as one aggregate per key.

    Per key, the minimum of ``(created_at, other columns)`` is the earliest
    version and the maximum of ``(-created_at, other columns)`` is the last
    of the versions sharing that earliest time; they agree exactly when the
    earliest version is unique, which is when the key has an original. Both
    are combined map-side, so exact re-deliveries and keys delivered many
    times shrink before the shuffle, and one shuffle on the key replaces a
    distinct followed by a window. Equals ``mark_versions`` restricted to
    originals.
    """
    cols = [c for c in raw.columns if c not in (key, "created_at")]
    first = F.min(F.struct(F.col("created_at").alias("_at"), *cols)).alias("_first")
    twin = F.max(F.struct((-wall_clock_micros("created_at")).alias("_neg"), *cols)).alias("_twin")
    per_key = raw.where(F.col("created_at").isNotNull()).groupBy(key).agg(first, twin)
    unique = reduce(
        lambda a, b: a & b,
        [F.col(f"_first.{c}").eqNullSafe(F.col(f"_twin.{c}")) for c in cols],
        F.lit(True),
    )
    return per_key.where(unique).select(
        *[
            F.col("_first._at").alias(c) if c == "created_at"
            else F.col(key) if c == key
            else F.col(f"_first.{c}").alias(c)
            for c in raw.columns
        ]
    )


def conform_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with their dimension key, status and rule breaks.

    Rules, in reason order: ``too_long`` (name 255; gender 50; country, city
    and channel 100 characters) and ``age_under_18`` (a NULL age passes).
    Accepted rows get ``customer_status = 'ACTIVE'``, rejected rows NULL;
    ``with_customer_keys`` adds the dimension key where it is published.
    """
    base = raw_customers.select(
        norm_id("customer_id").alias("customer_id"),
        "full_name", "gender", "age", "country", "city", "signup_date", "acquisition_channel",
    )
    annotated = _annotate(
        base,
        [
            ("too_long", too_long(LENGTH_LIMITS["raw_customers"])),
            ("age_under_18", F.col("age") < 18),
        ],
    )
    return annotated.withColumn(
        "customer_status", F.when(F.col("accepted"), F.lit("ACTIVE"))
    ).select(
        "customer_id", "full_name", "gender", "age", "country", "city", "signup_date",
        "acquisition_channel", "customer_status", "accepted", "reasons",
    )


def with_customer_keys(conformed_customers: DataFrame) -> DataFrame:
    """Add the dimension key: accepted customers get distinct ``customer_sk``
    1..n ordered by customer id, rejected ones NULL."""
    accepted = assign_surrogate_keys(
        conformed_customers.where("accepted"), ["customer_id"], "customer_sk"
    )
    rejected = conformed_customers.where("NOT accepted").withColumn(
        "customer_sk", F.lit(None).cast("bigint")
    )
    cols = ["customer_id", "customer_sk"] + [
        c for c in conformed_customers.columns if c != "customer_id"
    ]
    return accepted.select(cols).unionByName(rejected.select(cols))


def known_customer_ids(dimension: DataFrame) -> DataFrame:
    """Distinct lower-case ids of a customer dimension, for orphan checks."""
    return dimension.select(norm_id("customer_id").alias("_known_id")).distinct()


def conform_transactions(
    raw_transactions: DataFrame, dimension: DataFrame | None, with_version: bool = False
) -> DataFrame:
    """Payments with their month and rule breaks.

    Reasons, in order: ``duplicate_key``, ``null_customer``,
    ``unknown_customer`` (no accepted customer has the id), ``null_date``,
    ``date_outside_calendar`` (outside the store's 2024-01..2027-12),
    ``negative_amount`` (zero and NULL pass) and ``too_long``. Without a
    dimension, any customer passes. ``with_version`` adds the hash of the row as
    delivered, for all feeds.
    """
    versions = mark_versions(raw_transactions, "transaction_id", for_index=with_version).withColumn(
        "customer_id", norm_id("customer_id")
    )
    joined, of_customer = versions, []
    if dimension is not None:
        known = known_customer_ids(dimension).withColumn("_known", F.lit(True))
        joined = versions.join(known, versions["customer_id"] == known["_known_id"], "left")
        of_customer = [
            ("null_customer", F.col("customer_id").isNull()),
            ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull()),
        ]
    date = F.col("transaction_date")
    annotated = _annotate(
        joined,
        [
            ("duplicate_key", F.col("_duplicate")),
            *of_customer,
            ("null_date", date.isNull()),
            (
                "date_outside_calendar",
                (date < F.lit(CALENDAR_FIRST_DAY)) | (date > F.lit(CALENDAR_LAST_DAY)),
            ),
            ("negative_amount", F.col("amount") < 0),
            ("too_long", too_long(LENGTH_LIMITS["raw_transactions"])),
        ],
    )
    return annotated.select(
        "transaction_id", "customer_id", "transaction_date",
        month_of("transaction_date").alias("month"), "amount", "payment_status",
        "subscription_type", "created_at", *_version(with_version), "accepted", "reasons",
    )


def conform_activity(raw_activity: DataFrame, with_version: bool = False) -> DataFrame:
    """Sessions with rule breaks: ``duplicate_key`` and ``too_long`` (feature 255).

    The activity fact has no customer or range rule, so unknown customers,
    NULL dates and any minute values are accepted.
    """
    versions = mark_versions(raw_activity, "activity_id", for_index=with_version).withColumn(
        "customer_id", norm_id("customer_id")
    )
    annotated = _annotate(
        versions,
        [
            ("duplicate_key", F.col("_duplicate")),
            ("too_long", too_long(LENGTH_LIMITS["raw_customer_activity"])),
        ],
    )
    return annotated.select(
        "activity_id", "customer_id", "activity_date", "session_duration_minutes",
        "login_count", "feature_used", "created_at", *_version(with_version), "accepted", "reasons",
    )


def conform_tickets(raw_tickets: DataFrame, with_version: bool = False) -> DataFrame:
    """Tickets with rule breaks: ``duplicate_key`` and ``too_long``
    (category 255; priority and resolution 50). Priority text is kept as given."""
    versions = mark_versions(raw_tickets, "ticket_id", for_index=with_version).withColumn(
        "customer_id", norm_id("customer_id")
    )
    annotated = _annotate(
        versions,
        [
            ("duplicate_key", F.col("_duplicate")),
            ("too_long", too_long(LENGTH_LIMITS["raw_support_tickets"])),
        ],
    )
    return annotated.select(
        "ticket_id", "customer_id", "ticket_date", "issue_category", "priority_level",
        "resolution_status", "resolution_hours", "created_at", *_version(with_version), "accepted", "reasons",
    )


def accepted_customers(raw_customers: DataFrame) -> DataFrame:
    """Accepted customers, as ``accepted_rows(conform_customers(...))``."""
    return accepted_rows(conform_customers(raw_customers))


def accepted_transactions(raw_transactions: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Accepted payments without annotating the rejected ones: the original
    version of each id that names a known customer, has a date inside the
    calendar, no negative amount and no over-long text.

    Without a dimension, any customer passes. Sums per customer are cheaper
    that way: they are compared with the customers once they are small, so a
    customer with a large share of the payments never has to meet in one task.
    """
    date = F.col("transaction_date")
    rows = first_versions(raw_transactions, "transaction_id").where(
        date.between(F.lit(CALENDAR_FIRST_DAY), F.lit(CALENDAR_LAST_DAY))
        & F.coalesce(F.col("amount") >= 0, F.lit(True))
        & ~too_long(LENGTH_LIMITS["raw_transactions"])
    )
    kept = rows
    if dimension is not None:  # a semi-join never multiplies rows, so the ids need no distinct
        known = dimension.select(norm_id("customer_id").alias("_known_id"))
        kept = rows.join(known, norm_id(rows["customer_id"]) == known["_known_id"], "left_semi")
    return kept.select(
        "transaction_id", norm_id("customer_id").alias("customer_id"), "transaction_date",
        month_of("transaction_date").alias("month"), "amount", "payment_status",
        "subscription_type", "created_at",
    )


def accepted_activity(raw_activity: DataFrame) -> DataFrame:
    """Accepted sessions: the original version of each id, feature text within limits."""
    rows = first_versions(raw_activity, "activity_id")
    return rows.where(~too_long(LENGTH_LIMITS["raw_customer_activity"])).select(
        "activity_id", norm_id("customer_id").alias("customer_id"), "activity_date",
        "session_duration_minutes", "login_count", "feature_used", "created_at",
    )


def accepted_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Accepted tickets: the original version of each id, texts within limits."""
    rows = first_versions(raw_tickets, "ticket_id")
    return rows.where(~too_long(LENGTH_LIMITS["raw_support_tickets"])).select(
        "ticket_id", norm_id("customer_id").alias("customer_id"), "ticket_date", "issue_category",
        "priority_level", "resolution_status", "resolution_hours", "created_at",
    )


def accepted_rows(annotated: DataFrame) -> DataFrame:
    """The accepted rows of an annotated feed, without the annotation."""
    return annotated.where("accepted").drop("accepted", "reasons", VERSION)


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """The rejected rows of an annotated feed, with their reasons."""
    return annotated.where("NOT accepted")
