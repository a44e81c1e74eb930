"""Reproducible synthetic feeds at any scale.

Every random draw is a hash of ``(seed, customer, ordinal, column)``, so the
output depends neither on partitioning nor on run order, and a customer
fans out to its facts with ``explode(sequence(1, k))`` on the executors.
The generated frames have the raw feed schemas, so they can be fed straight
into the nightly run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import timestamp_ntz
from churnwise.sources.schemas import RAW_ACTIVITY, RAW_CUSTOMERS, RAW_TICKETS, RAW_TRANSACTIONS

# Value lists of the sample data, in the order the draws index them.
GENDERS = ["Male", "Female"]
COUNTRIES = ["Nigeria", "Ghana", "Kenya", "South Africa"]
CITIES = ["Lagos", "Accra", "Nairobi", "Cape Town"]
CHANNELS = ["Facebook Ads", "Google Ads", "Referral", "Organic"]
SUBSCRIPTIONS = ["Basic", "Premium", "Enterprise"]
FEATURES = ["Dashboard", "Reports", "Billing", "Settings"]
CATEGORIES = ["Billing", "Technical", "Account", "Other"]
PRIORITY_LEVELS = ["LOW", "MEDIUM", "HIGH"]

_TWO_53 = float(1 << 53)


def draw(seed: int, *parts: Column | str) -> Column:
    """Uniform double in [0, 1) from a hash of the seed and the parts."""
    cols = [F.lit(seed)] + [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def uuid_of(*parts: Column | str) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex) from the md5 of the parts."""
    h = F.md5(F.concat_ws("|", *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def pick(values: list[str], u: Column) -> Column:
    """The value at ``floor(u * len)`` (1-based ``element_at``)."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def whole(x: Column) -> Column:
    """Round a double to the nearest integer, ties to even, as an int."""
    return F.rint(x).cast("int")


def generate_customers(spark: SparkSession, n: int, as_of: dt.date, seed: int = 0) -> DataFrame:
    """``n`` customers (raw feed schema) with attributes cycled by row number:
    name ``Customer g``, gender by parity, age 18 + g % 50, signed up g % 730
    days before ``as_of``; g % 4 picks country, city and channel together."""
    g = F.col("id")

    def cycled(values: list[str]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (g % len(values) + 1).cast("int"))

    return spark.range(1, n + 1).select(
        uuid_of(F.lit(str(seed)), F.lit("customer"), g).alias("customer_id"),
        F.concat(F.lit("Customer "), g.cast("string")).alias("full_name"),
        cycled(GENDERS).alias("gender"),
        (F.lit(18) + g % 50).cast("int").alias("age"),
        cycled(COUNTRIES).alias("country"),
        cycled(CITIES).alias("city"),
        F.date_sub(F.lit(as_of), (g % 730).cast("int")).alias("signup_date"),
        cycled(CHANNELS).alias("acquisition_channel"),
        timestamp_ntz(dt.datetime.combine(as_of, dt.time())).alias("created_at"),
    ).select(*[f.name for f in RAW_CUSTOMERS.fields])


@dataclass(frozen=True)
class GeneratedFacts:
    payments: DataFrame
    sessions: DataFrame
    tickets: DataFrame

    def union(self) -> DataFrame:
        """All facts in one frame: ``kind, fact_id, customer_id, fact_date``
        and the kind-specific values (NULL where they do not apply)."""
        p = self.payments.select(
            F.lit("payment").alias("kind"), F.col("transaction_id").alias("fact_id"), "customer_id",
            F.col("transaction_date").alias("fact_date"), "amount", F.col("payment_status").alias("status"),
            F.col("subscription_type").alias("label"), F.lit(None).cast("int").alias("minutes"),
        )
        s = self.sessions.select(
            F.lit("session").alias("kind"), F.col("activity_id").alias("fact_id"), "customer_id",
            F.col("activity_date").alias("fact_date"), F.lit(None).cast("decimal(12,2)").alias("amount"),
            F.lit(None).cast("string").alias("status"), F.col("feature_used").alias("label"),
            F.col("session_duration_minutes").alias("minutes"),
        )
        t = self.tickets.select(
            F.lit("ticket").alias("kind"), F.col("ticket_id").alias("fact_id"), "customer_id",
            F.col("ticket_date").alias("fact_date"), F.lit(None).cast("decimal(12,2)").alias("amount"),
            F.col("priority_level").alias("status"), F.col("issue_category").alias("label"),
            F.col("resolution_hours").alias("minutes"),
        )
        return p.unionByName(s).unionByName(t)


def _fan_out(customers: DataFrame, k: int, tag: str, seed: int) -> DataFrame:
    return customers.select(
        "customer_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_n")
    ).withColumn("_key", F.concat_ws("|", F.lit(tag), F.col("customer_id"), F.col("_n").cast("string")))


def _u(seed: int, column: str) -> Column:
    return draw(seed, F.col("_key"), column)


def _load_time(date: Column) -> Column:
    """Midnight of the fact's date, as a zone-less load time."""
    return date.cast("timestamp_ntz")


def generate_facts(
    customers: DataFrame, as_of: dt.date, seed: int = 0,
    payments_per_customer: int = 5, sessions_per_customer: int = 8, tickets_per_customer: int = 2,
) -> GeneratedFacts:
    """Fan every customer out to payments (0-180 days old, 10-210, 12%
    failed), sessions (0-120 days old, 0-60 minutes, 0-10 logins) and
    tickets (0-90 days old, resolved within 0-48 hours)."""
    today = F.lit(as_of)
    pay = _fan_out(customers, payments_per_customer, "payment", seed)
    payments = pay.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("transaction_id"),
        "customer_id",
        F.date_sub(today, whole(_u(seed, "date") * 180)).alias("transaction_date"),
        F.round(_u(seed, "amount") * 200 + 10, 2).cast("decimal(12,2)").alias("amount"),
        F.when(_u(seed, "status") < 0.12, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("payment_status"),
        pick(SUBSCRIPTIONS, _u(seed, "subscription")).alias("subscription_type"),
    ).withColumn("created_at", _load_time(F.col("transaction_date")))
    ses = _fan_out(customers, sessions_per_customer, "session", seed)
    sessions = ses.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("activity_id"),
        "customer_id",
        F.date_sub(today, whole(_u(seed, "date") * 120)).alias("activity_date"),
        whole(_u(seed, "minutes") * 60).alias("session_duration_minutes"),
        whole(_u(seed, "logins") * 10).alias("login_count"),
        pick(FEATURES, _u(seed, "feature")).alias("feature_used"),
    ).withColumn("created_at", _load_time(F.col("activity_date")))
    tic = _fan_out(customers, tickets_per_customer, "ticket", seed)
    tickets = tic.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("ticket_id"),
        "customer_id",
        F.date_sub(today, whole(_u(seed, "date") * 90)).alias("ticket_date"),
        pick(CATEGORIES, _u(seed, "category")).alias("issue_category"),
        pick(PRIORITY_LEVELS, _u(seed, "priority")).alias("priority_level"),
        F.lit("RESOLVED").alias("resolution_status"),
        whole(_u(seed, "hours") * 48).alias("resolution_hours"),
    ).withColumn("created_at", _load_time(F.col("ticket_date")))
    return GeneratedFacts(
        payments.select(*[f.name for f in RAW_TRANSACTIONS.fields]),
        sessions.select(*[f.name for f in RAW_ACTIVITY.fields]),
        tickets.select(*[f.name for f in RAW_TICKETS.fields]),
    )


def inject_cohort(
    customers: DataFrame, as_of: dt.date, seed: int = 0,
    dormant_modulus: int = 8, flood_modulus: int = 11,
) -> GeneratedFacts:
    """Stress rows for fixed cohorts chosen by ``customer_sk``: every
    ``dormant_modulus``-th customer gets one stale short session (60-180 days
    old) and four failed 49.99 payments (0-90 days old); every
    ``flood_modulus``-th gets six medium technical tickets (0-60 days old).

    ``customers`` needs ``customer_id`` and the dense ``customer_sk``.
    """
    today = F.lit(as_of)
    dormant = customers.where(F.col("customer_sk") % dormant_modulus == 0)
    flooded = customers.where(F.col("customer_sk") % flood_modulus == 0)
    ses = _fan_out(dormant, 1, "stale-session", seed)
    sessions = ses.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("activity_id"),
        "customer_id",
        F.date_sub(today, (F.lit(60) + whole(_u(seed, "date") * 120)).cast("int")).alias("activity_date"),
        whole(_u(seed, "minutes") * 5).alias("session_duration_minutes"),
        F.lit(0).alias("login_count"),
        F.lit("Login").alias("feature_used"),
    ).withColumn("created_at", _load_time(F.col("activity_date")))
    pay = _fan_out(dormant, 4, "failed-payment", seed)
    payments = pay.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("transaction_id"),
        "customer_id",
        F.date_sub(today, whole(_u(seed, "date") * 90)).alias("transaction_date"),
        F.lit("49.99").cast("decimal(12,2)").alias("amount"),
        F.lit("FAILED").alias("payment_status"),
        F.lit("Basic").alias("subscription_type"),
    ).withColumn("created_at", _load_time(F.col("transaction_date")))
    tic = _fan_out(flooded, 6, "ticket-flood", seed)
    tickets = tic.select(
        uuid_of(F.lit(str(seed)), F.col("_key")).alias("ticket_id"),
        "customer_id",
        F.date_sub(today, whole(_u(seed, "date") * 60)).alias("ticket_date"),
        F.lit("Technical").alias("issue_category"),
        F.lit("MEDIUM").alias("priority_level"),
        F.lit("RESOLVED").alias("resolution_status"),
        whole(_u(seed, "hours") * 72).alias("resolution_hours"),
    ).withColumn("created_at", _load_time(F.col("ticket_date")))
    return GeneratedFacts(
        payments.select(*[f.name for f in RAW_TRANSACTIONS.fields]),
        sessions.select(*[f.name for f in RAW_ACTIVITY.fields]),
        tickets.select(*[f.name for f in RAW_TICKETS.fields]),
    )
