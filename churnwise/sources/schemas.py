"""Declared schemas of the raw feeds and of the tables the engine writes.

Feeds are always read with these schemas, never inferred, so a file whose
column cannot be read as the declared type fails its load instead of
silently changing a type downstream. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", S), ("full_name", S), ("gender", S), ("age", I), ("country", S), ("city", S),
    ("signup_date", D), ("acquisition_channel", S), ("created_at", TS),
)
RAW_TRANSACTIONS = _schema(
    ("transaction_id", S), ("customer_id", S), ("transaction_date", D), ("amount", MONEY),
    ("payment_status", S), ("subscription_type", S), ("created_at", TS),
)
RAW_ACTIVITY = _schema(
    ("activity_id", S), ("customer_id", S), ("activity_date", D), ("session_duration_minutes", I),
    ("login_count", I), ("feature_used", S), ("created_at", TS),
)
RAW_TICKETS = _schema(
    ("ticket_id", S), ("customer_id", S), ("ticket_date", D), ("issue_category", S),
    ("priority_level", S), ("resolution_status", S), ("resolution_hours", I), ("created_at", TS),
)
CUSTOMER_CHANGES = _schema(
    ("seq", L), ("op", S), ("old_customer_id", S), ("customer_id", S), ("full_name", S),
    ("gender", S), ("age", I), ("country", S), ("city", S), ("signup_date", D),
    ("acquisition_channel", S), ("changed_by", S), ("changed_at", TS),
)
INTERVENTIONS = _schema(
    ("intervention_id", L), ("customer_id", S), ("intervention_type", S),
    ("intervention_priority", S), ("intervention_status", S), ("generated_reason", S),
    ("created_at", TS),
)
CHURN_LABELS = _schema(
    ("customer_id", S), ("snapshot_date", D), ("churned", I), ("churn_date", D),
)
INTERVENTION_OUTCOMES = _schema(
    ("intervention_id", L), ("variant", S), ("assigned_at", TS), ("outcome", S),
    ("outcome_date", D), ("revenue_90d", MONEY),
)



def _later(feed: T.StructType) -> T.StructType:
    return T.StructType([*feed.fields, T.StructField("delivered_on", D)])


# Feed name -> declared schema. The four raw_* feeds are the nightly inputs.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_customer_activity": RAW_ACTIVITY,
    "raw_support_tickets": RAW_TICKETS,
    "customer_changes": CUSTOMER_CHANGES,
    "retention_interventions": INTERVENTIONS,
    "churn_labels": CHURN_LABELS,
    "intervention_outcomes": INTERVENTION_OUTCOMES,
    "later_customers": _later(RAW_CUSTOMERS),
    "later_transactions": _later(RAW_TRANSACTIONS),
    "later_customer_activity": _later(RAW_ACTIVITY),
    "later_support_tickets": _later(RAW_TICKETS),
    "daily_customer_activity": _later(RAW_ACTIVITY),
}
# Deliveries after the first, told apart by their date.
LATER_FEEDS = {
    "customers": "later_customers",
    "transactions": "later_transactions",
    "activity": "later_customer_activity",
    "tickets": "later_support_tickets",
}
RAW_FEEDS = ("raw_customers", "raw_transactions", "raw_customer_activity", "raw_support_tickets")

# Attribute columns of the customer dimension, in order.
CUSTOMER_ATTRIBUTES = (
    "full_name", "gender", "age", "country", "city", "signup_date", "acquisition_channel",
)

# Column length limits, in Unicode characters, declared by the warehouse tables.
LENGTH_LIMITS: dict[str, tuple[tuple[str, int], ...]] = {
    "raw_customers": (
        ("full_name", 255), ("gender", 50), ("country", 100), ("city", 100),
        ("acquisition_channel", 100),
    ),
    "raw_transactions": (("payment_status", 50), ("subscription_type", 100)),
    "raw_customer_activity": (("feature_used", 255),),
    "raw_support_tickets": (
        ("issue_category", 255), ("priority_level", 50), ("resolution_status", 50),
    ),
    "retention_interventions": (("intervention_type", 255),),
}
# Columns that the warehouse declares NOT NULL beyond each feed's key.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "raw_customers": (),
    "raw_transactions": ("transaction_id", "customer_id", "transaction_date"),
    "raw_customer_activity": (),
    "raw_support_tickets": (),
}
# Tables that refuse a load holding their key more than once.
UNIQUE_KEYS = {
    "raw_customers": "customer_id",
    "raw_customer_activity": "activity_id",
    "raw_support_tickets": "ticket_id",
}
# Business key (first column) of each feed.
FEED_KEYS = {name: schema.fields[0].name for name, schema in FEED_SCHEMAS.items()}

SUMMARY_COLUMNS = (
    "customer_id", "inactivity_days", "support_ticket_count", "failed_payments",
    "avg_monthly_spend", "avg_session_duration",
)
FEATURE_COLUMNS = (
    "feature_id", "customer_id", "inactivity_days", "avg_monthly_spend", "failed_payments",
    "support_ticket_count", "avg_session_duration", "churn_risk_score", "risk_level",
    "feature_generated_at",
)
QUEUE_COLUMNS = tuple(f.name for f in INTERVENTIONS.fields)
AUDIT_COLUMNS = (
    "audit_id", "seq", "table_name", "operation_type", "changed_by", "changed_at",
    "record_reference",
)
