"""Jobs that build synthetic facts for the customers of a feeds folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF
from churnwise.operators import generate as gen
from churnwise.operators import conform as cf
from churnwise.sources.feeds import load_feeds


def generate_facts(spark: SparkSession, feeds_dir: str, seed: int = 0) -> DataFrame:
    """Sample-proportion payments, sessions and tickets for every landed
    customer, as one frame with a ``kind`` column."""
    customers = load_feeds(spark, feeds_dir).customers.select("customer_id")
    return gen.generate_facts(customers, DEFAULT_AS_OF, seed).union()


def inject_cohort(spark: SparkSession, feeds_dir: str, seed: int = 0) -> DataFrame:
    """Stress rows for the dormant and ticket-flood cohorts of the accepted
    customers (cohorts by dimension key)."""
    customers = cf.conform_customers(load_feeds(spark, feeds_dir).customers)
    dimension = cf.accepted_rows(cf.with_customer_keys(customers))
    return gen.inject_cohort(dimension, DEFAULT_AS_OF, seed).union()
