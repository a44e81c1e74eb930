"""Reading the raw feeds with their declared schemas."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schemas import FEED_SCHEMAS


def feed_path(folder: str, name: str) -> str:
    """A feed is either ``<folder>/<name>.parquet`` (file or directory) or ``<folder>/<name>``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    if folder.startswith(("file:", "/")) and not os.path.exists(candidate.removeprefix("file:")):
        return os.path.join(folder, name)
    return candidate


def read_feed(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its declared schema; nothing is inferred."""
    reader = spark.read.schema(FEED_SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.format(fmt).load(feed_path(folder, name))


class Feeds:
    """The input tables of one run, opened lazily: a feed is only resolved
    (its files listed) when a job first uses it. Feeds may also be given as
    DataFrames, for example generated ones."""

    NAMES = {
        "customers": "raw_customers",
        "transactions": "raw_transactions",
        "activity": "raw_customer_activity",
        "tickets": "raw_support_tickets",
        "changes": "customer_changes",
        "queue": "retention_interventions",
        "labels": "churn_labels",
        "outcomes": "intervention_outcomes",
    }

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 **frames: DataFrame | None) -> None:
        unknown = set(frames) - set(self.NAMES)
        if unknown:
            raise TypeError(f"unknown feeds: {sorted(unknown)}")
        self._spark, self._folder, self._frames = spark, folder, dict(frames)

    def _get(self, attr: str) -> DataFrame | None:
        if attr not in self._frames:
            name = self.NAMES[attr]
            found = None
            if self._folder is not None:
                path = feed_path(self._folder, name).removeprefix("file:")
                if not path.startswith("/") or os.path.exists(path):
                    found = read_feed(self._spark, self._folder, name)
            self._frames[attr] = found
        return self._frames[attr]

    customers = property(lambda self: self._get("customers"))
    transactions = property(lambda self: self._get("transactions"))
    activity = property(lambda self: self._get("activity"))
    tickets = property(lambda self: self._get("tickets"))
    changes = property(lambda self: self._get("changes"))
    queue = property(lambda self: self._get("queue"))
    labels = property(lambda self: self._get("labels"))
    outcomes = property(lambda self: self._get("outcomes"))


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Open the feeds in ``folder``; each is read with its declared schema
    when first used."""
    return Feeds(spark, folder)
