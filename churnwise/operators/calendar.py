"""Month calendar of the monthly payment store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """``month_start, month_end, label`` for every month from ``first`` to
    ``last`` inclusive; ``month_end`` is the next month's first day (exclusive
    bound) and the label reads ``YYYY_MM``."""
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(dt.date(first.year, first.month, 1)),
                F.lit(dt.date(last.year, last.month, 1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start")
    )
    return months.select(
        "month_start",
        F.add_months("month_start", 1).alias("month_end"),
        F.date_format("month_start", "yyyy_MM").alias("label"),
    )
