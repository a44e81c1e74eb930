"""Reusable column expressions."""

from churnwise.functions.columns import (
    dec,
    exact_mean,
    iso_date,
    month_of,
    norm_id,
    priority_rank,
    reasons,
    timestamp_ntz,
    too_long,
)

__all__ = [
    "dec",
    "exact_mean",
    "iso_date",
    "month_of",
    "norm_id",
    "priority_rank",
    "reasons",
    "timestamp_ntz",
    "too_long",
]
