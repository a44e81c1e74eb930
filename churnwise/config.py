"""Business parameters of the retention engine.

Every constant of the scoring, banding and action rules lives here, so a job
can be re-run with other weights or cutoffs without touching operator code.
Decimal values are kept as ``Decimal`` so that Spark receives exact decimal
literals rather than doubles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Risk band labels, highest first.
HIGH_RISK = "HIGH RISK"
MEDIUM_RISK = "MEDIUM RISK"
LOW_RISK = "LOW RISK"
RISK_LEVELS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)

# Retention action types chosen by the nightly rules, and the one opened by
# high-priority support tickets.
PAYMENT_RETRY = "PAYMENT RETRY CAMPAIGN"
RE_ENGAGEMENT = "CUSTOMER RE-ENGAGEMENT"
PRIORITY_SUPPORT = "PRIORITY SUPPORT ESCALATION"
LOYALTY_OFFER = "LOYALTY RETENTION OFFER"
SUPPORT_ESCALATION = "SUPPORT ESCALATION"

# Action priorities in work-list order, and action statuses.
PRIORITIES = ("CRITICAL", "HIGH", "NORMAL")
STATUSES = ("PENDING", "OPEN", "IN_PROGRESS", "CLOSED", "DISMISSED")
# Statuses of a queued action that keep the nightly run from queueing another.
SUPPRESSING_STATUSES = ("PENDING", "OPEN")

# Reason text stored on queued actions: the nightly run's rows, and the prefix
# of ticket escalations (followed by the ticket date as YYYY-MM-DD).
BATCH_REASON = "Auto-generated by decision intelligence engine"
ESCALATION_REASON_PREFIX = "High-priority support ticket detected on "

# Inactivity reported for a customer who never had a dated session.
NO_ACTIVITY_DAYS = 999

DEFAULT_AS_OF = dt.date(2026, 10, 1)
DEFAULT_RUN_TS = dt.datetime(2026, 10, 1, 2, 0, 0)

# The monthly payment store covers these months, inclusive.
STORE_FIRST_MONTH = dt.date(2024, 1, 1)
STORE_LAST_MONTH = dt.date(2027, 12, 1)


@dataclass(frozen=True)
class ScoreWeights:
    """Points per unit of each churn signal, and the score cap."""

    per_inactive_day: Decimal = Decimal("0.35")
    per_failed_payment: Decimal = Decimal("15")
    per_support_ticket: Decimal = Decimal("10")
    cap: Decimal = Decimal("100")


@dataclass(frozen=True)
class BandCutoffs:
    """Inclusive lower bounds of the high and medium risk bands."""

    high: Decimal = Decimal("80")
    medium: Decimal = Decimal("50")


@dataclass(frozen=True)
class ActionRules:
    """Thresholds of the first-match action rules, tried in this order."""

    min_failed_payments: int = 2
    min_inactive_days: int = 30
    min_support_tickets: int = 5


@dataclass(frozen=True)
class RetentionConfig:
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    cutoffs: BandCutoffs = field(default_factory=BandCutoffs)
    rules: ActionRules = field(default_factory=ActionRules)


DEFAULT_CONFIG = RetentionConfig()
