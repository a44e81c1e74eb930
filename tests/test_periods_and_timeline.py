"""Period figures and customer histories against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from churnwise.operators import periods

FIRST = dt.date(2024, 1, 1)


def _month(number: int) -> dt.date:
    return dt.date(2024 + number // 12, number % 12 + 1, 1)


def test_any_period_is_answered_from_monthly_summaries(spark):
    pick = random.Random(6)
    days = [FIRST + dt.timedelta(d) for d in range(8 * 30)]
    sessions = [(f"C{pick.randint(1, 3000)}", pick.choice(days)) for _ in range(9000)] + [(None, days[0]), ("c1", None)]
    payments = [(pick.choice(days), Decimal(pick.choice([999, 1999, pick.randint(1, 90000)])) / 100) for _ in range(12000)]
    payments = [p for p in payments if p[0].month != 3] + [(days[0], None)]
    summaries = periods.monthly_summaries(
        spark.createDataFrame(sessions, "customer_id string, activity_date date"),
        spark.createDataFrame(payments, "transaction_date date, amount decimal(12,2)"))
    found = periods.period_kpis(spark, summaries, FIRST, _month(9)).collect()
    assert len({(r.from_month, r.to_month) for r in found}) == len(found) == 55
    for row in found:
        end = (row.to_month + dt.timedelta(32)).replace(day=1)
        active = len({c for c, d in sessions if c and d and row.from_month <= d < end})
        amounts = sorted(a for d, a in payments if a is not None and row.from_month <= d < end)
        assert abs(row.active_customers - active) <= max(1, active / 20) and row.payments == len(amounts)
        for value, share in ((row.median_amount, 0.5), (row.p90_amount, 0.9)):
            if not amounts:
                assert value is None
                continue
            low, high = sum(a < value for a in amounts) + 1, sum(a <= value for a in amounts)
            slack = max(1, len(amounts) / 100)
            assert value in amounts and low - slack <= share * len(amounts) <= high + slack
