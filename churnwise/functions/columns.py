"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import PRIORITIES


def norm_id(col: str | Column) -> Column:
    """Customer ids compare case-insensitively; the canonical form is lower case."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def dec(value: Decimal | int | str, precision: int = 12, scale: int = 2) -> Column:
    """An exact decimal literal (``lit(0.35)`` would be a double)."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def exact_mean(col: str | Column, scale: int = 2, input_type: str = "decimal(12,2)") -> Column:
    """Mean of the non-null values, rounded half away from zero to ``scale`` places.

    Spark's decimal ``avg`` rounds to six places before any later rounding,
    which can move the second place; dividing the exact sum by the count keeps
    18 places, far more than a half-cent decision needs. NULL when no value.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast(input_type)
    return F.round(F.try_divide(F.sum(c), F.count(c)), scale)


def reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose check is true, in the order given.

    A check that evaluates to NULL does not add its name, matching SQL CHECK
    semantics where a NULL comparison passes.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def too_long(limits: Iterable[tuple[str, int]]) -> Column:
    """True when any listed string column exceeds its limit in Unicode characters."""
    conds = [F.coalesce(F.char_length(F.col(name)) > limit, F.lit(False)) for name, limit in limits]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def timestamp_ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with exactly the given wall-clock time.

    ``lit(datetime)`` would pass through the Python process's local zone and
    then the session's, which shifts the value when the two differ.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def iso_date(col: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text, NULL for a NULL date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def priority_rank(col: str | Column) -> Column:
    """Work-list rank of a priority: CRITICAL 1, HIGH 2, NORMAL 3, anything else 4."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(len(PRIORITIES) + 1)
    for rank, name in reversed(list(enumerate(PRIORITIES, start=1))):
        out = F.when(c == F.lit(name), F.lit(rank)).otherwise(out)
    return out.cast("int")


def month_of(col: str | Column) -> Column:
    """First day of the date's month, NULL for a NULL date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
