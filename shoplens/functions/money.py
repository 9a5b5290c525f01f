"""Money and ratio expressions.

Amounts are summed as DECIMAL and the total is cast to DOUBLE. Summing
doubles gives results that depend on the order rows meet in, so the same
report could differ in its last digits between two runs or two cluster sizes;
a decimal sum is exact and order-free. Inputs keep six decimal places;
NaN and infinity cannot be represented and count as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    """A double amount as an exact decimal; NULL for NULL, NaN or infinity."""
    return _col(c).try_cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Sum of an amount with NULL counted as 0, returned as DOUBLE.

    An all-NULL group gives 0.0, never NULL.
    """
    return F.coalesce(F.sum(as_money(c)), F.lit(0).cast(MONEY_TYPE)).cast("double")


def weighted_money_sum(c: str | Column, weight: str | Column) -> Column:
    """Sum of ``amount * weight`` (NULL amount as 0), returned as DOUBLE."""
    return F.coalesce(
        F.sum(as_money(c) * _col(weight)), F.lit(0).cast(MONEY_TYPE)
    ).cast("double")


def count_sum(c: str | Column) -> Column:
    """Sum of a count with NULL as 0, as BIGINT."""
    return F.coalesce(F.sum(_col(c).cast("bigint")), F.lit(0).cast("bigint"))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as DOUBLE, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
