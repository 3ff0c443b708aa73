"""Column expressions for numeric IDs, sums and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_TOTAL


def numeric_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as an ID; return null for any other string."""
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return total(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
