"""Exact decimal helpers: amounts, totals and whole-number percent changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billtide.schema import MONEY, TOTAL

# A plain decimal number: optional minus sign, digits, optional point and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_amount(text: Column) -> Column:
    """Text to decimal(15,2), rounding half away from zero.

    NULL when the text is not a plain decimal number or does not fit decimal(15,2).
    """
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def total(col: Column) -> Column:
    """A summed amount in the warehouse's total type, decimal(25,2)."""
    return col.cast(TOTAL)


def percent_change(current: Column, previous: Column) -> Column:
    """Whole-number percent change of ``current`` against ``previous``, computed exactly.

    With n = current - previous and d = previous (or 1 when previous is 0), the
    result is 100 * n / d rounded half away from zero, and 0 when previous is NULL.
    So 0 to 5.00 gives 500 and -10 to -20 gives 100.

    ``(200 |n| + |d|) div (2 |d|)`` is the rounded magnitude; integral division
    keeps it exact, where ``round(n / d * 100)`` would first round the quotient to
    the division's scale.
    """
    n = current - previous
    d = F.when(previous == 0, F.lit(1)).otherwise(previous)
    magnitude = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    return (
        F.when(previous.isNull(), F.lit(0).cast("bigint"))
        .when(negative, -magnitude)
        .otherwise(magnitude)
    )


def percent_change_sql(current: str, previous: str) -> str:
    """The same percent change as DuckDB SQL, on integer cents for exactness."""
    n = f"(cast(({current}) * 100 as hugeint) - cast(({previous}) * 100 as hugeint))"
    d = f"(case when ({previous}) = 0 then 100 else cast(({previous}) * 100 as hugeint) end)"
    mag = f"((200 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (
        f"(case when ({previous}) is null then 0 "
        f"when ({n} < 0) <> ({d} < 0) then -{mag} else {mag} end)::bigint"
    )
