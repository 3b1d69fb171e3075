"""Unit price: a total divided by a quantity, rounded to the cent.

The rounding is that of Python's ``round(x, 2)`` on the 64-bit quotient: the
exact binary value of the double decides, and only an exact half cent goes to
the even cent. Spark's ``round`` and ``bround`` round the decimal text of the
double instead, which differs on many half-cent ties (``1/8`` gives 0.13 and
``107/40`` gives 2.68 where the exact value gives 0.12 and 2.67).

The expression stays in built-in double arithmetic, so it is code-generated:
``y = x * 100`` is split with Dekker's error-free product, whose error term
``err`` tells on which side of a half cent the exact product ``x * 100`` lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.schemas import PRICE

# 2**27 + 1, the splitting constant of Dekker's product for 64-bit doubles.
_SPLIT = 134217729.0


def round_cents(x: Column) -> Column:
    """Round a double to two decimals by its exact binary value, as decimal(18,2)."""
    y = x * F.lit(100.0)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    err = (hi * F.lit(100.0) - y) + (x - hi) * F.lit(100.0)
    low = F.floor(y).cast("double")
    tie = (y - low) == F.lit(0.5)
    cents = (
        F.when(tie & (err > 0), low + F.lit(1.0))
        .when(tie & (err < 0), low)
        .otherwise(F.rint(y))
    )
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(PRICE)


def unit_price(total: Column | str, quantity: Column | str) -> Column:
    """``round(total / quantity, 2)`` as decimal(18,2); null when either is null or quantity is 0."""
    total = F.col(total) if isinstance(total, str) else total
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    x = F.try_divide(total.cast("double"), quantity.cast("double"))
    return F.when(quantity != 0, round_cents(x))


# DuckDB: the unit price rounded to the cent by the exact binary value of the
# double quotient (printf rounds the exact value, half cents to even).
UNIT_PRICE_SQL = (
    "CASE WHEN quantity <> 0 THEN CAST(printf('%.2f', CAST(price AS DOUBLE) / quantity) "
    "AS DECIMAL(18,2)) END"
)
