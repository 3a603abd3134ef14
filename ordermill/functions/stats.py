"""Aggregate expressions with exact decimal rounding.

A report's average is the exact mean of the non-null values, rounded half away
from zero.  Averaging a decimal in Spark keeps only a few extra places, and
rounding that result rounds twice, so the mean is formed as an integer
fraction in units of the last output place and rounded with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _lit_int(v: int) -> Column:
    return F.lit(v).cast(_INT)


def int_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integer decimals, exact.

    Decimal division keeps six places and rounds, which can lift a quotient just
    below an integer onto it; one correction step in exact integer arithmetic
    puts it back.
    """
    q0 = F.floor(a / b).cast(_INT)
    return (
        F.when((q0 * b).cast(_INT) > a, q0 - _lit_int(1))
        .when(((q0 + _lit_int(1)) * b).cast(_INT) <= a, q0 + _lit_int(1))
        .otherwise(q0)
        .cast(_INT)
    )


def unscaled_sum(col: Column, scale: int) -> Column:
    """Sum of the column in units of 10**-scale, as an exact integer decimal."""
    return (F.sum(col.cast(f"decimal(38,{scale})")) * _lit_int(10**scale)).cast(_INT)


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den (integers, num in units of 10**-places) rounded half away from zero, as a double."""
    two = _lit_int(2)
    q = int_div((F.abs(num) * two + den).cast(_INT), (den * two).cast(_INT))
    return F.when(den > 0, (F.signum(num) * q / F.lit(10**places)).cast("double"))


def exact_avg(col: Column, scale: int, places: int = 2) -> Column:
    """Mean of non-null values rounded half away from zero to `places`, as a double; null if none.

    `scale` is the number of decimal places the column holds (0 for integers).
    """
    total = unscaled_sum(col, scale)
    n = F.count(col).cast(_INT)
    if places >= scale:
        num = (total * _lit_int(10 ** (places - scale))).cast(_INT)
        den = n
    else:
        num = total
        den = (n * _lit_int(10 ** (scale - places))).cast(_INT)
    return rounded_ratio(num, den, places)


def avg2(col: Column, scale: int) -> Column:
    return exact_avg(col, scale, 2)


def avg_from_sums(unscaled_total: Column, n: Column, scale: int, places: int = 2) -> Column:
    """exact_avg when the sum (in units of 10**-scale) and the count were aggregated earlier."""
    total = unscaled_total.cast(_INT)
    n = n.cast(_INT)
    if places >= scale:
        return rounded_ratio((total * _lit_int(10 ** (places - scale))).cast(_INT), n, places)
    return rounded_ratio(total, (n * _lit_int(10 ** (scale - places))).cast(_INT), places)


def unscaled(col: Column, scale: int) -> Column:
    """A decimal value in units of 10**-scale, as an integer decimal (row level)."""
    return (col.cast(f"decimal(38,{scale})") * _lit_int(10**scale)).cast(_INT)
