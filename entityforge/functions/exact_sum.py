"""A sum of doubles that has the same bits in whatever order, and on however many machines, rows are added.

Adding doubles rounds at every step, so an ordinary total changes with the order of the rows, and
comparing two builds of equal data would show changes. Here every value is cut into whole
numbers of seven units, 24 bits apart. Whole numbers add up exactly; the totals of the units are
joined once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 24
UNITS = [2.0**power for power in range(2 * BITS, -5 * BITS, -BITS)]
#: Larger values, infinities and NaN are added as usual.
LIMIT = 2.0 ** (3 * BITS)


def exact_sum(value: Column) -> Column:
    """The sum of a column of doubles; null without any value. Parts of values below 2**-96 are left out."""
    usual = F.abs(value) < LIMIT
    small = F.when(usual, value)
    totals = [F.sum((small / UNITS[0]).cast("bigint"))]
    for larger, unit in zip(UNITS[:-1], UNITS[1:], strict=True):
        # The remainder is exact, and so is the division by a power of two.
        totals.append(F.sum((small % larger / unit).cast("bigint")))
    parts, carried = [], F.lit(0)
    for total, unit in zip(reversed(totals), reversed(UNITS), strict=True):
        total = F.coalesce(total, F.lit(0)) + carried
        if unit != UNITS[0]:
            carried = F.shiftright(total + (1 << BITS - 1), BITS)
            total = total - carried * (1 << BITS)
        parts.append(total * F.lit(unit))
    exact = reduce(lambda a, b: a + b, parts)  # from the smallest unit, each part at most half the next unit
    large = F.sum(F.when(~usual, value))
    return F.when(F.count(value) > 0, exact + F.coalesce(large, F.lit(0.0)))
