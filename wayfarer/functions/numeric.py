"""Scaling, exact means, rounding and tie keys.

Floating-point sums depend on the order in which rows are added, and that
order depends on partitioning.  Because ranks and labels are decided by exact
ties, the feature jobs sum integers or decimals exactly and divide once; the
helpers below are the building blocks for that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores equal to this many decimals are treated as tied when ranking.
TIE_DECIMALS = 9
TIE_SCALE = 10 ** TIE_DECIMALS


def tie_key(score: Column) -> Column:
    """Integer key of a score at 9 decimals: equal keys are tied scores."""
    return F.floor(score * float(TIE_SCALE) + 0.5).cast("long")


def fail_if_empty_range(lo: Column, hi: Column, what: str) -> Column:
    """NULL, or a run-time error when a scaling range is empty (hi = lo)."""
    return F.when(hi == lo, F.raise_error(F.lit(f"empty scaling range for {what}: max equals min")))


def minmax(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo) as double; NULL in gives NULL out."""
    return (x.cast("double") - lo.cast("double")) / (hi.cast("double") - lo.cast("double"))


def minmax_keep_zero(x: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaling in which an exact 0 stays 0 and NULL stays NULL."""
    return F.when(x == 0, F.lit(0.0)).otherwise(minmax(x, lo, hi))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as one double division of an exact sum by a count; NULL if count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def round_mean_half_away(total_cents: Column, count: Column, places: int = 4) -> Column:
    """Round the exact mean of amounts stored in hundredths to ``places`` decimals.

    ``total_cents`` is the sum of the amounts times 100, a long.  The mean
    times 10**places is total_cents * 10**(places-2) / count; it is rounded
    half away from zero with integer arithmetic, so 0.01 over 201 rows gives
    0.0000, never the 0.0001 that rounding in two steps would give.
    Returns decimal(10, places), NULL when count is 0.
    """
    scale = 10 ** (places - 2)
    count = count.cast("long")
    num = F.abs(total_cents).cast("long") * F.lit(2 * scale) + count
    den = count * F.lit(2)
    # exact integer division: num - num % den is a multiple of den
    q = F.round((num - num % den) / den).cast("long")
    signed = F.when(total_cents < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast("decimal(20,0)") / F.lit(10 ** places))
                  .cast(f"decimal(10,{places})"))
