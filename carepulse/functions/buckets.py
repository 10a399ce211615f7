"""Range clipping and lead-time bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(c: Column, lower: int | None = None, upper: int | None = None) -> Column:
    """Clip into [lower, upper]; nulls stay null (``greatest`` would turn them into the bound)."""
    out = c
    if lower is not None:
        out = F.when(out < lower, F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > upper, F.lit(upper)).otherwise(out)
    return out


#: Lead-time buckets as (upper bound, label); lower bounds are open.
LEAD_BUCKETS = [(3, "Same-week"), (7, "1 week"), (14, "2 weeks"), (30, "1 month"), (999, "30+ days")]


def lead_bucket_binned(lead: Column) -> Column:
    """Half-open bins (0,3], (3,7], (7,14], (14,30], (30,999]; 0, above 999 and null give null."""
    out = None
    lower = 0
    for upper, label in LEAD_BUCKETS:
        cond = (lead > lower) & (lead <= upper)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
        lower = upper
    return out


def lead_bucket_open(lead: Column) -> Column:
    """Open-ended buckets: at most 3 (negatives too) ... at most 30, else '30+ days' (null too)."""
    out = None
    for upper, label in LEAD_BUCKETS[:-1]:
        cond = lead <= upper
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(LEAD_BUCKETS[-1][1]))
