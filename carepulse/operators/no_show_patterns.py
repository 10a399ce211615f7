"""Which visits are missed more than others, and when a specialty's no-show rate moved to another level."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.analytics import age_band
from carepulse.session import saved

ATTRIBUTES = ["specialty", "lead_bucket", "day_of_week", "channel_used", "reminder_sent", "age_band", "gender", "insurance"]


def no_show_drivers(appointments_clean: DataFrame, patients_clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Combinations of attribute values that cover ``min_share`` of the visits and stand out by their no-shows.

    A combination stays if its no-show share is above that of every combination with fewer of its values and
    above that of all visits. A value that is rarer than ``min_share`` can't be part of one, so it goes first;
    what is left are counts by combination, whose number doesn't grow with the visits.
    """
    patients = saved(patients_clean.select("patient_id", age_band(F.col("age")).alias("age_band"), "gender", "insurance"),
                     "patient_attributes")
    visits = appointments_clean.select("patient_id", "is_no_show", *ATTRIBUTES[:5])
    counts = saved(visits.join(patients, "patient_id", "left").groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("is_no_show").cast("long").alias("no_shows")), "visits_by_attributes")
    total, missed = counts.agg(F.coalesce(F.sum("visits"), F.lit(0)), F.coalesce(F.sum("no_shows"), F.lit(0))).first()
    values = counts.select("visits", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES])).alias("v"))
    # At most 1 / min_share values for each attribute.
    frequent = values.filter("v.value IS NOT NULL").groupBy("v").agg(F.sum("visits").alias("n")).filter(
        F.col("n") >= min_share * total).select("v.*").collect()
    kept = {a: [r["value"] for r in frequent if r["attribute"] == a] for a in ATTRIBUTES}
    fewer = counts.select(*[F.when(F.col(a).isin(kept[a]), F.col(a)).alias(a) for a in ATTRIBUTES], "visits", "no_shows")
    fewer = fewer.groupBy(*ATTRIBUTES).agg(F.sum("visits").alias("visits"), F.sum("no_shows").alias("no_shows"))
    # A null that stands for "any value" is told from a missing value by the grouping id.
    fixed = reduce(Column.__add__, [F.when(F.col(a).isNotNull(), 1 << (7 - i)).otherwise(0) for i, a in enumerate(ATTRIBUTES)])
    combinations = saved(
        fewer.cube(*ATTRIBUTES).agg(F.grouping_id().alias("free"), F.sum("visits").alias("visits"), F.sum("no_shows").alias("no_shows"))
        .filter((F.col("visits") >= min_share * total) & (fixed + F.col("free") == 255))
        .select(*ATTRIBUTES, "visits", "no_shows", fixed.alias("fixed"), _key(*ATTRIBUTES).alias("key")), "combinations")
    # Every subset of a frequent combination is frequent, so it is in the table.
    subsets = combinations.filter("fixed > 0").select(
        F.col("key").alias("whole"), F.col("visits").alias("n"), F.col("no_shows").alias("k"), *ATTRIBUTES, "fixed",
        F.explode(F.sequence(F.lit(0), F.col("fixed") - 1)).alias("part"),
    ).filter(F.col("part").bitwiseAND(F.col("fixed")) == F.col("part")).select(
        "whole", "n", "k", _key(*[F.when(F.col("part").bitwiseAND(F.lit(1 << (7 - i))) > 0, F.col(a)).alias(a)
                                  for i, a in enumerate(ATTRIBUTES)]).alias("key"))
    exact = "decimal(19,0)"
    beaten = subsets.join(combinations.select("key", "visits", "no_shows"), "key").filter(
        F.col("k").cast(exact) * F.col("visits").cast(exact) <= F.col("no_shows").cast(exact) * F.col("n").cast(exact))
    share = F.col("no_shows") / F.col("visits")
    return combinations.filter("fixed > 0").join(beaten.select(F.col("whole").alias("key")), "key", "left_anti").select(
        *ATTRIBUTES, "visits", "no_shows", share.alias("no_show_share"), (share / F.lit(missed / max(total, 1))).alias("lift"))


def _key(*values: Column | str) -> Column:
    """One text for a combination; attributes that it doesn't fix are left out."""
    return F.to_json(F.struct(*values))


def no_show_rate_shifts(weekly_kpis: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Periods of weeks in which a specialty's no-show rate kept to one level.

    Of all ways to cut the weeks, the one with the least squared distance of the weekly shares from their
    period's, in units of their expected spread, is chosen; each period costs ``penalty`` times the logarithm
    of the number of weeks. A group is one specialty's weeks, whose number only the calendar sets.
    """
    def periods(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        starts = [*best_cut(weeks["no_shows"].tolist(), weeks["total_appts"].tolist(), penalty), len(weeks)]
        parts = [weeks.iloc[a:b] for a, b in zip(starts, starts[1:])]
        out = pd.DataFrame([(p["specialty"].iloc[0], p["week_start"].iloc[0], p["week_start"].iloc[-1], p["total_appts"].sum(),
                             p["no_shows"].sum()) for p in parts], columns=["specialty", "first_week", "last_week", "visits", "no_shows"])
        return out.assign(no_show_share=out["no_shows"] / out["visits"])

    return weekly_kpis.select("specialty", "week_start", "total_appts", "no_shows").groupBy("specialty").applyInPandas(
        periods, "specialty string, first_week date, last_week date, visits long, no_shows long, no_show_share double")


def best_cut(missed: list[int], visits: list[int], penalty: float) -> list[int]:
    """Where the periods of the cheapest cut start; of equal ones, that with fewer and then earlier starts."""
    n, p = len(visits), sum(missed) / sum(visits)
    if p in (0, 1):
        return [0]
    k, v, squares = ([0, *accumulate(x)] for x in (missed, visits, [a * a / b for a, b in zip(missed, visits)]))
    # The best cut of the weeks from i on: its cost, its number of periods and where the second one starts.
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)
    for i in range(n - 1, -1, -1):
        options = [((squares[j] - squares[i] - (k[j] - k[i]) ** 2 / (v[j] - v[i])) / (p * (1 - p)) + penalty * log(n) + best[j][0],
                    best[j][1] + 1, j) for j in range(i + 1, n + 1)]
        least = min(cost for cost, _, _ in options)
        best[i] = min((o for o in options if o[0] <= least + 1e-9), key=lambda o: o[1:])
    starts = [0]
    while (then := best[starts[-1]][2]) < n:
        starts.append(then)
    return starts
