"""Held-out accuracy of the weekly no-show forecast."""

import statistics
from datetime import date

from pyspark.sql import functions as F

from carepulse.functions.calendar import monday
from carepulse.operators import forecast
from carepulse.plans import inputs


CUTS = ["2024-03-04", "2024-05-06", "2024-07-01", "2024-09-30", "2024-11-04"]


def test_forecast_beats_historical_mean_on_held_out_weeks(spark, sf001):
    appts = inputs.appointments_clean(spark, sf001).filter(F.col("specialty").isNotNull()).cache()
    weekly = appts.groupBy("specialty", monday(F.col("appointment_date")).alias("week_start")).agg(
        F.sum("is_no_show").alias("actual"))
    misses, misses_of_mean = [], []
    for cut in map(date.fromisoformat, CUTS):
        predicted = forecast.no_show_forecast_weekly(appts.filter(F.col("appointment_date") < cut), horizon=4)
        rows = predicted.join(weekly, ["specialty", "week_start"], "left").fillna(0, ["actual"]).collect()
        assert rows and all(r.forecast_no_shows >= 0 for r in rows)
        assert {r.horizon for r in rows} == {1, 2, 3, 4} and min(r.week_start for r in rows) == cut
        past = weekly.filter(F.col("week_start") < cut).groupBy("specialty").agg(F.avg("actual").alias("m"))
        mean = {r.specialty: r.m for r in past.collect()}
        misses += [abs(r.forecast_no_shows - r.actual) for r in rows]
        misses_of_mean += [abs(mean.get(r.specialty, 0.0) - r.actual) for r in rows]
    appts.unpersist()
    assert statistics.mean(misses) <= statistics.mean(misses_of_mean)
