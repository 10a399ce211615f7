"""Weekly no-show forecast per specialty from appointment history.

Per specialty, the weekly no-show series is completed with zero weeks up to the
last week in the data. All weeks count, with weights that halve every so many
weeks: fast for the level (a weighted mean), slowly for the trend (a weighted
least-squares slope). The forecast for horizon h goes on from the level along
the trend, floored at zero. All of it is a handful of aggregations per
specialty; no series leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday


def no_show_forecast_weekly(appointments_clean: DataFrame, horizon: int = 4, level_half_life: float = 4.0,
                            trend_half_life: float = 13.0) -> DataFrame:
    rows = appointments_clean.filter(F.col("specialty").isNotNull())
    weekly = rows.groupBy("specialty", monday(F.col("appointment_date")).alias("week_start")).agg(
        F.sum("is_no_show").cast("long").alias("no_shows")
    )
    last = weekly.agg(F.max("week_start").alias("_last"))
    spans = weekly.groupBy("specialty").agg(F.min("week_start").alias("_first")).crossJoin(F.broadcast(last))
    spine = spans.select(
        "specialty", "_last", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    series = spine.join(weekly, ["specialty", "week_start"], "left").select(
        "specialty", "week_start", "_last",
        F.coalesce(F.col("no_shows"), F.lit(0)).alias("no_shows"),
        (F.datediff(F.col("_last"), F.col("week_start")) / 7).cast("int").alias("_age"),
    )
    y, x = F.col("no_shows").cast("double"), -F.col("_age").cast("double")
    near, far = F.pow(F.lit(0.5), -x / level_half_life), F.pow(F.lit(0.5), -x / trend_half_life)
    sums = series.groupBy("specialty").agg(
        F.max("_last").alias("_last"), F.count(F.lit(1)).alias("history_weeks"),
        (F.sum(near * y) / F.sum(near)).alias("_level"), (F.sum(near * x) / F.sum(near)).alias("_centre"),
        F.sum(far).alias("w"), F.sum(far * x).alias("wx"), F.sum(far * y).alias("wy"),
        F.sum(far * x * x).alias("wxx"), F.sum(far * x * y).alias("wxy"),
    )
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / F.when(spread > 0, spread)
    model = sums.withColumn("_trend", F.coalesce(slope, F.lit(0.0)))
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    centre = F.col("_level") + F.col("_trend") * (F.col("horizon") - F.col("_centre"))
    return steps.select(
        "specialty",
        F.date_add(F.col("_last"), F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(centre, F.lit(0.0)).cast("double").alias("forecast_no_shows"),
        "history_weeks",
    )
